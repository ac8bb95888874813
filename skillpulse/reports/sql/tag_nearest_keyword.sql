WITH RECURSIVE
     members AS MATERIALIZED $question_tags,
     tags AS (SELECT tag, count(*) AS question_count FROM members GROUP BY tag),
     links AS MATERIALIZED (
         SELECT DISTINCT a.tag, b.tag AS neighbour FROM members a JOIN members b USING (question_id)
     ),
     -- Each step restates all tags reached so far, and runs while the one before it reached a new tag.
     steps AS (
         SELECT 0 AS step, tag, {'hops': 0, 'keyword': tag} AS nearest
         FROM tags
         WHERE tag IN (SELECT keyword FROM $tracked_keywords)
         UNION ALL
         SELECT step + 1,
                neighbour,
                min({'hops': nearest.hops + (neighbour <> tag)::INT, 'keyword': nearest.keyword})
         FROM (SELECT * FROM steps QUALIFY max(nearest.hops) OVER () = step)
         JOIN links USING (tag)
         GROUP BY step, neighbour
     )
SELECT tag, (min(nearest)).keyword AS keyword, (min(nearest)).hops AS hops, question_count
FROM tags
LEFT JOIN steps USING (tag)
GROUP BY tag, question_count
