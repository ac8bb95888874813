WITH tracked AS (SELECT coalesce(list(keyword), []) AS names FROM $tracked_keywords)
SELECT feed,
       fetched_at::DATE AS day,
       CASE WHEN keywords IS NULL OR len(keywords) NOT IN (1, 2) OR list_count(keywords) < len(keywords)
                THEN 'bad_keywords'
            WHEN NOT list_has_all(names, [lower(keyword) FOR keyword IN keywords]) THEN 'untracked'
            WHEN coalesce(len(points), 0) = 0 THEN 'no_points'
            WHEN len(points) > len([
                     p FOR p IN points
                     IF p.ts IS NOT NULL AND len(p.scores) = len(keywords) AND list_count(p.scores) = len(keywords)
                 ]) THEN 'incomplete'
            ELSE 'ok'
       END AS status,
       count(*) AS responses,
       sum(coalesce(len(points), 0))::BIGINT AS point_count
FROM $interest_responses, tracked
GROUP BY ALL
