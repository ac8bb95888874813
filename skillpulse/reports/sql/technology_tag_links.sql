-- DuckDB's edit distance counts bytes, so one edit is spelled out here in characters.
WITH skills AS (SELECT skill, count(*) AS job_count FROM $job_skills GROUP BY skill),
     tags AS (SELECT tag, count(*) AS question_count FROM $question_tags GROUP BY tag),
     shortened AS (
         SELECT name, i, name[:i - 1] || name[i + 1:] AS rest
         FROM (
             SELECT name, unnest(range(1, length(name) + 1)) AS i
             FROM (SELECT skill AS name FROM skills UNION SELECT tag FROM tags)
         )
     ),
     near AS (
         SELECT a.name AS skill, b.name AS tag FROM shortened a JOIN shortened b USING (i, rest)
         UNION
         SELECT name, rest FROM shortened
         UNION
         SELECT rest, name FROM shortened
     )
SELECT skill,
       tag,
       (skill <> tag)::INT AS distance,
       job_count,
       question_count,
       row_number() OVER (PARTITION BY skill ORDER BY skill <> tag, question_count DESC, tag) = 1 AS is_best
FROM near
JOIN skills USING (skill)
JOIN tags USING (tag)
WHERE skill = tag OR least(length(skill), length(tag)) >= 5
