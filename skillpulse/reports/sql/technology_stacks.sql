WITH RECURSIVE
     skills AS (SELECT skill, count(*) AS job_count FROM $job_skills GROUP BY skill),
     links AS MATERIALIZED (
         SELECT unnest([skill_a, skill_b]) AS skill, unnest([skill_b, skill_a]) AS partner
         FROM $technology_pairs
         WHERE jobs_both * 100 >= (jobs_a + jobs_b - jobs_both) * 15
     ),
     reachable AS (
         SELECT skill AS origin, skill FROM skills
         UNION
         SELECT origin, partner FROM reachable JOIN links USING (skill)
     )
SELECT skill, min(origin) AS stack_name, count(*) AS stack_size, job_count
FROM reachable
JOIN skills USING (skill)
GROUP BY skill, job_count
