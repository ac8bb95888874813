WITH RECURSIVE
     members AS MATERIALIZED (SELECT *, count(DISTINCT job_id) OVER () AS jobs FROM $job_skills),
     holders AS (
         SELECT DISTINCT job_id, jobs, []::VARCHAR[] AS skills FROM members
         UNION ALL
         SELECT h.job_id, h.jobs, list_append(h.skills, m.skill)
         FROM holders h
         JOIN members m ON m.job_id = h.job_id AND m.skill > coalesce(h.skills[-1], '')
         QUALIFY count(*) OVER (PARTITION BY h.skills, m.skill) * 100 >= greatest(500, h.jobs)
     )
SELECT skills, len(skills)::INT AS set_size, count(*) AS job_count, count(*) / jobs AS support
FROM holders
WHERE len(skills) > 0
GROUP BY skills, jobs
