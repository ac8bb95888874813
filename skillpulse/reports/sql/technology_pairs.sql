WITH skills AS (SELECT *, count(*) OVER (PARTITION BY skill) AS jobs FROM $job_skills)
SELECT a.skill AS skill_a,
       b.skill AS skill_b,
       count(*) AS jobs_both,
       a.jobs AS jobs_a,
       b.jobs AS jobs_b,
       count(*) * (SELECT count(DISTINCT job_id) FROM skills) / (a.jobs * b.jobs) AS lift,
       count(*) / (a.jobs + b.jobs - count(*)) AS jaccard
FROM skills a
JOIN skills b ON a.job_id = b.job_id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.jobs, b.jobs
HAVING count(*) >= 2
