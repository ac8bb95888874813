SELECT coalesce(month, 'ALL') AS period,
       coalesce(s.skill, 'ALL') AS skill,
       count(DISTINCT job_id) AS job_count,
       count(DISTINCT (job_id, day)) AS job_days,
       min(salary) AS salary_min,
       max(salary) AS salary_max
FROM (SELECT *, strftime(day, '%Y-%m') AS month FROM $skill_postings) s
GROUP BY CUBE (month, s.skill)
HAVING count(*) > 0
