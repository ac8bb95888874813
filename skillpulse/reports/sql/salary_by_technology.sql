WITH ads AS (
    SELECT *
    FROM $skill_postings
    WHERE salary IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY skill, job_id ORDER BY request_date DESC, salary DESC) = 1
)
SELECT skill,
       count(*) AS job_count,
       avg(salary) AS salary_mean,
       quantile_cont(salary, 0.25) AS salary_p25,
       quantile_cont(salary, 0.5) AS salary_median,
       quantile_cont(salary, 0.75) AS salary_p75
FROM ads
GROUP BY skill
