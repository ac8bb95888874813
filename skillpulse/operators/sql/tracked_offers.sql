-- One row per day, tracked technology, job and salary.
SELECT DISTINCT request_date::DATE AS day,
       lower(technology) AS tag,
       job_id,
       if(isnan(salary_avg), NULL, salary_avg) AS salary
FROM job_postings
WHERE technology IN (SELECT technology FROM $tracked_technologies)
