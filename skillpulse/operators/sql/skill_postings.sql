-- The lake rows that name a skill, with null in place of a NaN salary.
SELECT job_id,
       lower(trim(technology, ' ')) AS skill,
       request_date,
       request_date::DATE AS day,
       if(isnan(salary_avg), NULL, salary_avg) AS salary
FROM job_postings
WHERE trim(technology, ' ') <> ''
