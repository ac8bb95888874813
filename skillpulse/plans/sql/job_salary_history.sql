WITH sightings AS (
         SELECT job_id, request_date, max(if(isnan(salary_avg), NULL, salary_avg)) AS salary_avg
         FROM job_postings
         GROUP BY ALL
     ),
     runs AS (
         SELECT *,
                row_number() OVER (PARTITION BY job_id ORDER BY request_date)
                - row_number() OVER (PARTITION BY job_id, salary_avg ORDER BY request_date) AS run
         FROM sightings
     ),
     versions AS (
         SELECT job_id, salary_avg, min(request_date) AS valid_from, count(*) AS snapshots
         FROM runs
         GROUP BY job_id, salary_avg, run
     )
SELECT job_id,
       (row_number() OVER in_time)::INT AS version_no,
       salary_avg,
       valid_from,
       lead(valid_from) OVER in_time AS valid_to,
       snapshots
FROM versions
WINDOW in_time AS (PARTITION BY job_id ORDER BY valid_from)
