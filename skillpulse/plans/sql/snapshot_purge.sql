SELECT request_date::DATE AS day,
       count(*) AS rows_before,
       count(*) FILTER (pub_date = '29.03.2022' OR request_date::DATE = DATE '2022-04-09') AS rows_deleted,
       rows_before - rows_deleted AS rows_after
FROM job_postings
GROUP BY 1
