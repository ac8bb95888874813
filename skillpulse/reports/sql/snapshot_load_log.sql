SELECT request_date,
       (row_number() OVER (PARTITION BY request_date::DATE ORDER BY request_date))::INT AS run_of_day,
       count(*) AS row_count,
       count(DISTINCT job_id) AS job_count,
       count(*) - count(DISTINCT p) AS repeated_rows,
       (request_date::DATE - lag(request_date::DATE) OVER (ORDER BY request_date))::INT AS days_since_previous
FROM job_postings p
GROUP BY request_date
