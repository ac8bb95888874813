SELECT count(*) AS row_count,
       count(technology) AS technology_rows,
       count(*) FILTER (technology = '') AS blank_rows,
       count(DISTINCT technology) AS technologies,
       count(DISTINCT job_id) AS jobs,
       count(DISTINCT request_date) AS snapshots,
       count(*) FILTER (pub_date = '03.04.2022') AS initial_load_rows,
       count(*) FILTER (request_date::DATE = DATE '2022-04-13') AS check_day_rows
FROM job_postings
