WITH gaps AS (
         SELECT *, request_date > lag(request_date) OVER in_time + INTERVAL 96 HOURS AS breaks
         FROM (SELECT DISTINCT job_id, request_date FROM job_postings)
         WINDOW in_time AS (PARTITION BY job_id ORDER BY request_date)
     ),
     spells AS (
         SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY job_id ORDER BY request_date) AS spell FROM gaps
     )
SELECT job_id, min(request_date) AS first_seen, max(request_date) AS last_seen, count(*) AS sightings
FROM spells
GROUP BY job_id, spell
