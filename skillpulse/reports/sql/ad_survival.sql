WITH jobs AS (
         SELECT job_id,
                (max(request_date)::DATE - min(request_date)::DATE + 1)::INT AS days_open,
                max(request_date)::DATE < (SELECT max(request_date)::DATE FROM job_postings) AS is_closed
         FROM job_postings
         GROUP BY job_id
         HAVING min(request_date)::DATE > (SELECT min(request_date)::DATE FROM job_postings)
     ),
     exits AS (
         SELECT tag,
                days_open,
                (sum(count(*)) OVER (PARTITION BY tag ORDER BY days_open DESC))::BIGINT AS at_risk,
                count(*) FILTER (is_closed) AS closed_count
         FROM jobs
         JOIN (SELECT DISTINCT job_id, tag FROM $tracked_offers) USING (job_id)
         GROUP BY tag, days_open
     )
SELECT *, product(1 - closed_count / at_risk) OVER (PARTITION BY tag ORDER BY days_open) AS survival
FROM exits
