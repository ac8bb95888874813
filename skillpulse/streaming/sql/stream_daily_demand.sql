SELECT day,
       tag,
       count(*) AS job_count,
       avg(salary) AS salary_avg,
       count(*) / max(count(*)) OVER (PARTITION BY tag) * 100 AS job_index
FROM $tracked_offers
GROUP BY day, tag
