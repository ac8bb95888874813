SELECT day,
       tag,
       (day - max(day) FILTER (job_count IS NOT NULL) OVER so_far)::INT AS job_age_days,
       (day - max(day) FILTER (qa_count IS NOT NULL) OVER so_far)::INT AS qa_age_days
FROM $aligned_series
WINDOW so_far AS (PARTITION BY tag ORDER BY day)
