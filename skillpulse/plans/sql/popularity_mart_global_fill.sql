WITH filled AS (
    SELECT day,
           tag,
           last_value(COLUMNS(* EXCLUDE (day, tag, keyword, position)) IGNORE NULLS) OVER (ORDER BY position, day)
    FROM $aligned_series
    JOIN $tracked_keywords ON keyword = tag
)
SELECT *, (interest_index + job_index + qa_index) / 3 AS avg_indexed
FROM filled
