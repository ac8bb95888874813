SELECT *
FROM answers
QUALIFY row_number() OVER (PARTITION BY answer_id ORDER BY last_activity_date DESC, fetched_at DESC) = 1
