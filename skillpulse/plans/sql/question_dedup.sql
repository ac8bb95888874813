SELECT *
FROM questions
QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY last_activity_date DESC, fetched_at DESC) = 1
