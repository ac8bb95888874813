SELECT answer_id,
       a.question_id,
       tags,
       a.creation_date - q.creation_date AS delay_seconds,
       q.question_id IS NULL AS is_orphan
FROM $answer_dedup a
LEFT JOIN $question_dedup q ON q.question_id = a.question_id
