SELECT *
FROM (
    SELECT 'question' AS post_type, question_id AS post_id, question_id, last_activity_date FROM $question_dedup
    UNION ALL
    SELECT 'answer', answer_id, question_id, last_activity_date FROM $answer_dedup
)
WHERE question_id NOT IN $off_topic_questions
