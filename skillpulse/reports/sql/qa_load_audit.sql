SELECT 'questions' AS object_type,
       (SELECT count(*) FROM questions) AS rows_loaded,
       (SELECT count(*) FROM questions) - count(*) AS duplicates_dropped,
       count(*) FILTER (question_id IN $off_topic_questions) AS posts_pruned,
       count(*) FILTER (question_id NOT IN $off_topic_questions) AS posts_kept,
       0::BIGINT AS missing_parents
FROM $question_dedup
UNION ALL
SELECT 'answers',
       (SELECT count(*) FROM answers),
       (SELECT count(*) FROM answers) - count(*),
       count(*) FILTER (question_id IN $off_topic_questions),
       count(*) FILTER (question_id NOT IN $off_topic_questions),
       (SELECT count(*) FROM $missing_parents)
FROM $answer_dedup
