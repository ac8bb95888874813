SELECT keyword, count(DISTINCT question_id) AS question_count, count(answer_id) AS answer_count
FROM $tracked_keywords
LEFT JOIN $keyword_questions USING (keyword)
LEFT JOIN $answer_dedup USING (question_id)
GROUP BY keyword
