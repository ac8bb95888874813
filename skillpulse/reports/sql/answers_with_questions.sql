SELECT answer_id, question_id, a.creation_date, a.score, is_accepted, tags, title
FROM $answer_dedup a
JOIN $question_dedup q USING (question_id)
