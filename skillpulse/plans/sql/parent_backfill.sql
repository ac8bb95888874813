SELECT *
FROM $flat_archive
WHERE question_id IN (SELECT question_id FROM $missing_parents)
