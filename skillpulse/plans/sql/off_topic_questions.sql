-- The questions whose tag text contains no keyword. Without keywords there are none.
SELECT question_id
FROM $question_dedup q
WHERE tags IS NOT NULL AND (SELECT NOT bool_or(contains(q.tags, keyword)) FROM $tracked_keywords)
