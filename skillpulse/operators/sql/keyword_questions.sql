-- One row per question and keyword that its tag text contains.
SELECT keyword, q.*
FROM $latest_questions q
JOIN $tracked_keywords k ON contains(q.tags, k.keyword)
