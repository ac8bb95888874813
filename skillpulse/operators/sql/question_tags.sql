-- One row per question and different non-empty tag.
SELECT DISTINCT question_id, day, view_count, tag
FROM (SELECT *, unnest(string_split(translate(tags, '{}', ''), ',')) AS tag FROM $latest_questions)
WHERE tag <> ''
