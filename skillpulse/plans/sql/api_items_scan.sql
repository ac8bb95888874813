SELECT response_id, item_no::INT AS item_no, object_type, fetched_at,
       question_id, answer_id, creation_date, last_activity_date, reason
FROM $landed_items
WHERE object_type IN ('questions', 'answers')
