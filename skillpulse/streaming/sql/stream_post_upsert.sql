SELECT object_type, post_id, question_id, tags, last_activity_date,
       try_cast(item ->> '$.score' AS BIGINT) AS score,
       fetched_at,
       count(*) OVER post AS copies
FROM $landed_items
WHERE object_type IN ('questions', 'answers') AND reason IS NULL
WINDOW post AS (PARTITION BY object_type, post_id)
QUALIFY row_number() OVER (post ORDER BY last_activity_date DESC, fetched_at DESC, response_id DESC, item_no DESC) = 1
