-- One row per landed item, with its ids, its dates and the reason if it is rejected.
WITH items AS (
         SELECT response_id, object_type, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
         FROM $parsed_responses
     ),
     typed AS (
         SELECT *,
                list_transform(
                    ['question_id', 'answer_id', 'creation_date', 'last_activity_date'],
                    lambda key: if(json_type(item, key) LIKE '%BIGINT', try_cast(item ->> key AS BIGINT), NULL)
                ) AS core
         FROM items
     )
SELECT * EXCLUDE (core),
       core[1] AS question_id,
       core[2] AS answer_id,
       core[3] AS creation_date,
       core[4] AS last_activity_date,
       if(object_type = 'answers', answer_id, question_id) AS post_id,
       CASE WHEN json_type(item, '$.tags') = 'ARRAY'
            THEN '{' || coalesce(array_to_string(item ->> '$.tags[*]', ','), '') || '}' END AS tags,
       CASE WHEN object_type = 'answers' AND answer_id IS NULL THEN 'no_answer_id'
            WHEN question_id IS NULL THEN 'no_question_id'
            WHEN creation_date IS NULL THEN 'no_creation_date'
            WHEN last_activity_date IS NULL THEN 'no_last_activity_date'
       END AS reason
FROM typed
