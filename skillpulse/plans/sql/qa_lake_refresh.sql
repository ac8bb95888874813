WITH versions AS (
         SELECT 'question' AS post_type, question_id AS post_id, question_id, tags, creation_date,
                last_activity_date, 'lake' AS origin, fetched_at, 0 AS response_id, 0 AS item_no
         FROM questions
         UNION ALL
         SELECT 'answer', answer_id, question_id, NULL, creation_date, last_activity_date, 'lake', fetched_at, 0, 0
         FROM answers
         UNION ALL
         SELECT rtrim(object_type, 's'), post_id, question_id, if(object_type = 'questions', tags, NULL),
                creation_date, last_activity_date, 'landed', fetched_at, response_id, item_no
         FROM $landed_items
         WHERE object_type IN ('questions', 'answers') AND reason IS NULL
     ),
     latest AS (
         SELECT * EXCLUDE (fetched_at, response_id, item_no)
         FROM versions
         QUALIFY 1 = row_number() OVER (
             PARTITION BY post_type, post_id
             ORDER BY last_activity_date DESC, fetched_at DESC, origin = 'landed' DESC, response_id DESC, item_no DESC
         )
     ),
     completed AS (
         SELECT * FROM latest
         UNION ALL
         SELECT 'question', question_id, question_id, tags, creation_date, last_activity_date, 'archive'
         FROM $flat_archive
         WHERE question_id IN (SELECT question_id FROM latest WHERE post_type = 'answer')
           AND question_id NOT IN (SELECT question_id FROM latest WHERE post_type = 'question')
     )
SELECT *
FROM completed
WHERE question_id NOT IN (
    SELECT question_id
    FROM completed q
    WHERE tags IS NOT NULL AND (SELECT NOT bool_or(contains(q.tags, keyword)) FROM $tracked_keywords)
)
