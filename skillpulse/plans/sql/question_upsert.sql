WITH source AS (
         SELECT *, item ->> '$.title' AS title, try_cast(item ->> '$.view_count' AS BIGINT) AS view_count
         FROM $landed_items
         WHERE object_type = 'questions' AND reason IS NULL
         QUALIFY 1 = row_number() OVER (
             PARTITION BY question_id
             ORDER BY last_activity_date DESC, fetched_at DESC, response_id DESC, item_no DESC
         )
     )
SELECT coalesce(t.question_id, s.question_id) AS question_id,
       CASE WHEN t.question_id IS NULL THEN 'inserted'
            WHEN s.question_id IS NULL THEN 'untouched'
            WHEN (s.last_activity_date, s.fetched_at) > (t.last_activity_date, t.fetched_at) THEN 'updated'
            ELSE 'stale'
       END AS action,
       if(action IN ('inserted', 'updated'), s.tags, t.tags) AS tags,
       if(action IN ('inserted', 'updated'), s.title, t.title) AS title,
       if(action IN ('inserted', 'updated'), s.view_count, t.view_count) AS view_count,
       if(action IN ('inserted', 'updated'), s.last_activity_date, t.last_activity_date) AS last_activity_date,
       if(action IN ('inserted', 'updated'), s.fetched_at, t.fetched_at) AS fetched_at
FROM $question_dedup t
FULL JOIN source s ON s.question_id = t.question_id
