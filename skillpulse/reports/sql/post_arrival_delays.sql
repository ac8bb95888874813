WITH fetches AS (
         SELECT 'questions' AS object_type, question_id AS post_id, creation_date, fetched_at FROM questions
         UNION ALL
         SELECT 'answers', answer_id, creation_date, fetched_at FROM answers
     ),
     posts AS (
         SELECT object_type, min(fetched_at::DATE - epoch_ms(creation_date * 1000)::DATE)::INT AS days_late
         FROM fetches
         GROUP BY object_type, post_id
     )
SELECT object_type,
       days_late,
       count(*) AS post_count,
       sum(count(*)) OVER (same ORDER BY days_late) / sum(count(*)) OVER same AS share_arrived
FROM posts
GROUP BY object_type, days_late
WINDOW same AS (PARTITION BY object_type)
