WITH waits AS (
         SELECT keyword,
                date_trunc('week', day)::DATE AS week_start,
                q.question_id,
                min(a.creation_date - q.creation_date) AS wait
         FROM $keyword_questions q
         JOIN $reporting_period ON day BETWEEN first_day AND last_day
         LEFT JOIN $answer_dedup a ON a.question_id = q.question_id AND a.creation_date >= q.creation_date
         GROUP BY ALL
     )
SELECT keyword,
       week_start,
       count(*) AS question_count,
       count(wait) AS answered_count,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) * 50 + 99) // 100] AS median_wait,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) * 90 + 99) // 100] AS p90_wait
FROM waits
GROUP BY keyword, week_start
