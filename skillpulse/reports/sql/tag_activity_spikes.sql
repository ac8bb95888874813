WITH daily AS (SELECT tag, day, count(*) AS question_count FROM $question_tags GROUP BY ALL),
     judged AS (
         SELECT now.tag, now.day, now.question_count, coalesce(sum(was.question_count), 0) AS earlier
         FROM daily now
         LEFT JOIN daily was ON was.tag = now.tag AND now.day - was.day BETWEEN 1 AND 14
         WHERE now.day BETWEEN DATE '2022-04-28' AND DATE '2022-06-30'
         GROUP BY ALL
     )
SELECT tag, day, question_count, earlier / 14 AS baseline, question_count / nullif(baseline, 0) AS ratio
FROM judged
WHERE question_count >= 5 AND question_count * 14 >= earlier * 3
