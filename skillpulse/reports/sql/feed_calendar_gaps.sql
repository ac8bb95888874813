WITH seen AS (
         SELECT 'jobs' AS feed, request_date::DATE AS day, job_id AS thing FROM job_postings
         UNION
         SELECT 'questions', epoch_ms(creation_date * 1000)::DATE, question_id::VARCHAR FROM questions
         UNION
         SELECT 'answers', epoch_ms(creation_date * 1000)::DATE, answer_id::VARCHAR FROM answers
         UNION
         SELECT 'interest', point.ts::DATE, point.ts::VARCHAR
         FROM (SELECT unnest(points) AS point FROM interest_hourly WHERE len(keywords) = 1)
     ),
     days AS (SELECT first_day + unnest(range(last_day - first_day + 1))::INT AS day FROM $reporting_period),
     counted AS (
         SELECT feed, day, count(thing) AS observed
         FROM (SELECT day, unnest(['jobs', 'questions', 'answers', 'interest']) AS feed FROM days)
         LEFT JOIN seen USING (feed, day)
         GROUP BY ALL
     ),
     runs AS (
         SELECT *, day - (row_number() OVER (PARTITION BY feed, observed = 0 ORDER BY day))::INT AS run FROM counted
     )
SELECT feed,
       day,
       epoch(day)::BIGINT AS start_epoch,
       start_epoch + 86400 AS end_epoch,
       observed,
       if(observed = 0, count(*) OVER (PARTITION BY feed, observed = 0, run), 0)::INT AS gap_days
FROM runs
