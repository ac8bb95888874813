WITH versions AS (
         SELECT 'before' AS stage, * FROM questions WHERE fetched_at < TIMESTAMP '2022-06-24'
         UNION ALL
         SELECT 'after' AS stage, * FROM questions
     ),
     latest AS (
         SELECT *
         FROM versions
         QUALIFY 1 = row_number() OVER (
             PARTITION BY stage, question_id ORDER BY last_activity_date DESC, fetched_at DESC
         )
     ),
     mentions AS (
         SELECT stage,
                epoch_ms(creation_date * 1000)::DATE AS day,
                unnest(string_split(translate(tags, '{}', ''), ',')) AS raw_tag
         FROM latest
     )
SELECT day,
       raw_tag,
       count(*) FILTER (stage = 'before') AS mentions_before,
       count(*) FILTER (stage = 'after') AS mentions_after
FROM mentions
JOIN $reporting_period ON day BETWEEN first_day AND last_day
GROUP BY day, raw_tag
HAVING mentions_before <> mentions_after
