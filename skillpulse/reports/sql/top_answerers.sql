WITH owners AS (
    SELECT keyword,
           a.owner_user_id,
           count(*) AS answer_count,
           count(*) FILTER (is_accepted) AS accepted_count,
           sum(coalesce(a.score, 0))::BIGINT AS score_sum
    FROM $keyword_questions q
    JOIN $answer_dedup a USING (question_id)
    WHERE a.owner_user_id IS NOT NULL
    GROUP BY ALL
)
SELECT keyword,
       (row_number() OVER (same ORDER BY answer_count DESC, score_sum DESC, owner_user_id))::INT AS position,
       * EXCLUDE (keyword),
       answer_count / sum(answer_count) OVER same AS share
FROM owners
WINDOW same AS (PARTITION BY keyword)
QUALIFY position <= 10
