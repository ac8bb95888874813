SELECT question_id,
       epoch_ms(creation_date * 1000)::DATE AS day,
       creation_date,
       title,
       string_agg(keyword, ',' ORDER BY keyword) AS keywords
FROM question_archive
JOIN $tracked_keywords ON list_contains(tags, keyword)
JOIN $reporting_period ON epoch_ms(creation_date * 1000)::DATE BETWEEN first_day AND last_day
GROUP BY ALL
