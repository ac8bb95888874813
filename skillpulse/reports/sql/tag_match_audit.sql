SELECT tag AS raw_tag,
       keyword,
       question_count,
       tag = keyword AS is_exact,
       (count(*) OVER (PARTITION BY tag) - 1)::INT AS rivals,
       keyword = CASE WHEN contains(tag, 'javascript') THEN 'javascript'
                      WHEN contains(tag, 'java') THEN 'java'
                      ELSE first_value(keyword) OVER (PARTITION BY tag ORDER BY position)
                 END AS is_assigned
FROM (SELECT tag, count(*) AS question_count FROM $question_tags GROUP BY tag)
JOIN $tracked_keywords ON contains(tag, keyword)
