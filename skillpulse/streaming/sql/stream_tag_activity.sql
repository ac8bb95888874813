SELECT day, tag, count(*) AS question_count, sum(coalesce(view_count, 0))::BIGINT AS view_sum
FROM $question_tags
GROUP BY day, tag
