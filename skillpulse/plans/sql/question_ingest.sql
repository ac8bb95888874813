SELECT question_id, tags, creation_date, last_activity_date, title, is_answered, score,
       owner_user_id, owner_display_name, NULL::BIGINT AS owner_accept_rate, NULL::VARCHAR AS owner_link,
       NULL::BIGINT AS bounty_amount, NULL::BIGINT AS locked_date, fetched_at
FROM questions
UNION ALL
SELECT question_id, tags, creation_date, last_activity_date,
       item ->> '$.title',
       try_cast(item ->> '$.is_answered' AS BOOLEAN),
       try_cast(item ->> '$.score' AS BIGINT),
       try_cast(item ->> '$.owner.user_id' AS BIGINT),
       item ->> '$.owner.display_name',
       try_cast(item ->> '$.owner.accept_rate' AS BIGINT),
       item ->> '$.owner.link',
       try_cast(item ->> '$.bounty_amount' AS BIGINT),
       try_cast(item ->> '$.locked_date' AS BIGINT),
       fetched_at
FROM $landed_items
WHERE object_type = 'questions' AND reason IS NULL
