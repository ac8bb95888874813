SELECT answer_id, question_id, creation_date, last_activity_date, score, is_accepted,
       owner_user_id, owner_display_name, NULL::BIGINT AS owner_accept_rate, NULL::VARCHAR AS owner_link,
       NULL::BIGINT AS community_owned_date, fetched_at
FROM answers
UNION ALL
SELECT answer_id, question_id, creation_date, last_activity_date,
       try_cast(item ->> '$.score' AS BIGINT),
       try_cast(item ->> '$.is_accepted' AS BOOLEAN),
       try_cast(item ->> '$.owner.user_id' AS BIGINT),
       item ->> '$.owner.display_name',
       try_cast(item ->> '$.owner.accept_rate' AS BIGINT),
       item ->> '$.owner.link',
       try_cast(item ->> '$.community_owned_date' AS BIGINT),
       fetched_at
FROM $landed_items
WHERE object_type = 'answers' AND reason IS NULL
