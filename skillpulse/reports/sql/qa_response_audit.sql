WITH rejects AS (SELECT response_id, count(reason) AS rejected FROM $landed_items GROUP BY response_id)
SELECT response_id,
       object_type,
       deliveries,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN items IS NULL THEN 'no_items'
            ELSE 'ok'
       END AS status,
       coalesce(len(items), 0) AS item_count,
       coalesce(rejected, 0) AS rejected_items,
       coalesce((document -> '$.has_more')::VARCHAR = 'true', false) AS has_more,
       coalesce(
           json_type(document, '$.quota_remaining') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           AND try_cast(document ->> '$.quota_remaining' AS DOUBLE) < 100,
           false
       ) AS low_quota
FROM $parsed_responses
LEFT JOIN rejects USING (response_id)
