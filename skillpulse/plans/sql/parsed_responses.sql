-- One row per landed Q&A response, with its JSON document and its items if it has any.
WITH once AS (SELECT response_id, object_type, fetched_at, body, count(*) AS deliveries FROM qa_responses GROUP BY ALL),
     parsed AS (SELECT * EXCLUDE (body), (CASE WHEN json_valid(body) THEN body END)::JSON AS document FROM once)
SELECT *, CASE WHEN json_type(document, '$.items') = 'ARRAY' THEN json_extract(document, '$.items[*]') END AS items
FROM parsed
