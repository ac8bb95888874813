WITH RECURSIVE
     nodes AS (
         SELECT object_type, response_id, item_no, fetched_at, NULL::VARCHAR AS field_path, item AS node
         FROM $landed_items
         WHERE object_type IN ('questions', 'answers')
         UNION ALL
         SELECT object_type, response_id, item_no, fetched_at, concat_ws('.', field_path, member.key), member.value
         FROM (SELECT *, unnest(map_entries(try_cast(node AS MAP(VARCHAR, JSON)))) AS member FROM nodes)
     ),
     stored AS (
         SELECT 'questions/' || column_name FROM (DESCRIBE SELECT * FROM questions)
         UNION ALL
         SELECT 'answers/' || column_name FROM (DESCRIBE SELECT * FROM answers)
     )
SELECT object_type,
       field_path,
       count(DISTINCT (response_id, item_no)) AS item_count,
       min(fetched_at) AS first_seen,
       object_type || '/' || replace(field_path, '.', '_') NOT IN (SELECT * FROM stored) AS is_new
FROM nodes
WHERE json_type(node) NOT IN ('OBJECT', 'NULL') AND NOT starts_with(field_path, 'migrated')
GROUP BY object_type, field_path
