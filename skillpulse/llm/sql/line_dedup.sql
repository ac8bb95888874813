WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines
), judged AS (
    SELECT *, content <> '' AND count(DISTINCT [source]) OVER (PARTITION BY content) >= 10 AS is_boilerplate
    FROM trimmed
)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT is_boilerplate), '') END AS text,
       count(line) AS n_lines,
       count(*) FILTER (is_boilerplate) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
