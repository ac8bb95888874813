SELECT *, (row_number() OVER (ORDER BY import_ts, posting_count DESC, technology))::INT AS position
FROM (
    SELECT technology, import_ts, posting_count, false AS is_new FROM tech_registry
    UNION ALL
    SELECT *, true FROM $top_technologies WHERE technology NOT IN (SELECT technology FROM tech_registry)
)
