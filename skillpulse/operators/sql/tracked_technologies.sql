-- The registry's non-empty entries in their order of priority.
SELECT technology, row_number() OVER (ORDER BY import_ts, posting_count DESC, technology) AS position
FROM tech_registry
WHERE technology <> ''
