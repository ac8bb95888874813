-- The ten technologies with the most lake rows, as registry rows.
SELECT technology, TIMESTAMP '2022-07-01 06:00:00' AS import_ts, count(*) AS posting_count
FROM job_postings
WHERE technology IS NOT NULL
GROUP BY technology
ORDER BY posting_count DESC, technology
LIMIT 10
