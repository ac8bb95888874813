WITH spellings AS (
    SELECT technology,
           translate(lower(technology), ' .-/' || chr(160), '') AS folded,
           count(DISTINCT job_id) AS job_count
    FROM job_postings
    GROUP BY technology
)
SELECT technology,
       folded,
       first_value(technology) OVER (PARTITION BY folded ORDER BY job_count DESC, technology) AS canonical,
       job_count,
       technology IN (SELECT technology FROM tech_registry) AS is_tracked
FROM spellings
WHERE folded <> ''
QUALIFY count(*) OVER (PARTITION BY folded) > 1
