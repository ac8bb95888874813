SELECT technology,
       count(*) AS row_count,
       count(DISTINCT job_id) AS job_count,
       count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, technology) AS position
FROM job_postings
WHERE technology IS NOT NULL
GROUP BY technology
