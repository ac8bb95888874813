WITH weekly AS (
         SELECT date_trunc('week', day)::DATE AS week_start, skill, count(DISTINCT job_id) AS job_count
         FROM $skill_postings
         GROUP BY ALL
     ),
     ranked AS (
         SELECT *, (rank() OVER (PARTITION BY week_start ORDER BY job_count DESC))::INT AS week_rank FROM weekly
     )
SELECT now.*, coalesce(was.job_count, 0) AS previous_count, was.week_rank - now.week_rank AS rank_gain
FROM ranked now
LEFT JOIN ranked was ON was.skill = now.skill AND was.week_start = now.week_start - 7
