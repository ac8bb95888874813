WITH signals AS (
    SELECT day, tag, 'qa' AS signal, qa_count::DOUBLE AS level FROM $qa_activity_index
    UNION ALL
    SELECT day, tag, 'interest', interest FROM $interest_daily_index
)
SELECT s.tag,
       signal,
       (j.day - s.day)::INT AS lag_days,
       count(*)::INT AS pair_count,
       CASE WHEN count(DISTINCT level) = 1 OR count(DISTINCT job_count) = 1 THEN NULL
            WHEN abs(corr(level, job_count)) <= 1e-9 THEN 0
            ELSE corr(level, job_count)
       END AS correlation
FROM signals s
JOIN $job_demand_index j ON j.tag = s.tag AND abs(j.day - s.day) <= 7
GROUP BY 1, 2, 3
HAVING count(*) >= 3
