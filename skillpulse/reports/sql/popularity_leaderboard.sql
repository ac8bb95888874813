WITH mart AS $popularity_mart,
     means AS (
         SELECT now.day, now.tag, avg(was.avg_indexed) AS smoothed, count(*)::INT AS days_used
         FROM mart now
         JOIN mart was ON was.tag = now.tag AND now.day - was.day BETWEEN 0 AND 6 AND was.avg_indexed IS NOT NULL
         GROUP BY ALL
     ),
     ranked AS (
         SELECT *, (row_number() OVER (PARTITION BY day ORDER BY round(smoothed, 6) DESC, tag))::INT AS position
         FROM means
     )
SELECT now.*, was.position - now.position AS position_gain
FROM ranked now
LEFT JOIN ranked was ON was.tag = now.tag AND was.day = now.day - 7
