SELECT tag,
       window_start,
       window_start + 5 AS window_end,
       count(*) AS readings,
       avg(score) AS mean_score,
       max(score) AS peak_score
FROM (SELECT *, ts::DATE - unnest([0, 1, 2, 3, 4]) AS window_start FROM $tag_readings)
GROUP BY tag, window_start
