WITH states AS (
         SELECT request_date::DATE AS day,
                job_id,
                list_sort(list_distinct(list(technology))) AS technologies,
                list_sort(list_distinct(list(if(isnan(salary_avg), NULL, salary_avg)))) AS salaries
         FROM job_postings
         GROUP BY ALL
     ),
     days AS (SELECT day, lag(day) OVER (ORDER BY day) AS previous_day FROM (SELECT DISTINCT day FROM states)),
     jobs AS (SELECT job_id, min(day) AS first_day FROM states GROUP BY job_id),
     compared AS (
         SELECT days.day,
                jobs.job_id,
                CASE WHEN days.day = first_day THEN 'opened'
                     WHEN was.day IS NULL AND now.day IS NOT NULL THEN 'reopened'
                     WHEN was.day IS NOT NULL AND now.day IS NULL THEN 'closed'
                     WHEN was.technologies <> now.technologies OR was.salaries <> now.salaries THEN 'edited'
                END AS change_type,
                coalesce(was.technologies, []) AS earlier,
                coalesce(now.technologies, []) AS later,
                coalesce(was.salaries <> now.salaries, false) AS salary_changed
         FROM days
         JOIN jobs ON first_day <= days.day
         LEFT JOIN states was ON was.job_id = jobs.job_id AND was.day = previous_day
         LEFT JOIN states now ON now.job_id = jobs.job_id AND now.day = days.day
         WHERE previous_day IS NOT NULL
     )
SELECT day,
       job_id,
       change_type,
       (len(later) - len(list_intersect(earlier, later)))::INT AS technologies_added,
       (len(earlier) - len(list_intersect(earlier, later)))::INT AS technologies_removed,
       salary_changed
FROM compared
WHERE change_type IS NOT NULL
