WITH days AS (
         SELECT *, date_trunc('week', day)::DATE AS week_start
         FROM $interest_daily_index
         FULL JOIN (SELECT day, tag, job_count FROM $job_demand_index) USING (day, tag)
         FULL JOIN (SELECT day, tag, qa_count FROM $qa_activity_index) USING (day, tag)
     ),
     loads AS (SELECT week_start, count(DISTINCT day) AS snapshot_days FROM days WHERE job_count > 0 GROUP BY 1),
     salaries AS (
         SELECT date_trunc('week', day)::DATE AS week_start, tag, avg(salary) AS salary_avg
         FROM $tracked_offers
         JOIN $reporting_period ON day BETWEEN first_day AND last_day
         GROUP BY ALL
     ),
     weekly AS (
         SELECT week_start,
                tag,
                coalesce(sum(qa_count), 0)::BIGINT AS mentions,
                avg(interest) AS search_interest,
                coalesce(sum(job_count), 0) / any_value(snapshot_days) AS open_ads,
                any_value(salary_avg) AS salary_avg
         FROM days
         LEFT JOIN loads USING (week_start)
         LEFT JOIN salaries USING (week_start, tag)
         GROUP BY week_start, tag
     ),
     shares AS (
         SELECT *,
                mentions / nullif(sum(mentions) OVER week, 0) AS community_share,
                (rank() OVER (week ORDER BY mentions DESC))::INT AS community_rank,
                open_ads / sum(open_ads) OVER week AS demand_share,
                if(open_ads IS NULL, NULL, rank() OVER (week ORDER BY open_ads DESC))::INT AS demand_rank
         FROM weekly
         WINDOW week AS (PARTITION BY week_start)
     )
SELECT now.week_start, now.tag,
       now.mentions, now.search_interest, now.community_share, now.community_rank,
       now.community_share - was.community_share AS community_share_change,
       now.open_ads, now.salary_avg, now.demand_share, now.demand_rank,
       now.demand_share - was.demand_share AS demand_share_change
FROM shares now
LEFT JOIN shares was ON was.tag = now.tag AND was.week_start = now.week_start - 7
