WITH hired AS (
         SELECT DISTINCT job_id, skill AS name
         FROM $skill_postings
         JOIN $reporting_period ON day BETWEEN first_day AND last_day
     ),
     asked AS (
         SELECT DISTINCT question_id, lower(tag) AS name
         FROM $question_tags
         JOIN $reporting_period ON day BETWEEN first_day AND last_day
     ),
     shares AS (
         SELECT name,
                count(job_id) AS job_count,
                count(question_id) AS question_count,
                count(job_id) / (SELECT nullif(count(DISTINCT job_id), 0) FROM hired) AS job_share,
                count(question_id) / (SELECT nullif(count(DISTINCT question_id), 0) FROM asked) AS question_share
         FROM (SELECT * FROM hired UNION ALL BY NAME SELECT * FROM asked)
         GROUP BY name
     )
SELECT *, job_share / nullif(question_share, 0) AS demand_ratio
FROM shares
