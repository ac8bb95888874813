-- The three daily series on the days and tags of the interest series, before filling.
SELECT day, tag, interest, interest_index, job_count, job_index, salary_avg, qa_count, qa_index
FROM $interest_daily_index
LEFT JOIN $job_demand_index USING (day, tag)
LEFT JOIN $qa_activity_index USING (day, tag)
