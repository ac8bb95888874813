WITH parsed AS (
         SELECT *,
                salary_lower_bound AS low,
                salary_upper_bound AS high,
                if(isnan(salary_avg), NULL, salary_avg) AS salary,
                CASE WHEN regexp_full_match(pub_date, '\d\d\.\d\d\.\d{4}') AND pub_date NOT LIKE '%0000'
                     THEN try_strptime(pub_date, '%d.%m.%Y')::DATE END AS published
         FROM job_postings
     ),
     broken AS (
         SELECT job_id, request_date, unnest([
             if(coalesce(technology, '') = '', 'no_technology', NULL),
             if(technology LIKE ' %' OR technology LIKE '% ', 'padded_technology', NULL),
             if(published IS NULL, 'bad_pub_date', NULL),
             if(published > request_date::DATE, 'future_pub_date', NULL),
             if(low IS NULL OR high IS NULL OR salary IS NULL, 'no_salary', NULL),
             if(low > high, 'reversed_salary', NULL),
             if(abs(salary - (low::HUGEINT + high) / 2) > 0.01, 'wrong_midpoint', NULL)
         ]) AS rule_name
         FROM parsed
     )
SELECT job_id, rule_name, count(*) AS row_count, min(request_date) AS first_seen, max(request_date) AS last_seen
FROM broken
WHERE rule_name IS NOT NULL
GROUP BY ALL
