WITH days AS (SELECT DATE '2022-04-14' + n::INT AS day FROM range(DATE '2022-07-02' - DATE '2022-04-14') t(n)),
     leaders AS (
         SELECT day, technology, count(*) AS posting_count
         FROM days
         JOIN job_postings ON request_date::DATE <= day AND technology IS NOT NULL
         GROUP BY day, technology
         QUALIFY row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, technology) <= 10
     ),
     entries AS (
         SELECT technology, min(day) AS import_day, arg_min(posting_count, day) AS posting_count
         FROM leaders
         GROUP BY technology
     )
SELECT *, (row_number() OVER (ORDER BY import_day, posting_count DESC, technology))::INT AS position
FROM entries
