-- The days that a run with the default parameters reports on.
SELECT DATE '2022-04-14' AS first_day, DATE '2022-06-30' AS last_day
