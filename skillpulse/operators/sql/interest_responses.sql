-- The responses of both search-interest feeds.
SELECT 'hourly' AS feed, * FROM interest_hourly
UNION ALL
SELECT 'alltime' AS feed, * FROM interest_alltime
