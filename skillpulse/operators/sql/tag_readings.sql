-- The hourly readings of the responses about one tracked keyword.
SELECT lower(keyword) AS tag, ts, score
FROM $interest_readings
WHERE feed = 'hourly' AND len(keywords) = 1 AND lower(keyword) IN (SELECT keyword FROM $tracked_keywords)
