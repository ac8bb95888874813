SELECT feed, request_id, keyword, ts, score
FROM $interest_readings
