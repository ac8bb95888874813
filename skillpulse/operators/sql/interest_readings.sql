-- One row per response, point and keyword that has a time and a score.
WITH points AS (SELECT feed, request_id, fetched_at, keywords, unnest(points) AS point FROM $interest_responses),
     cells AS (SELECT *, unnest(range(1, len(keywords) + 1)) AS i FROM points)
SELECT feed, request_id, fetched_at, keywords, keywords[i] AS keyword, point.ts AS ts, point.scores[i] AS score
FROM cells
WHERE point.ts IS NOT NULL AND point.scores[i] IS NOT NULL
