-- Each technology's mean score over all comparisons with another tracked one.
SELECT feed, ts, keyword AS technology, round_even(sum(score)::DOUBLE / count(*), 0) AS score
FROM $interest_readings
WHERE len(keywords) = 2
  AND keywords[1] <> keywords[2]
  AND keywords[1] IN (SELECT technology FROM $tracked_technologies)
  AND keywords[2] IN (SELECT technology FROM $tracked_technologies)
GROUP BY ALL
