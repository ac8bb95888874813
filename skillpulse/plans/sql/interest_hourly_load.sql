SELECT ts, technology, score
FROM $pairwise_scores
WHERE feed = 'hourly' AND (ts::DATE BETWEEN DATE '2022-06-23' AND DATE '2022-06-27' OR ts::DATE = DATE '2022-06-30')
