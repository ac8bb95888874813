SELECT a.technology AS technology_a,
       b.technology AS technology_b,
       count(request_id) AS responses,
       count(*) FILTER (len(points) > 0) AS usable_responses,
       max(fetched_at) FILTER (len(points) > 0) AS last_usable_at
FROM $tracked_technologies a
JOIN $tracked_technologies b ON a.position < b.position
LEFT JOIN interest_alltime ON list_sort(keywords) = list_sort([a.technology, b.technology])
GROUP BY ALL
