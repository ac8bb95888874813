-- The technologies in lower case, each in the place of its first spelling.
SELECT lower(technology) AS keyword, min(position) AS position
FROM $tracked_technologies
GROUP BY 1
