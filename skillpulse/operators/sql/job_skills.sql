-- The skills of each job over all its snapshots.
SELECT DISTINCT job_id, skill
FROM $skill_postings
