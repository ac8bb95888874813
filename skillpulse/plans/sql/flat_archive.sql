-- The archive's questions in the form of the question log.
SELECT question_id,
       CASE WHEN tags IS NOT NULL THEN '{' || coalesce(array_to_string(tags, ','), '') || '}' END AS tags,
       creation_date, last_activity_date, title, score, bounty_amount,
       owner.user_id AS owner_user_id,
       owner.display_name AS owner_display_name
FROM question_archive
