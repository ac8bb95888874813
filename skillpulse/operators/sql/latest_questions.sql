-- Each question's latest version with its UTC creation day.
SELECT *, epoch_ms(creation_date * 1000)::DATE AS day
FROM $question_dedup
