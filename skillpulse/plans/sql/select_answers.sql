SELECT answer_id, question_id, epoch_ms(creation_date * 1000)::DATE AS day,
       creation_date, last_activity_date, score, is_accepted, owner_user_id
FROM $answer_dedup
JOIN $reporting_period ON epoch_ms(creation_date * 1000)::DATE BETWEEN first_day AND last_day
