WITH asked AS (
         SELECT day, count(*) AS question_count FROM $latest_questions WHERE creation_date > 1649894400 GROUP BY 1
     ),
     answered AS (
         SELECT epoch_ms(creation_date * 1000)::DATE AS day, count(*) AS answer_count
         FROM $answer_dedup
         WHERE creation_date > 1649894400
         GROUP BY 1
     )
SELECT * FROM asked JOIN answered USING (day)
