-- The fact rows with a whole key that the raw tables give.
WITH races AS {{cleaned_races}}, runners AS {{cleaned_runners}}
SELECT * FROM {{fact_rows}} WHERE course_id IS NOT NULL AND participant_id_cheval IS NOT NULL
