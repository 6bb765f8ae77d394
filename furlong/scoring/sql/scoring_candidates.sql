SELECT course_date, course_heure_depart_ts, race_id, horse_id, row_id, participant_num
FROM {{candidates}}
