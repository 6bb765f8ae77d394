WITH races AS {{archived_races}},
runners AS (WITH staged AS {{current_runners}} SELECT * FROM {{with_clean_values}})
SELECT * FROM {{fact_rows}}
