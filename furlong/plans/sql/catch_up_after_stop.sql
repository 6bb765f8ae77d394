WITH load_days AS (SELECT DATE '2026-03-27' + unnest([0, 1, 2, 3]) AS file_day),
fact AS {{fact_after_refresh}},
races AS {{races_after_refresh}}
SELECT * FROM {{trainer_records}}
