WITH load_days AS (SELECT DATE '2026-03-30' AS file_day) SELECT * FROM {{fact_after_refresh}}
