-- Both raw tables after yesterday's load. New rows have no id here.
WITH load_days AS (SELECT DATE '2026-03-29' AS file_day) SELECT * FROM {{raw_after_upsert}}
