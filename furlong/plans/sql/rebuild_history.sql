WITH nothing_yet AS (SELECT * FROM raw_course WHERE false),
loaded AS MATERIALIZED (
    WITH raw_course AS (FROM nothing_yet), raw_participant AS (FROM nothing_yet)
    SELECT * FROM {{raw_after_backfill}}
)
SELECT * FROM (
    WITH raw_course AS (SELECT * FROM loaded WHERE table_name = 'raw_course'),
    raw_participant AS (SELECT * FROM loaded WHERE table_name = 'raw_participant'),
    fact AS {{fact_from_raw}},
    races AS {{cleaned_races}}
    SELECT * FROM {{driver_records}}
)
