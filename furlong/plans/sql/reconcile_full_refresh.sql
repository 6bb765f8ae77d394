WITH load_days AS (SELECT DATE '2026-03-27' + unnest([0, 1, 2, 3]) AS file_day),
merged_fact AS MATERIALIZED {{fact_after_refresh}},
raw_now AS MATERIALIZED {{raw_after_upsert}},
rebuilt_fact AS MATERIALIZED (
    WITH raw_course AS (SELECT * FROM raw_now WHERE table_name = 'raw_course'),
    raw_participant AS (SELECT * FROM raw_now WHERE table_name = 'raw_participant')
    SELECT * FROM {{fact_from_raw}}
),
differing AS (
    SELECT DISTINCT course_id AS race, participant_id_cheval AS horse
    FROM (
        (FROM merged_fact EXCEPT ALL FROM rebuilt_fact)
        UNION ALL
        (FROM rebuilt_fact EXCEPT ALL FROM merged_fact)
    )
),
counted AS (
    SELECT
        race, horse,
        (SELECT count(*) FROM merged_fact WHERE course_id = race AND participant_id_cheval = horse)
            AS merged_rows,
        (SELECT count(*) FROM rebuilt_fact WHERE course_id = race AND participant_id_cheval = horse)
            AS rebuilt_rows,
        EXISTS (
            FROM merged_fact SEMI JOIN rebuilt_fact USING (course_id, participant_num)
            WHERE course_id = race AND participant_id_cheval = horse
        ) AS cloth_is_worn
    FROM differing
)
SELECT
    race AS course_id, horse AS participant_id_cheval, merged_rows, rebuilt_rows,
    CASE
        WHEN merged_rows = 0 THEN 'added'
        WHEN rebuilt_rows > 0 THEN 'altered'
        WHEN cloth_is_worn THEN 'id_changed'
        ELSE 'vanished'
    END AS difference
FROM counted
