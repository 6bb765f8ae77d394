-- One dated race per key from the raw programmes.
WITH staged AS (
    SELECT * FROM {{fitting_races}}
    QUALIFY row_number() OVER (
        PARTITION BY course_id_naturel ORDER BY ingested_at DESC, source_file DESC, element_num DESC
    ) = 1
)
SELECT * FROM {{with_race_dates}}
