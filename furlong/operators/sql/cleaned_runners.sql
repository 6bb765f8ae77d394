-- One clean runner per key from the raw runner lists.
WITH staged AS (
    SELECT * FROM {{fitting_runners}}
    QUALIFY row_number() OVER (
        PARTITION BY participant_course_id_naturel
        ORDER BY ingested_at DESC, source_file DESC, element_num DESC
    ) = 1
)
SELECT * FROM {{with_clean_values}}
