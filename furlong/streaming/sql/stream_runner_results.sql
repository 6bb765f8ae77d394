-- Each delivery is staged as a raw row of its own, under a folder named for its id.
WITH raw_participant AS (
    SELECT
        delivery_id AS id, concat(delivery_id, '/', name) AS source_file, content AS json_data,
        fetched_at AS ingested_at
    FROM {{judged_deliveries}}
    WHERE subject = 'participant' AND reason IS NULL AND ends_with(name, '.json')
),
staged AS (
    SELECT * FROM {{fitting_runners}}
    WHERE course_date IS NOT NULL AND reunion_num IS NOT NULL AND course_num_ordre IS NOT NULL
        AND participant_num IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY participant_course_id_naturel
        ORDER BY ingested_at DESC, raw_id DESC, element_num DESC
    ) = 1
)
SELECT
    participant_course_id_naturel, course_id_naturel, raw_id AS delivery_id,
    ingested_at AS fetched_at, horse_id, participant_driver, participant_entraineur,
    participant_statut, participant_ordre_arrivee, is_gagnant
FROM {{with_horse_ids}}
