-- The runners in `staged` with the values of the clean table. Rates are rounded in whole numbers.
WITH rated AS (
    SELECT
        *,
        list_transform(
            [participant_nombre_victoires, participant_nombre_places]::HUGEINT[],
            lambda part: if(
                participant_nombre_courses > 0,
                try_cast(
                    sign(part) * (200000000000000000000 * abs(part) + participant_nombre_courses)
                    // (2 * participant_nombre_courses::HUGEINT) * 0.00000000000000000001
                    AS DECIMAL(24, 20)
                ),
                NULL
            )
        ) AS rates
    FROM {{with_horse_ids}}
)
SELECT
    * EXCLUDE (rates) REPLACE (
        horse_id AS participant_id_cheval,
        try_cast(round(participant_cote_directe, 1) AS DECIMAL(5, 1)) AS participant_cote_directe,
        try_cast(round(participant_cote_reference, 1) AS DECIMAL(5, 1))
            AS participant_cote_reference
    ),
    rates[1] AS participant_taux_victoire,
    rates[2] AS participant_taux_place
FROM rated
