-- The runners in `staged` with their normalized parents, horse id and outcome flags.
WITH spellings AS (
    SELECT unnest([participant_nom_pere, participant_nom_mere]) AS spelling FROM staged
),
parents AS {{normalized_names}}
SELECT
    staged.*,
    sire.normalized AS participant_nom_pere_normalized,
    dam.normalized AS participant_nom_mere_normalized,
    if(
        trim(participant_nom, ' ') <> '',
        concat_ws('-', trim(participant_nom, ' '), dam.normalized, sire.normalized),
        NULL
    ) AS rebuilt_key,
    coalesce(participant_id_cheval, rebuilt_key) AS horse_id,
    coalesce(participant_ordre_arrivee = 1, false) AS is_gagnant,
    coalesce(participant_ordre_arrivee <= 3, false) AS is_top_3
FROM staged
JOIN parents AS sire ON sire.spelling IS NOT DISTINCT FROM participant_nom_pere
JOIN parents AS dam ON dam.spelling IS NOT DISTINCT FROM participant_nom_mere
