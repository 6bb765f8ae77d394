WITH changes AS (
    SELECT
        horse_id, race_date, is_gagnant, participant_entraineur AS entraineur,
        row_number() OVER career AS step,
        participant_entraineur IS DISTINCT FROM lag(participant_entraineur) OVER career AS opens
    FROM {{entries}}
    WHERE horse_id <> '' AND course_heure_depart IS NOT NULL AND participant_entraineur IS NOT NULL
    WINDOW career AS (
        PARTITION BY horse_id ORDER BY course_heure_depart, participant_course_id_naturel
    )
),
numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY horse_id ORDER BY step))::INT AS spell_num
    FROM changes
)
SELECT
    horse_id, spell_num, entraineur, min(race_date) AS valid_from,
    lead(min(race_date)) OVER (PARTITION BY horse_id ORDER BY spell_num) AS valid_to,
    count(*) AS entries, count(*) FILTER (is_gagnant) AS wins
FROM numbered
GROUP BY horse_id, spell_num, entraineur
