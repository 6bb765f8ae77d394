WITH entered AS (SELECT * FROM {{entries}} WHERE horse_id <> '' AND race_date IS NOT NULL),
history AS (
    SELECT
        entry.participant_course_id_naturel, entry.horse_id, entry.race_date,
        past.race_date AS past_date, past.participant_ordre_arrivee AS place,
        past.course_discipline = entry.course_discipline AS same_discipline,
        row_number() OVER (
            PARTITION BY entry.participant_course_id_naturel
            ORDER BY past.course_heure_depart DESC, past.participant_course_id_naturel DESC
        ) AS ago
    FROM entered AS entry
    LEFT JOIN entered AS past
        ON past.horse_id = entry.horse_id AND past.race_date < entry.race_date AND past.is_start
)
SELECT
    participant_course_id_naturel, horse_id, race_date,
    count(past_date) AS prior_starts,
    count(*) FILTER (place = 1) AS prior_wins,
    count(*) FILTER (place <= 3) AS prior_top3,
    count(*) FILTER (place = 1 AND same_discipline) AS discipline_wins,
    (race_date - max(past_date))::INT AS days_since_last,
    max(place) FILTER (ago = 1) AS last_position,
    avg(place) FILTER (ago <= 5 AND place >= 1) AS mean_position_last5
FROM history
GROUP BY participant_course_id_naturel, horse_id, race_date
