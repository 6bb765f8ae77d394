WITH offers AS (
    SELECT
        course_id_naturel, race_year, all_races,
        unnest(json_extract(try_cast(course_paris_json AS JSON), '$[*]')) AS offer
    FROM (
        SELECT
            *,
            year(course_date)::INT AS race_year,
            count(*) OVER (PARTITION BY year(course_date)) AS all_races
        FROM {{archived_races}} WHERE course_date IS NOT NULL
    )
)
SELECT
    race_year, offer ->> '$.typePari' AS bet_type,
    count(DISTINCT course_id_naturel) AS races,
    count(DISTINCT course_id_naturel) FILTER ((offer ->> '$.enVente') = 'true') AS races_on_sale,
    races / max(all_races) AS coverage,
    min(try_cast(regexp_extract(offer ->> '$.miseBase', '^[+-]?[0-9]+$') AS INT)) AS min_stake,
    max(try_cast(regexp_extract(offer ->> '$.miseBase', '^[+-]?[0-9]+$') AS INT)) AS max_stake
FROM offers
WHERE json_type(offer, '$.typePari') = 'VARCHAR'
GROUP BY race_year, bet_type
