WITH raced AS (
    SELECT
        participant_entraineur AS entraineur, course_heure_depart, course_id_naturel,
        if(bool_or(is_gagnant), 'W', 'L') AS result
    FROM {{starts}}
    WHERE participant_entraineur IS NOT NULL
    GROUP BY ALL
),
careers AS (
    SELECT
        entraineur,
        string_agg(result, '' ORDER BY course_heure_depart, course_id_naturel) AS results,
        list(course_id_naturel ORDER BY course_heure_depart, course_id_naturel) AS race_keys
    FROM raced
    GROUP BY entraineur
)
SELECT
    entraineur,
    length(results) AS races,
    length(replace(results, 'L', '')) AS races_won,
    length(list_max(string_split(results, 'W'))) AS longest_run,
    if(longest_run > 0, race_keys[strpos(results, repeat('L', longest_run))], NULL)
        AS longest_run_from,
    length(split_part(results, 'W', -1)) AS current_run
FROM careers
