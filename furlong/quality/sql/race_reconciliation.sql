WITH races AS (
    SELECT
        course_id_naturel,
        course_nb_declares_partants AS declared,
        if(
            regexp_full_match(course_ordre_arrivee_json, '\s*\[([,\s]*\[[0-9,\s-]*\])+\s*\]\s*'),
            try_cast(try_cast(course_ordre_arrivee_json AS JSON) AS BIGINT[][]),
            NULL
        ) AS finish
    FROM {{current_races}}
),
placed AS (
    SELECT
        races.*, participant_course_id_naturel AS runner, participant_num,
        if(participant_ordre_arrivee >= 1, participant_ordre_arrivee, NULL) AS place,
        list_position(
            list_transform(finish, lambda tied: list_contains(tied, participant_num)), true
        ) AS group_num,
        1 + len(flatten(finish[:group_num])) - len(finish[group_num]) AS official
    FROM races LEFT JOIN {{current_runners}} USING (course_id_naturel)
)
SELECT
    course_id_naturel, declared, count(runner) AS runners_found,
    declared - count(runner) AS field_gap,
    if(finish IS NULL, NULL, count(runner) FILTER (place IS DISTINCT FROM official))
        AS position_mismatches,
    len(list_distinct(flatten(finish))) - count(DISTINCT participant_num) FILTER (group_num > 0)
        AS unknown_finishers
FROM placed
GROUP BY course_id_naturel, declared, finish
