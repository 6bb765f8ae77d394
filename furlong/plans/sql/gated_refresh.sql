-- Only the rules that can still fail once the earlier layers have passed are spelled out.
WITH staged_races AS {{fitting_races}},
staged_runners AS {{fitting_runners}},
races AS {{cleaned_races}},
runners AS {{cleaned_runners}},
verdicts AS (
    SELECT file_day, 1 AS layer, unnest([
        count(file_hash) < count(*),
        count(reunion_num_officiel) < count(*),
        count(course_num_reunion) < count(*),
        count(course_num_ordre) < count(*),
        count(DISTINCT course_id_naturel) < count(*)
    ]) AS failed
    FROM staged_races GROUP BY file_day
    UNION ALL
    SELECT file_day, 1, unnest([
        count(file_hash) < count(*),
        count(reunion_num) < count(*),
        count(course_num_ordre) < count(*),
        count(participant_nom) < count(*),
        count(participant_num) < count(*),
        count(DISTINCT participant_course_id_naturel) < count(*)
    ])
    FROM staged_runners GROUP BY file_day
    UNION ALL
    SELECT file_day, 1, true FROM (
        SELECT file_day FROM {{listed_races}}
        ANTI JOIN staged_races USING (source_file, element_num)
        UNION
        SELECT file_day FROM {{listed_runners}}
        ANTI JOIN staged_runners USING (source_file, element_num)
    )
    UNION ALL
    SELECT runners.file_day, 2, unnest([
        count(participant_id_cheval) < count(*), count(races.file_day) < count(*)
    ])
    FROM runners LEFT JOIN races USING (course_id_naturel) GROUP BY runners.file_day
    UNION ALL
    SELECT file_day, 3, unnest([
        count(course_date) < count(*),
        count(course_discipline) < count(*),
        count(course_distance) < count(*)
    ])
    FROM races GROUP BY file_day
    UNION ALL
    SELECT file_day, 3, unnest([
        count(course_conditions) < count(*),
        count(course_discipline) < count(*),
        count(course_distance) < count(*)
    ])
    FROM races SEMI JOIN runners USING (course_id_naturel) GROUP BY file_day
    UNION ALL
    SELECT file_day, 3, count(participant_nombre_courses) < count(*) FROM runners GROUP BY file_day
),
stopped AS (
    SELECT file_day, layer, count(*) AS rules FROM verdicts WHERE failed GROUP BY file_day, layer
    QUALIFY layer = min(layer) OVER (PARTITION BY file_day)
)
SELECT
    file_day,
    ['staging', 'clean', 'marts'][layer] AS failed_layer,
    coalesce(rules, 0) AS failed_rules,
    if(layer IS NULL, coalesce(entered, 0), 0) AS published_runners
FROM (SELECT DISTINCT file_day FROM {{raw_documents}} WHERE file_day IS NOT NULL)
LEFT JOIN stopped USING (file_day)
LEFT JOIN (SELECT file_day, count(*) AS entered FROM runners GROUP BY file_day) USING (file_day)
