WITH decoded AS (
    SELECT
        participant_course_id_naturel,
        regexp_extract_all(
            regexp_replace(coalesce(participant_musique, ''), '\([^)]*\)', '', 'g'),
            '([0-9DAT])[amphs]', 1
        ) AS marks,
        list_transform(marks, lambda mark: try_cast(replace(mark, '0', '10') AS INT)) AS places
    FROM {{current_runners}}
)
SELECT
    participant_course_id_naturel,
    len(marks)::INT AS runs,
    len(list_filter(marks, lambda mark: mark = '1'))::INT AS wins,
    len(list_filter(marks, lambda mark: mark IN ('1', '2', '3')))::INT AS top3,
    len(list_filter(marks, lambda mark: mark IN ('D', 'A', 'T')))::INT AS failures,
    marks[1] AS last_mark,
    list_avg(places) AS mean_place
FROM decoded
