-- The races in `staged` with their start instant and its date in Paris.
SELECT
    *,
    epoch_ms(course_heure_depart) AT TIME ZONE 'UTC' AS course_heure_depart_ts,
    (course_heure_depart_ts AT TIME ZONE 'Europe/Paris')::DATE AS course_date
FROM staged
