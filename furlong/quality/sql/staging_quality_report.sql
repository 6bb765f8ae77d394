WITH checked (table_name, cells) AS (
    SELECT 'stage_races', to_json(one) FROM {{stage_races}} AS one
    UNION ALL
    SELECT 'stage_runners', to_json(one) FROM {{stage_runners}} AS one
),
rules (table_name, rule_name, column_names) AS (
    SELECT unnest(['stage_races', 'stage_runners']), 'not_null', [
        'raw_id', 'source_file', 'file_hash', 'ingested_at', 'course_num_ordre', 'course_id_naturel'
    ]
    UNION ALL VALUES
    ('stage_races', 'not_null', ['date_str', 'reunion_num_officiel', 'course_num_reunion']),
    ('stage_races', 'unique', ['course_id_naturel']),
    ('stage_runners', 'not_null', [
        'course_date', 'reunion_num', 'participant_course_id_naturel', 'participant_nom',
        'participant_num'
    ]),
    ('stage_runners', 'unique', ['participant_course_id_naturel'])
)
SELECT * FROM {{rule_failures}}
