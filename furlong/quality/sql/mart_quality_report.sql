WITH dim_races AS {{race_dimension}},
dim_horses AS {{horse_dimension}},
participations AS {{participation_fact}},
checked (table_name, cells) AS (
    SELECT 'dim_course', to_json(dim_races) FROM dim_races
    UNION ALL SELECT 'dim_participant', to_json(dim_horses) FROM dim_horses
    UNION ALL SELECT 'fct_course_participant', to_json(participations) FROM participations
    UNION ALL SELECT 'agg_driver', to_json(one) FROM {{driver_performance}} AS one
    UNION ALL SELECT 'agg_entraineur', to_json(one) FROM {{trainer_performance}} AS one
    UNION ALL SELECT 'agg_hippodrome', to_json(one) FROM {{race_profile_stats}} AS one
),
rules (table_name, rule_name, column_names) AS (VALUES
    ('dim_course', 'not_null', [
        'course_id_naturel', 'date_str', 'course_date', 'course_discipline', 'course_distance',
        'source_file'
    ]),
    ('dim_course', 'unique', ['course_id_naturel']),
    ('dim_participant', 'not_null', ['participant_id_cheval', 'participant_nom', 'source_file']),
    ('dim_participant', 'unique', ['participant_id_cheval']),
    ('fct_course_participant', 'not_null', [
        'course_id', 'participant_id_cheval', 'participant_num', 'participant_nombre_courses',
        'is_gagnant', 'is_top_3'
    ]),
    ('agg_driver', 'not_null', ['driver', 'nb_participations', 'nb_victoires', 'nb_top_3']),
    ('agg_driver', 'unique', ['driver']),
    ('agg_entraineur', 'not_null', ['entraineur', 'nb_participations', 'nb_victoires', 'nb_top_3']),
    ('agg_entraineur', 'unique', ['entraineur']),
    ('agg_hippodrome', 'not_null', [
        'conditions_course', 'course_discipline', 'course_distance', 'nb_courses'
    ])
)
SELECT * FROM {{rule_failures}}
UNION ALL
SELECT 'fct_course_participant', 'course_id', 'relationships', count(course_id)
FROM participations ANTI JOIN dim_races ON course_id = course_id_naturel
UNION ALL
SELECT 'fct_course_participant', 'participant_id_cheval', 'relationships',
    count(participant_id_cheval)
FROM participations ANTI JOIN dim_horses USING (participant_id_cheval)
