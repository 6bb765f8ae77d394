SELECT 'dim_course' AS mart, count(*) AS row_count, NULL::BIGINT AS participations,
    NULL::BIGINT AS wins
FROM {{race_dimension}}
UNION ALL
SELECT 'dim_participant', count(*), NULL, NULL FROM {{horse_dimension}}
UNION ALL
SELECT 'fct_course_participant', count(*), count(*), count(*) FILTER (is_gagnant)
FROM {{participation_fact}}
UNION ALL
SELECT 'agg_driver', count(*), coalesce(sum(nb_participations), 0)::BIGINT,
    coalesce(sum(nb_victoires), 0)::BIGINT
FROM {{driver_performance}}
UNION ALL
SELECT 'agg_entraineur', count(*), coalesce(sum(nb_participations), 0)::BIGINT,
    coalesce(sum(nb_victoires), 0)::BIGINT
FROM {{trainer_performance}}
UNION ALL
SELECT 'agg_hippodrome', count(*), coalesce(sum(nb_participations), 0)::BIGINT, NULL
FROM {{race_profile_stats}}
