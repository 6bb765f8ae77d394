-- The rows of five marts in one table, each also whole as text.
SELECT 'dim_course' AS mart, course_id_naturel AS row_key, to_json(one)::TEXT AS whole, *
FROM {{race_dimension}} AS one
UNION ALL BY NAME
SELECT 'dim_participant' AS mart, participant_id_cheval AS row_key, to_json(one)::TEXT AS whole, *
FROM {{horse_dimension}} AS one
UNION ALL BY NAME
SELECT 'agg_driver' AS mart, driver AS row_key, to_json(one)::TEXT AS whole, *
FROM {{driver_performance}} AS one
UNION ALL BY NAME
SELECT 'agg_entraineur' AS mart, entraineur AS row_key, to_json(one)::TEXT AS whole, *
FROM {{trainer_performance}} AS one
UNION ALL BY NAME
SELECT 'agg_hippodrome' AS mart, conditions_course AS row_key, to_json(one)::TEXT AS whole, *
FROM {{race_profile_stats}} AS one
