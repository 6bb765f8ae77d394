WITH RECURSIVE given AS MATERIALIZED (
    SELECT * FROM (
        SELECT
            participant_course_id_naturel AS runner,
            unnest([nullif(participant_id_cheval, ''), rebuilt_key]) AS horse_key
        FROM {{archived_runners}}
    )
    WHERE horse_key IS NOT NULL
),
links AS MATERIALIZED (
    SELECT DISTINCT a.horse_key AS here, b.horse_key AS there
    FROM given AS a JOIN given AS b USING (runner)
),
reached (horse_key, here) AS (
    SELECT here, there FROM links
    UNION
    SELECT horse_key, there FROM reached JOIN links USING (here)
),
clustered AS (
    SELECT horse_key, min(here) AS cluster_id, count(*) AS cluster_size
    FROM reached GROUP BY horse_key
)
SELECT DISTINCT
    horse_key, cluster_id, cluster_size,
    count(DISTINCT runner) OVER (PARTITION BY cluster_id) AS cluster_runners
FROM clustered JOIN given USING (horse_key)
