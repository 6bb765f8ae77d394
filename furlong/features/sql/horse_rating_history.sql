WITH RECURSIVE met AS MATERIALIZED (
    SELECT
        *,
        date_trunc('quarter', race_date)::DATE AS quarter_start,
        dense_rank() OVER (ORDER BY date_trunc('quarter', race_date)) AS step,
        count(*) OVER (PARTITION BY course_id_naturel, horse_id) AS opponents
    FROM {{duels}}
),
ratings (step, horse_id, quarter_start, races, rating_before, rating_after) AS (
    SELECT DISTINCT 0, horse_id, NULL::DATE, 0::BIGINT, 1500::DOUBLE, 1500::DOUBLE FROM met
    UNION ALL
    SELECT
        me.step + 1, me.horse_id, max(met.quarter_start), count(DISTINCT course_id_naturel),
        me.rating_after,
        me.rating_after + coalesce(sum(
            32 * (score - 1 / (1 + pow(10, (rival.rating_after - me.rating_after) / 400)))
            / opponents
        ), 0)
    FROM ratings AS me
    LEFT JOIN met ON met.horse_id = me.horse_id AND met.step = me.step + 1
    LEFT JOIN ratings AS rival ON rival.horse_id = met.rival_id
    WHERE me.step < (SELECT max(step) FROM met)
    GROUP BY me.step, me.horse_id, me.rating_after
)
SELECT * EXCLUDE (step) FROM ratings WHERE races > 0
