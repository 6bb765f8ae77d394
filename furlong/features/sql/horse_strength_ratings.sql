WITH RECURSIVE met AS MATERIALIZED {{duels}},
strengths (iteration, horse_id, duels, points, strength) AS (
    SELECT DISTINCT 0, horse_id, 0::BIGINT, 0::DOUBLE, 1::DOUBLE FROM met
    UNION ALL
    SELECT
        me.iteration + 1, me.horse_id, count(*), sum(score),
        (sum(score) + 1) / (2 / (me.strength + 1) + sum(1 / (me.strength + rival.strength)))
    FROM strengths AS me
    JOIN met USING (horse_id)
    JOIN strengths AS rival ON rival.horse_id = met.rival_id
    WHERE me.iteration < 15
    GROUP BY me.iteration, me.horse_id, me.strength
)
SELECT horse_id, duels, points, strength FROM strengths WHERE iteration = 15
