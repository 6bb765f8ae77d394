-- Each candidate's score and rank under each model that has trees, by walking them node by node.
WITH RECURSIVE inputs AS MATERIALIZED {{aligned_values}},
walk (model_run, row_id, tree_num, node_num) AS (
    SELECT model_run, row_id, tree_num, 1
    FROM (SELECT DISTINCT model_run, row_id FROM inputs)
    JOIN (SELECT DISTINCT model_run, tree_num FROM model_nodes) USING (model_run)
    UNION ALL
    SELECT model_run, row_id, tree_num, 2 * node_num + if(
        CASE
            WHEN category_value IS NOT NULL THEN list_contains(categories, category_value)
            WHEN numeric_value IS NOT NULL THEN numeric_value <= threshold
            ELSE missing_left
        END, 0, 1
    )
    FROM walk
    JOIN model_nodes USING (model_run, tree_num, node_num)
    LEFT JOIN inputs USING (model_run, row_id, feature_name)
    WHERE feature_name IS NOT NULL
),
scores AS (
    SELECT
        model_run, row_id,
        coalesce(sum(leaf_value) FILTER (feature_name IS NULL), 0) AS pred_score
    FROM walk LEFT JOIN model_nodes USING (model_run, tree_num, node_num)
    GROUP BY ALL
)
SELECT
    *,
    (row_number() OVER (
        PARTITION BY model_run, race_id ORDER BY pred_score DESC, horse_id, row_id
    ))::INT AS pred_rank
FROM runner_features JOIN scores USING (row_id)
