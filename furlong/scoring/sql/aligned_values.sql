-- Each candidate's value of each feature of each model.
WITH listed AS (
    SELECT
        model_run, categorical_cols,
        generate_subscripts(feature_cols, 1)::INT AS feature_num,
        unnest(feature_cols) AS feature_name
    FROM model_runs
),
cells AS (
    UNPIVOT (
        SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM runner_features
    ) ON COLUMNS(* EXCLUDE (row_id)) INTO NAME feature_name VALUE cell
),
wanted AS (
    SELECT *, unnest((SELECT list(row_id) FROM {{candidates}})) AS row_id FROM listed
)
SELECT
    model_run, row_id, feature_num, feature_name,
    CASE
        WHEN feature_name IN categorical_cols THEN NULL
        WHEN feature_name = 'driver_change' THEN (cell = 'true')::DOUBLE
        WHEN feature_name LIKE 'indice%' AND cell LIKE '%inf' THEN cell::DOUBLE
        WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(cell AS DOUBLE)
    END AS numeric_value,
    if(feature_name IN categorical_cols, cell, NULL) AS category_value
FROM wanted LEFT JOIN cells USING (row_id, feature_name)
