WITH numeric_features AS (
    SELECT unnest(feature_cols) AS feature_name FROM model_runs WHERE model_run = 'run_04'
    EXCEPT
    SELECT unnest(categorical_cols) FROM model_runs WHERE model_run = 'run_04'
),
dated AS (
    SELECT feature_name, numeric_value AS value, course_date >= '2026-03-01' AS is_recent
    FROM {{align_features}} JOIN runner_features USING (row_id)
    WHERE course_date IS NOT NULL
),
sorted AS (
    SELECT feature_name, list(value ORDER BY value) AS baseline
    FROM dated WHERE NOT is_recent AND value IS NOT NULL GROUP BY feature_name
),
deciles AS (
    SELECT
        feature_name,
        list_transform(range(1, 10), lambda k: baseline[(k * len(baseline) + 9) // 10]) AS cuts
    FROM sorted
),
binned AS (
    SELECT
        feature_name, is_recent,
        if(value IS NULL, 10, coalesce(len(list_filter(cuts, lambda cut: cut < value)), 0)) AS bin
    FROM dated LEFT JOIN deciles USING (feature_name)
),
counted AS (
    SELECT
        feature_name, bin,
        count(*) FILTER (NOT is_recent) AS earlier, count(*) FILTER (is_recent) AS later
    FROM (SELECT feature_name, unnest(range(11)) AS bin FROM numeric_features)
    LEFT JOIN binned USING (feature_name, bin)
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        (earlier + 0.5) / (sum(earlier) OVER (PARTITION BY feature_name) + 5.5::DOUBLE) AS was,
        (later + 0.5) / (sum(later) OVER (PARTITION BY feature_name) + 5.5::DOUBLE) AS now
    FROM counted
)
SELECT
    feature_name, sum(earlier)::BIGINT AS baseline_rows, sum(later)::BIGINT AS recent_rows,
    arg_max(earlier, bin) AS baseline_missing, arg_max(later, bin) AS recent_missing,
    sum((now - was) * ln(now / was)) AS psi
FROM shares
GROUP BY feature_name
