WITH daily AS (
    SELECT
        prediction_date, count(*) AS bets, count(*) FILTER (won) AS wins,
        sum(gained)::DECIMAL(18, 2) AS profit,
        (sum(sum(gained)) OVER (ORDER BY prediction_date))::DECIMAL(18, 2) AS cumulative_profit
    FROM {{top_pick_bets}}
    GROUP BY prediction_date
)
SELECT
    *,
    (
        greatest(max(cumulative_profit) OVER (ORDER BY prediction_date), 0) - cumulative_profit
    )::DECIMAL(18, 2) AS drawdown
FROM daily
