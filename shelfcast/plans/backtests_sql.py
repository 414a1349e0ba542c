"""DuckDB SQL reference queries for the backtests of baselines and supplied forecasts."""

from shelfcast.plans.common_sql import WITH_PANEL, WITH_SOURCES

BACKTEST_FOLDS = f"""{WITH_PANEL},
weeks AS (
    SELECT week, count(*) AS row_count, sum(demand) AS demand
    FROM panel WHERE week > DATE '2024-01-01' GROUP BY week
)
SELECT week AS validation_week, min(week) OVER earlier AS train_first_week,
       max(week) OVER earlier AS train_last_week,
       (sum(row_count) OVER earlier)::BIGINT AS train_rows, row_count AS validation_rows,
       sum(demand) OVER earlier AS train_demand, demand AS validation_demand
FROM weeks WINDOW earlier AS (ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY week >= DATE '2024-03-04'
"""

ERROR_METRICS = """
       avg(abs(demand - prediction)) AS mae,
       sum(abs(demand - prediction)) / nullif(sum(demand), 0) AS wape,
       sum(prediction - demand) / nullif(sum(demand), 0) AS bias"""

_WITH_METRICS = f"""{WITH_PANEL},
recent AS (
    SELECT *, list(demand) OVER (PARTITION BY store_id, product_id ORDER BY week
                                 ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS earlier
    FROM panel QUALIFY week >= DATE '2024-03-04'
),
spans AS (
    SELECT *, unnest(['naive_lag_1', 'media_movil_2', 'media_movil_4']) AS model,
           unnest([1, 2, 4]) AS span
    FROM recent
),
baselines AS (
    SELECT week, store_id, product_id, demand, model, 0.5::DOUBLE AS quantile,
           list_avg(earlier[-span:]) AS prediction,
           list_avg(list_append(earlier, demand)[-span:]) AS next_prediction
    FROM spans
),
quantile_forecasts AS (
    SELECT 'supplied' AS kind, model, week, demand, [demand_p10, demand_p50, demand_p90] AS guesses
    FROM estimates JOIN panel USING (store_id, product_id, week)
    UNION ALL
    SELECT 'recent', 'recent_8', week, demand,
           list_aggregate(earlier, 'quantile_cont', [0.1, 0.5, 0.9])
    FROM recent
),
guesses AS (
    SELECT kind, model || unnest(['_p10', '_p50', '_p90']) AS model, week,
           unnest([0.1, 0.5, 0.9])::DOUBLE AS quantile, demand, unnest(guesses) AS guess
    FROM quantile_forecasts
),
predictions AS (
    SELECT * EXCLUDE (guess), greatest(guess, 0) AS prediction FROM guesses WHERE guess IS NOT NULL
    UNION ALL SELECT 'baseline', model, week, quantile, demand, prediction FROM baselines
),
metrics AS (
    SELECT kind, model, week, quantile, {ERROR_METRICS},
           avg(greatest(quantile * (demand - prediction), (quantile - 1) * (demand - prediction)))
               AS pinball_loss,
           avg((demand <= prediction + CASE kind WHEN 'recent' THEN 1e-9 ELSE 0 END)::INT)
               AS coverage,
           sum(demand) AS actual_total, sum(prediction) AS predicted_total, count(*) AS n
    FROM predictions GROUP BY kind, model, week, quantile
),
medians AS (
    SELECT model, avg(mae) AS mae_mean, avg(wape) AS wape_mean, avg(bias) AS bias_mean,
           avg(pinball_loss) AS pinball_mean, stddev_samp(wape) AS wape_std,
           count(DISTINCT week) AS week_count
    FROM metrics WHERE quantile = 0.5 AND kind <> 'recent' GROUP BY model
)"""

BASELINE_PREDICTIONS = f"""{_WITH_METRICS}
SELECT * EXCLUDE (next_prediction) FROM baselines
"""

BASELINE_BACKTEST = f"""{_WITH_METRICS}
SELECT * EXCLUDE (kind) FROM metrics WHERE kind = 'baseline'
"""

ESTIMATE_METRICS = f"""{_WITH_METRICS}
SELECT * EXCLUDE (kind) FROM metrics WHERE kind = 'supplied'
"""

RECENT_QUANTILE_BACKTEST = f"""{_WITH_METRICS}
SELECT * EXCLUDE (kind) FROM metrics WHERE kind = 'recent'
"""

ACCURACY_BY_CITY_PRODUCT = f"""{_WITH_METRICS}
SELECT model, coalesce(city, 'DESCONOCIDO') AS city, product_id, {ERROR_METRICS},
       sum(demand) AS actual_total, count(*) AS n
FROM baselines LEFT JOIN stores USING (store_id) GROUP BY ALL
"""

BEST_BASELINE_PER_SERIES = f"""{_WITH_METRICS},
errors AS (
    SELECT store_id, product_id, model, avg(abs(demand - prediction)) AS mae,
           arg_max(next_prediction, week) AS prediction
    FROM baselines GROUP BY ALL
)
SELECT * FROM errors
QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY mae, model) = 1
"""

MEDIAN_LEADERBOARD = f"""{_WITH_METRICS}
SELECT *, (row_number() OVER (ORDER BY wape_mean NULLS LAST, pinball_mean, model))::INT AS place
FROM medians
"""

QUANTILE_COMPARISON = f"""{_WITH_METRICS},
family AS (
    SELECT model, quantile, avg(pinball_loss) AS pinball_mean, avg(coverage) AS coverage_mean,
           avg(wape) AS wape_mean, avg(bias) AS bias_mean
    FROM metrics WHERE kind = 'supplied' AND contains(model, 'planner') GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY quantile ORDER BY pinball_mean, model))::INT AS place
FROM family
"""

MODEL_SELECTION_RANKING = f"""{_WITH_METRICS},
scored AS (
    SELECT model, wape_mean, bias_mean, wape_std,
           wape_mean + 0.25 * abs(bias_mean) + 0.10 * coalesce(wape_std, 0) AS score
    FROM medians
)
SELECT *, (row_number() OVER (ORDER BY score NULLS LAST, model))::INT AS place FROM scored
"""

QUANTILE_CROSSING_RATE = f"""{WITH_SOURCES},
counted AS (
    SELECT model, week, count(*) AS row_count,
           count(demand_p10 + demand_p50 + demand_p90) AS complete_rows,
           count(demand_p10 + demand_p50 + demand_p90)
               FILTER (demand_p10 > demand_p50 OR demand_p50 > demand_p90) AS crossed_rows
    FROM estimates GROUP BY ALL
)
SELECT *, crossed_rows / nullif(complete_rows, 0) AS crossing_rate FROM counted
"""
