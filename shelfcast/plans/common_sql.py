"""Common table expressions (CTEs) shared by the DuckDB queries, assuming the default settings."""

WITH_SOURCES = """
WITH sales AS (
    SELECT * REPLACE (CASE WHEN isfinite(units) THEN units END AS units),
           date_trunc('week', sale_date)::DATE AS week
    FROM daily_sales
),
finite_catalog AS (
    SELECT product_id, product_name, category,
           CASE WHEN isfinite(unit_cost) THEN unit_cost END AS unit_cost,
           CASE WHEN isfinite(price) THEN price END AS price,
           CASE WHEN isfinite(holding_cost) THEN holding_cost END AS holding_cost
    FROM product_catalog
),
products AS (
    SELECT *, price - unit_cost AS unit_margin,
           CASE WHEN price > 0 THEN (price - unit_cost) / price END AS margin_pct
    FROM finite_catalog
),
stores AS (
    SELECT store_id, city, CASE WHEN isfinite(store_size) THEN store_size END AS store_size
    FROM store_master
),
estimates AS (
    SELECT model, week, store_id, product_id,
           CASE WHEN isfinite(demand_p10) THEN demand_p10 END AS demand_p10,
           CASE WHEN isfinite(demand_p50) THEN demand_p50 END AS demand_p50,
           CASE WHEN isfinite(demand_p90) THEN demand_p90 END AS demand_p90
    FROM planner_estimates
)"""

WITH_PANEL = f"""{WITH_SOURCES},
weekly AS (
    SELECT store_id, product_id, week, coalesce(sum(units), 0) AS net_units
    FROM sales
    WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
      AND store_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
),
series_weeks AS (
    SELECT store_id, product_id, DATE '2024-01-01' + 7 * unnest(range(13))::INT AS week
    FROM (SELECT DISTINCT store_id, product_id FROM weekly)
),
panel AS (
    SELECT store_id, product_id, week, greatest(coalesce(net_units, 0), 0) AS demand,
           (net_units IS NULL)::INT AS is_imputed
    FROM series_weeks LEFT JOIN weekly USING (store_id, product_id, week)
)"""

FENCES = "greatest(0, q1 - 1.5 * (q3 - q1)) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence"
