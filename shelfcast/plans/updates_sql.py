"""DuckDB SQL queries for the expected final state of the streaming and upserted tables."""

from shelfcast.plans.backtests_sql import ERROR_METRICS
from shelfcast.plans.common_sql import WITH_PANEL, WITH_SOURCES
from shelfcast.plans.deliveries_sql import WITH_DELIVERIES
from shelfcast.plans.exploration_sql import WITH_SERIES_FENCES
from shelfcast.plans.features_sql import WITH_FEATURES
from shelfcast.plans.orders_sql import WITH_PLAN

WEEKLY_DEMAND = f"""{WITH_SOURCES}
SELECT store_id, product_id, week, count(*) AS row_count, coalesce(sum(units), 0) AS net_units,
       greatest(coalesce(sum(units), 0), 0) AS demand
FROM sales WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND week IS NOT NULL GROUP BY ALL
"""

DAILY_SALES_QUALITY = f"""{WITH_SOURCES},
arrivals AS (
    SELECT *, received_at::DATE AS received_date,
           row_number() OVER (PARTITION BY sale_date, store_id, product_id, units
                              ORDER BY received_at) AS sighting
    FROM sales
)
SELECT received_date, count(*) AS row_count, count(*) FILTER (sale_date IS NULL) AS null_dates,
       count(*) FILTER (store_id IS NULL OR product_id IS NULL) AS null_keys,
       count(*) FILTER (units IS NULL) AS null_units, count(*) FILTER (units < 0) AS negative_units,
       count(*) FILTER (received_date - sale_date > 1) AS late_rows,
       count(*) FILTER (sighting > 1) AS duplicate_rows
FROM arrivals GROUP BY ALL
"""

SALES_FILE_RECEIPTS = f"""{WITH_DELIVERIES}
SELECT delivery_id, CASE status WHEN 'ok' THEN 'loaded' ELSE 'rejected' END AS status,
       count(row_no) AS row_count, count(row_no) - count(sale_date) AS null_dates,
       min(sale_date) AS first_date, max(sale_date) AS last_date,
       coalesce(sum(units), 0) AS units_total
FROM checked LEFT JOIN loaded_sales USING (delivery_id)
WHERE file_name = 'ventas_historicas.csv' AND checked.status <> 'missing_file' GROUP BY ALL
"""

NEXT_WEEK_BASELINES = f"""{WITH_FEATURES}
SELECT week, store_id, product_id, lag_1, mean_2, mean_4 FROM features WHERE demand IS NULL
"""

OUTLIER_ALERTS = f"""{WITH_SERIES_FENCES}
SELECT store_id, product_id, week, sum(units) AS units, upper_fence
FROM sales JOIN fences USING (store_id, product_id)
WHERE sale_date > DATE '2024-03-31' GROUP BY ALL HAVING sum(units) > upper_fence
"""

ESTIMATE_ACCURACY = f"""{WITH_SOURCES},
judged AS (
    SELECT model, e.week, e.store_id, e.product_id, greatest(demand_p50, 0) AS prediction,
           greatest(coalesce(sum(units), 0), 0) AS demand
    FROM estimates AS e
    LEFT JOIN sales AS s ON s.store_id = e.store_id AND s.product_id = e.product_id
                        AND sale_date BETWEEN e.week AND e.week + 6
    WHERE demand_p50 IS NOT NULL GROUP BY ALL
)
SELECT model, week, count(*) AS n, {ERROR_METRICS}, sum(demand) AS actual_total FROM judged GROUP BY ALL
"""

CURRENT_ORDERS = f"""{WITH_PLAN}
SELECT model, week, store_id, product_id, stock, target_demand, order_qty FROM plan
"""

MERGED_PANEL = f"""{WITH_PANEL},
early AS (
    SELECT store_id, product_id, week, coalesce(sum(units), 0) AS early_units
    FROM sales
    WHERE received_at < TIMESTAMP '2024-03-25'
      AND sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
    GROUP BY ALL
),
compared AS (
    SELECT *, count(early_units) OVER (PARTITION BY store_id, product_id) > 0 AS was_known
    FROM panel LEFT JOIN early USING (store_id, product_id, week)
)
SELECT store_id, product_id, week, demand, is_imputed,
       CASE WHEN was_known THEN greatest(coalesce(early_units, 0), 0) END AS previous_demand,
       CASE WHEN NOT was_known THEN 'inserted'
            WHEN demand <> previous_demand OR is_imputed <> (early_units IS NULL)::INT
                THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM compared
"""

ROLLED_FEATURES = f"""{WITH_FEATURES},
known AS (
    SELECT DISTINCT store_id, product_id, true AS was_known
    FROM sales
    WHERE received_at < TIMESTAMP '2024-03-25'
      AND sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-24'
)
SELECT features.* EXCLUDE (lag_6), was_known IS NULL OR week = DATE '2024-03-25' AS is_new
FROM features LEFT JOIN known USING (store_id, product_id) WHERE demand IS NOT NULL
"""
