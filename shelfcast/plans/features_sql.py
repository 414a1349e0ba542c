"""DuckDB SQL equivalents of the feature engineering jobs."""

from shelfcast.plans.common_sql import WITH_PANEL
from shelfcast.plans.panels_sql import WITH_GRID

_WINDOWS = """
    WINDOW series AS (PARTITION BY store_id, product_id ORDER BY week),
           last_2 AS (series ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING),
           last_4 AS (series ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
           last_8 AS (series ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)"""

WITH_FEATURES = f"""{WITH_PANEL},
extended AS (
    SELECT store_id, product_id, week, demand FROM panel
    UNION ALL
    SELECT store_id, product_id, week + 7, NULL FROM panel WHERE week = DATE '2024-03-25'
),
own_history AS (
    SELECT *,
           lag(demand, 1) OVER series AS lag_1, lag(demand, 2) OVER series AS lag_2,
           lag(demand, 3) OVER series AS lag_3, lag(demand, 4) OVER series AS lag_4,
           lag(demand, 6) OVER series AS lag_6,
           avg(demand) OVER last_2 AS mean_2, stddev_samp(demand) OVER last_2 AS std_2,
           min(demand) OVER last_2 AS min_2, max(demand) OVER last_2 AS max_2,
           count(*) FILTER (demand = 0) OVER last_2 / least(2, row_number() OVER series)
               AS zero_share_2,
           avg(demand) OVER last_4 AS mean_4, stddev_samp(demand) OVER last_4 AS std_4,
           min(demand) OVER last_4 AS min_4, max(demand) OVER last_4 AS max_4,
           count(*) FILTER (demand = 0) OVER last_4 / least(4, row_number() OVER series)
               AS zero_share_4
    FROM extended {_WINDOWS}
),
features AS (
    SELECT *, mean_2 - mean_4 AS trend, weekofyear(week)::INT AS iso_week,
           (dense_rank() OVER (ORDER BY week))::INT AS week_index,
           avg(lag_1) OVER (PARTITION BY product_id, week) AS product_prev_mean,
           avg(lag_1) OVER (PARTITION BY store_id, week) AS store_prev_mean
    FROM own_history
)"""

FULL_FEATURE_SET = f"""{WITH_FEATURES}
SELECT * EXCLUDE (lag_6) FROM features WHERE demand IS NOT NULL
"""

ENRICHED_PANEL = f"""{WITH_FEATURES}
SELECT store_id, product_id, week, panel.demand, is_imputed, product_name, category, unit_cost,
       price, holding_cost, city, store_size, unit_margin, margin_pct,
       features.* EXCLUDE (store_id, product_id, week, demand, lag_6)
FROM panel JOIN features USING (store_id, product_id, week)
LEFT JOIN products USING (product_id) LEFT JOIN stores USING (store_id)
"""

_MATRIX = """
       price, unit_cost, holding_cost, unit_margin, margin_pct, store_size, iso_week, week_index,
       product_prev_mean, store_prev_mean, lag_1, lag_2, lag_3, lag_4, lag_6,
       mean_2, std_2, min_2, max_2, zero_share_2, mean_4, std_4, min_4, max_4, zero_share_4, trend,
       store_id, product_id, coalesce(city, 'DESCONOCIDO') AS city
FROM features LEFT JOIN products USING (product_id) LEFT JOIN stores USING (store_id)"""

TRAINING_MATRIX = f"""{WITH_FEATURES}
SELECT week, demand, {_MATRIX} WHERE week BETWEEN DATE '2024-01-08' AND DATE '2024-03-25'
"""

NEXT_WEEK_FEATURE_MATRIX = f"""{WITH_FEATURES}
SELECT week, {_MATRIX} WHERE week = DATE '2024-04-01'
"""

_WITH_COMPACT = f"""{WITH_GRID},
extended AS (
    SELECT * FROM grid
    UNION ALL
    SELECT week + 7, store_id, product_id, NULL FROM grid WHERE week = (SELECT max(week) FROM grid)
),
compact AS (
    SELECT strftime(week, '%G-W%V') AS week_label, store_id, product_id, demand,
           lag(demand, 1) OVER series AS lag_1, lag(demand, 2) OVER series AS lag_2,
           lag(demand, 4) OVER series AS lag_4,
           avg(demand) OVER last_2 AS mean_2, coalesce(stddev_samp(demand) OVER last_2, 0) AS std_2,
           max(demand) OVER last_2 AS max_2,
           avg(demand) OVER last_4 AS mean_4, coalesce(stddev_samp(demand) OVER last_4, 0) AS std_4,
           max(demand) OVER last_4 AS max_4,
           avg(demand) OVER last_8 AS mean_8, coalesce(stddev_samp(demand) OVER last_8, 0) AS std_8,
           max(demand) OVER last_8 AS max_8,
           weekofyear(week)::INT AS week_number
    FROM extended {_WINDOWS}
)"""

COMPACT_FEATURE_SET = f"""{_WITH_COMPACT}
SELECT * FROM compact WHERE demand IS NOT NULL
"""

COMPACT_NEXT_PERIOD_FEATURES = f"""{_WITH_COMPACT}
SELECT * EXCLUDE (demand) FROM compact WHERE demand IS NULL
"""
