"""DuckDB SQL queries for the weekly sales panels."""

from shelfcast.plans.common_sql import WITH_PANEL, WITH_SOURCES

_ATTRIBUTES = (
    "unit_cost, price, holding_cost, city, store_size, unit_margin, margin_pct"
)
_MASTER_JOINS = (
    "LEFT JOIN products USING (product_id) LEFT JOIN stores USING (store_id)"
)

CALENDAR_PANEL = f"""{WITH_PANEL}
SELECT panel.*, product_name, category, {_ATTRIBUTES} FROM panel {_MASTER_JOINS}
"""

SPARSE_WEEKLY_SALES = f"""{WITH_PANEL}
SELECT store_id, product_id, week, net_units AS demand, product_name, category, {_ATTRIBUTES}
FROM weekly {_MASTER_JOINS}
"""

DENSIFIED_WEEKLY_SALES = f"""{WITH_PANEL}
SELECT store_id, product_id, week, coalesce(net_units, 0) AS demand,
       net_units IS NOT NULL AS is_original, product_name,
       CASE WHEN net_units IS NOT NULL THEN category END AS category, {_ATTRIBUTES}
FROM series_weeks LEFT JOIN weekly USING (store_id, product_id, week) {_MASTER_JOINS}
"""

PANEL_WITH_NEXT_WEEK = f"""{CALENDAR_PANEL}
UNION ALL
SELECT store_id, product_id, week + 7, NULL, 0, product_name, NULL, {_ATTRIBUTES}
FROM panel {_MASTER_JOINS} WHERE week = DATE '2024-03-25'
"""

WITH_GRID = f"""{WITH_SOURCES},
sold AS (SELECT week, store_id, product_id, sum(units) AS units FROM sales GROUP BY ALL),
combinations AS (
    SELECT *
    FROM (SELECT DISTINCT week FROM sold WHERE week IS NOT NULL),
         (SELECT DISTINCT store_id FROM sold WHERE store_id IS NOT NULL),
         (SELECT DISTINCT product_id FROM sold WHERE product_id IS NOT NULL)
),
grid AS (
    SELECT week, store_id, product_id, coalesce(units, 0) AS demand
    FROM combinations LEFT JOIN sold USING (week, store_id, product_id)
)"""

CARTESIAN_PANEL = f"""{WITH_GRID}
SELECT strftime(week, '%G-W%V') AS week_label, store_id, product_id, demand FROM grid
"""
