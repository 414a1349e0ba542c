"""DuckDB SQL queries for the data quality reports."""

from shelfcast.plans.common_sql import WITH_PANEL, WITH_SOURCES

SOURCE_QUALITY_REPORT = f"""{WITH_SOURCES}
SELECT 'null_sale_dates' AS check_name, count(*) AS row_count FROM sales WHERE sale_date IS NULL
UNION ALL SELECT 'negative_units', count(*) FROM sales WHERE units < 0
UNION ALL SELECT 'negative_stock', count(*) FROM stock_snapshot WHERE stock < 0
UNION ALL SELECT 'negative_unit_costs', count(*) FROM products WHERE unit_cost < 0
UNION ALL SELECT 'negative_prices', count(*) FROM products WHERE price < 0
UNION ALL SELECT 'negative_holding_costs', count(*) FROM products WHERE holding_cost < 0
UNION ALL SELECT 'duplicate_products', count(*) - count(DISTINCT [product_id]) FROM products
UNION ALL SELECT 'duplicate_stores', count(*) - count(DISTINCT [store_id]) FROM stores
UNION ALL SELECT 'duplicate_stock_pairs', count(*) - count(DISTINCT [store_id, product_id])
FROM stock_snapshot
"""

SALES_INTEGRITY_REPORT = f"""{WITH_SOURCES}
SELECT 'null_sale_date' AS check_name, count(*) AS total FROM sales WHERE sale_date IS NULL
UNION ALL SELECT 'null_store_id', count(*) FROM sales WHERE store_id IS NULL
UNION ALL SELECT 'null_product_id', count(*) FROM sales WHERE product_id IS NULL
UNION ALL SELECT 'null_units', count(*) FROM sales WHERE units IS NULL
UNION ALL SELECT 'duplicate_rows',
                 count(*) - count(DISTINCT row(sale_date, store_id, product_id, units)) FROM sales
UNION ALL SELECT 'sales_rows', count(*) FROM sales
UNION ALL SELECT 'distinct_stores', count(DISTINCT store_id) FROM sales
UNION ALL SELECT 'distinct_products', count(DISTINCT product_id) FROM sales
UNION ALL SELECT 'price_below_cost', count(*) FROM products WHERE price < unit_cost
"""

JOIN_KEY_VIOLATIONS = """
SELECT table_name, store_id, product_id, count(*) AS row_count
FROM (
    SELECT 'stock_snapshot' AS table_name, store_id, product_id FROM stock_snapshot
    UNION ALL SELECT 'product_catalog', NULL, product_id FROM product_catalog
    UNION ALL SELECT 'store_master', store_id, NULL FROM store_master
)
GROUP BY ALL HAVING count(*) > 1
"""

UNMATCHED_KEYS_REPORT = f"""{WITH_SOURCES},
facts AS (
    SELECT 'daily_sales' AS table_name, store_id, product_id, units AS amount FROM sales
    UNION ALL SELECT 'stock_snapshot', store_id, product_id, stock FROM stock_snapshot
)
SELECT table_name, 'store_id' AS column_name, store_id AS id_value, count(*) AS row_count,
       coalesce(sum(amount), 0) AS quantity
FROM facts ANTI JOIN stores USING (store_id) WHERE store_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT table_name, 'product_id', product_id, count(*), coalesce(sum(amount), 0)
FROM facts ANTI JOIN products USING (product_id) WHERE product_id IS NOT NULL GROUP BY ALL
"""

SALES_ROW_RECONCILIATION = f"""{WITH_PANEL},
judged AS (
    SELECT CASE WHEN sale_date IS NULL THEN 'no_date'
                WHEN sale_date NOT BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
                    THEN 'out_of_range'
                WHEN store_id IS NULL OR product_id IS NULL THEN 'no_key'
                WHEN units IS NULL THEN 'no_units'
                ELSE 'counted' END AS outcome,
           units
    FROM sales
    UNION ALL SELECT 'floored', -net_units FROM weekly WHERE net_units < 0
),
outcomes AS (
    SELECT unnest(['no_date', 'out_of_range', 'no_key', 'no_units', 'counted', 'floored'])
               AS outcome
)
SELECT outcome, count(judged.outcome) AS row_count, coalesce(sum(units), 0) AS units
FROM outcomes LEFT JOIN judged USING (outcome) GROUP BY ALL
"""
