"""DuckDB SQL queries for the stock reports."""

STOCK_FIRST_PER_PAIR = """
SELECT line_no, store_id, product_id, stock, greatest(coalesce(stock, 0), 0) AS usable_stock
FROM stock_snapshot
QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY line_no) = 1
"""

STORE_STOCK_EXTREMES = """
SELECT store_id,
       first(product_name ORDER BY stock DESC, line_no) FILTER (stock IS NOT NULL)
           AS most_stocked_name,
       max(stock) AS max_stock,
       first(product_name ORDER BY stock, line_no) FILTER (stock IS NOT NULL) AS least_stocked_name,
       min(stock) AS min_stock
FROM stock_snapshot LEFT JOIN product_catalog USING (product_id)
WHERE store_id IS NOT NULL GROUP BY store_id
"""

TOP_STOCKED_PRODUCTS = """
WITH names AS (
    SELECT product_name, coalesce(sum(stock), 0)::BIGINT AS stock_total
    FROM stock_snapshot JOIN product_catalog USING (product_id)
    WHERE product_name IS NOT NULL GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY stock_total DESC, product_name))::INT AS place, *,
       round_even(10 * sum(stock_total) OVER () / count(*) OVER (), 0) / 10 AS mean_total
FROM names ORDER BY place LIMIT 10
"""

STOCK_BY_CITY_PRODUCT = """
SELECT city, product_name, coalesce(sum(stock), 0)::BIGINT AS stock_total, avg(stock) AS stock_mean,
       max(stock) AS stock_max, min(stock) AS stock_min
FROM stock_snapshot JOIN product_catalog USING (product_id) JOIN store_master USING (store_id)
WHERE city IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL
"""

OUT_OF_STOCK_LIST = """
SELECT line_no, store_id, product_id, product_name, city
FROM stock_snapshot
LEFT JOIN product_catalog USING (product_id) LEFT JOIN store_master USING (store_id)
WHERE stock = 0
"""
