"""DuckDB SQL equivalents of the exploratory analysis jobs."""

from shelfcast.plans.common_sql import FENCES, WITH_PANEL, WITH_SOURCES

SOURCE_COLUMN_PROFILE = f"""{WITH_SOURCES},
tables AS (
    SELECT 'daily_sales' AS table_name, count(*) AS row_count,
           ['sale_date', 'store_id', 'product_id', 'units'] AS names,
           ['date', 'string', 'string', 'double'] AS types,
           [count(sale_date), count(store_id), count(product_id), count(units)] AS filled
    FROM sales
    UNION ALL
    SELECT 'stock_snapshot', count(*), ['store_id', 'product_id', 'stock'],
           ['string', 'string', 'bigint'], [count(store_id), count(product_id), count(stock)]
    FROM stock_snapshot
    UNION ALL
    SELECT 'product_catalog', count(*),
           ['product_id', 'product_name', 'category', 'unit_cost', 'price', 'holding_cost'],
           ['string', 'string', 'string', 'double', 'double', 'double'],
           [count(product_id), count(product_name), count(category), count(unit_cost), count(price),
            count(holding_cost)]
    FROM products
    UNION ALL
    SELECT 'store_master', count(*), ['store_id', 'city', 'store_size'],
           ['string', 'string', 'double'], [count(store_id), count(city), count(store_size)]
    FROM stores
)
SELECT table_name, unnest(names) AS column_name, unnest(types) AS data_type, row_count,
       unnest(filled) AS non_null_count
FROM tables
"""

SOURCE_CARDINALITIES = """
SELECT 'product_catalog' AS table_name, 'product_id' AS column_name,
       count(DISTINCT product_id) AS distinct_count
FROM product_catalog
UNION ALL SELECT 'product_catalog', 'category', count(DISTINCT category) FROM product_catalog
UNION ALL SELECT 'store_master', 'store_id', count(DISTINCT store_id) FROM store_master
UNION ALL SELECT 'store_master', 'city', count(DISTINCT city) FROM store_master
UNION ALL SELECT 'stock_snapshot', 'store_id', count(DISTINCT store_id) FROM stock_snapshot
"""

SOURCE_DISTINCT_VALUES = """
SELECT column_name, column_value, count(*) AS row_count
FROM (
    SELECT 'product_name' AS column_name, product_name AS column_value FROM product_catalog
    UNION ALL SELECT 'category', category FROM product_catalog
    UNION ALL SELECT 'store_id', store_id FROM store_master
    UNION ALL SELECT 'city', city FROM store_master
)
WHERE column_value IS NOT NULL GROUP BY ALL
"""

CATALOG_EXTREMES = f"""{WITH_SOURCES},
amounts AS (
    SELECT product_name, unnest(['unit_cost', 'price', 'holding_cost']) AS measure,
           unnest([unit_cost, price, holding_cost]) AS amount
    FROM products
),
extremes AS (
    SELECT measure, unnest(['max', 'min']) AS extreme, unnest([max(amount), min(amount)]) AS amount
    FROM (SELECT unnest(['unit_cost', 'price', 'holding_cost']) AS measure)
    LEFT JOIN amounts USING (measure) GROUP BY measure
)
SELECT measure, extreme, amount,
       coalesce(string_agg(product_name, ', ' ORDER BY product_name), '') AS product_names
FROM extremes LEFT JOIN amounts USING (measure, amount) GROUP BY ALL
"""

STORES_PER_CITY = """
SELECT city, count(DISTINCT store_id) AS store_count,
       (row_number() OVER (ORDER BY count(DISTINCT store_id) DESC, city))::INT AS place
FROM store_master WHERE city IS NOT NULL GROUP BY city
"""

_SIZE_SUMMARY = """
       count(store_size) AS n, avg(store_size) AS size_mean, stddev_samp(store_size) AS size_std,
       min(store_size) AS size_min, quantile_cont(store_size, 0.25) AS size_q1,
       quantile_cont(store_size, 0.5) AS size_median, quantile_cont(store_size, 0.75) AS size_q3,
       max(store_size) AS size_max"""

STORE_SIZE_SUMMARY = f"""{WITH_SOURCES}
SELECT 'all' AS scope, 'ALL' AS city, {_SIZE_SUMMARY} FROM stores
UNION ALL SELECT 'city', city, {_SIZE_SUMMARY} FROM stores WHERE city IS NOT NULL GROUP BY city
"""

SALES_DATE_COVERAGE = f"""{WITH_SOURCES}
SELECT min(sale_date) AS first_date, max(sale_date) AS last_date,
       count(DISTINCT sale_date) AS day_count, count(DISTINCT week) AS week_count
FROM sales
"""

SALES_STAR_JOIN = f"""{WITH_SOURCES}
SELECT sale_date, store_id, product_id, units, product_name, category, unit_cost, price,
       holding_cost, city, store_size, stock, weekofyear(sale_date)::INT AS iso_week
FROM sales LEFT JOIN products USING (product_id) LEFT JOIN stores USING (store_id)
LEFT JOIN stock_snapshot USING (store_id, product_id)
"""

_WITH_CITY_SALES = f"""{WITH_SOURCES},
located AS (
    SELECT * FROM sales JOIN products USING (product_id) JOIN stores USING (store_id)
    WHERE city IS NOT NULL AND product_name IS NOT NULL
),
city_weeks AS (
    SELECT week, weekofyear(week)::INT AS iso_week, city, product_name,
           coalesce(sum(units), 0) AS units
    FROM located WHERE week IS NOT NULL GROUP BY ALL
),
quartiles AS (
    SELECT city, product_name, quantile_cont(units, 0.25) AS q1, quantile_cont(units, 0.75) AS q3
    FROM city_weeks GROUP BY ALL
),
judged AS (
    SELECT *, {FENCES},
           CASE WHEN units < lower_fence THEN 'low' WHEN units > upper_fence THEN 'high' END
               AS direction
    FROM city_weeks JOIN quartiles USING (city, product_name)
)"""

SALES_BY_CITY_PRODUCT = f"""{_WITH_CITY_SALES}
SELECT city, product_name, coalesce(sum(units), 0) AS units_total, avg(units) AS units_mean,
       max(units) AS units_max, min(units) AS units_min, count(DISTINCT sale_date) AS selling_days
FROM located GROUP BY ALL
"""

WEEKLY_CITY_PRODUCT_SALES = f"""{_WITH_CITY_SALES}
SELECT * FROM city_weeks
"""

WEEKLY_SALES_FENCES = f"""{_WITH_CITY_SALES}
SELECT city, product_name, count(*) AS week_count, q1, q3, lower_fence, upper_fence,
       count(*) FILTER (direction = 'low') AS low_weeks,
       count(*) FILTER (direction = 'high') AS high_weeks
FROM judged GROUP BY ALL
"""

WEEKLY_SALES_BANDS = f"""{_WITH_CITY_SALES}
SELECT * EXCLUDE (q1, q3) FROM judged
"""

UNUSUAL_CITY_WEEKS = f"""{_WITH_CITY_SALES}
SELECT week, city, product_name, units, lower_fence, upper_fence, direction
FROM judged WHERE direction IS NOT NULL
"""

WITH_SERIES_FENCES = f"""{WITH_PANEL},
quartiles AS (
    SELECT store_id, product_id,
           quantile_cont(demand, 0.25) AS q1, quantile_cont(demand, 0.75) AS q3
    FROM panel GROUP BY ALL
),
fences AS (SELECT store_id, product_id, {FENCES} FROM quartiles)"""

SERIES_OUTLIER_WEEKS = f"""{WITH_SERIES_FENCES}
SELECT *, CASE WHEN demand < lower_fence THEN 'low' ELSE 'high' END AS direction
FROM panel JOIN fences USING (store_id, product_id)
WHERE demand NOT BETWEEN lower_fence AND upper_fence
"""
