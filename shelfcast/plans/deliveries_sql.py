"""DuckDB SQL equivalents of the CSV ingestion jobs."""

WITH_DELIVERIES = r"""
WITH expected(file_name, required) AS (
    VALUES ('ventas_historicas.csv', ['fecha', 'id_producto', 'id_tienda', 'unidades_vendidas']),
           ('inventario_actual.csv', ['id_producto', 'id_tienda', 'stock_actual']),
           ('catalogo_productos.csv', ['costo_almacenamiento_semanal', 'costo_unitario',
                                       'id_producto', 'nombre', 'precio_venta']),
           ('maestro_tiendas.csv', ['ciudad', 'id_tienda', 'tamaño_m2'])
),
texts AS (
    SELECT delivery_id, file_name,
           [line
            FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
            IF line <> ''] AS lines
    FROM csv_deliveries
),
numbered AS (
    SELECT delivery_id, file_name, unnest(range(len(lines))) AS row_no, unnest(lines) AS line
    FROM texts
),
records AS (
    SELECT delivery_id, file_name, row_no,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM numbered
),
headers AS (
    SELECT delivery_id, file_name,
           [CASE name WHEN 'tienda_id' THEN 'id_tienda' WHEN 'producto_id' THEN 'id_producto'
                      ELSE name END FOR name IN fields] AS header
    FROM records WHERE row_no = 0
),
cells AS (
    SELECT delivery_id, file_name, row_no,
           nullif(fields[list_position(header, 'fecha')], '') AS written_date,
           nullif(fields[list_position(header, 'id_tienda')], '') AS store_id,
           nullif(fields[list_position(header, 'id_producto')], '') AS product_id,
           nullif(fields[list_position(header, 'nombre')], '') AS product_name,
           nullif(fields[list_position(header, 'ciudad')], '') AS city,
           header,
           [CASE WHEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?') THEN field::DOUBLE END
            FOR field IN fields] AS numbers
    FROM records JOIN headers USING (delivery_id, file_name) WHERE row_no > 0
),
typed AS (
    SELECT * EXCLUDE (header, numbers),
           CASE WHEN regexp_full_match(written_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND written_date >= '0001' THEN try_cast(written_date AS DATE) END AS sale_date,
           numbers[list_position(header, 'unidades_vendidas')] AS units,
           numbers[list_position(header, 'stock_actual')] AS stock,
           numbers[list_position(header, 'costo_unitario')] AS unit_cost,
           numbers[list_position(header, 'precio_venta')] AS price,
           numbers[list_position(header, 'costo_almacenamiento_semanal')] AS holding_cost,
           numbers[list_position(header, 'tamaño_m2')] AS store_size,
           file_name = 'ventas_historicas.csv' AS is_sale,
           file_name = 'inventario_actual.csv' AS is_stock,
           file_name = 'catalogo_productos.csv' AS is_product,
           file_name = 'maestro_tiendas.csv' AS is_store
    FROM cells
),
absences AS (
    SELECT delivery_id, file_name, lines,
           [name FOR name IN required IF NOT coalesce(list_contains(header, name), false)] AS absent
    FROM (SELECT * FROM (SELECT DISTINCT delivery_id FROM csv_deliveries), expected)
    LEFT JOIN texts USING (delivery_id, file_name) LEFT JOIN headers USING (delivery_id, file_name)
),
checked AS (
    SELECT delivery_id, file_name,
           CASE WHEN lines IS NULL THEN 'missing_file' WHEN len(absent) > 0 THEN 'missing_columns'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'missing_columns' THEN array_to_string(absent, ',') END
               AS missing_columns,
           CASE WHEN lines IS NOT NULL THEN greatest(len(lines) - 1, 0) END AS data_rows
    FROM absences
),
loaded_sales AS (
    SELECT delivery_id, row_no, sale_date, store_id, product_id, units
    FROM typed JOIN checked USING (delivery_id, file_name) WHERE is_sale AND status = 'ok'
),
complete AS (SELECT delivery_id FROM checked GROUP BY ALL HAVING bool_and(status = 'ok')),
counters AS (
    SELECT delivery_id,
           count(*) FILTER (is_sale) AS sales_rows, count(*) FILTER (is_stock) AS stock_rows,
           count(*) FILTER (is_product) AS product_rows, count(*) FILTER (is_store) AS store_rows,
           count(*) FILTER (is_sale AND sale_date IS NULL) AS null_sale_dates,
           count(*) FILTER (is_sale AND units < 0) AS negative_units,
           count(*) FILTER (is_stock AND stock < 0 AND stock = floor(stock)) AS negative_stock,
           count(*) FILTER (is_product AND unit_cost < 0) AS negative_unit_costs,
           count(*) FILTER (is_product AND price < 0) AS negative_prices,
           count(*) FILTER (is_product AND holding_cost < 0) AS negative_holding_costs,
           product_rows - count(DISTINCT [product_id]) FILTER (is_product) AS duplicate_products,
           store_rows - count(DISTINCT [store_id]) FILTER (is_store) AS duplicate_stores,
           stock_rows - count(DISTINCT [store_id, product_id]) FILTER (is_stock)
               AS duplicate_stock_pairs
    FROM complete LEFT JOIN typed USING (delivery_id) GROUP BY delivery_id
)"""

CSV_HEADER_CHECK = f"""{WITH_DELIVERIES}
SELECT * FROM checked
"""

CSV_SALES_LOAD = f"""{WITH_DELIVERIES}
SELECT * FROM loaded_sales
"""

CSV_FOUR_SOURCE_LOAD = f"""{WITH_DELIVERIES}
SELECT * FROM counters
"""

CSV_STRICT_LOAD = f"""{WITH_DELIVERIES},
verdicts AS (
    SELECT delivery_id,
           CASE WHEN count(*) FILTER (len(lines) > 0) < 3 THEN 'missing_file'
                WHEN delivery_id IN (SELECT delivery_id FROM typed
                                     WHERE is_sale AND written_date NOTNULL AND sale_date ISNULL)
                    THEN 'bad_date'
                ELSE 'ok' END AS status
    FROM absences WHERE file_name <> 'maestro_tiendas.csv' GROUP BY delivery_id
),
loaded AS (
    SELECT delivery_id, count(*) FILTER (is_sale) AS sales_rows,
           count(DISTINCT store_id) FILTER (is_sale) AS distinct_stores,
           count(DISTINCT product_id) FILTER (is_sale) AS distinct_products,
           count(*) FILTER (is_product AND price < unit_cost) AS price_below_cost
    FROM verdicts LEFT JOIN typed USING (delivery_id) WHERE status = 'ok' GROUP BY delivery_id
)
SELECT * FROM verdicts LEFT JOIN loaded USING (delivery_id)
"""

DELIVERY_PANELS = f"""{WITH_DELIVERIES},
weekly AS (
    SELECT delivery_id, store_id, product_id, date_trunc('week', sale_date)::DATE AS week,
           coalesce(sum(units), 0) AS net_units
    FROM loaded_sales JOIN counters USING (delivery_id)
    WHERE duplicate_products = 0 AND duplicate_stores = 0
      AND sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
      AND store_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
),
series_weeks AS (
    SELECT *, DATE '2024-01-01' + 7 * unnest(range(13))::INT AS week
    FROM (SELECT DISTINCT delivery_id, store_id, product_id FROM weekly)
),
products AS (
    SELECT delivery_id, product_id, product_name, unit_cost, price, holding_cost
    FROM typed WHERE is_product
),
stores AS (SELECT delivery_id, store_id, city, store_size FROM typed WHERE is_store)
SELECT delivery_id, store_id, product_id, week, greatest(coalesce(net_units, 0), 0) AS demand,
       (net_units IS NULL)::INT AS is_imputed, product_name, unit_cost, price, holding_cost, city,
       store_size, price - unit_cost AS unit_margin,
       CASE WHEN price > 0 THEN (price - unit_cost) / price END AS margin_pct
FROM series_weeks LEFT JOIN weekly USING (delivery_id, store_id, product_id, week)
LEFT JOIN products USING (delivery_id, product_id) LEFT JOIN stores USING (delivery_id, store_id)
"""
