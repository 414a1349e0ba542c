"""Small source datasets for tests. All rows and files, including invalid ones, are synthetic."""

from __future__ import annotations

import csv
import random
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.sources.schema import SOURCE_SPECS

_SERIES_KEY_FIELDS = [("store_id", pa.string()), ("product_id", pa.string())]
SCHEMAS = {
    "daily_sales": pa.schema(
        [
            ("sale_date", pa.date32()),
            *_SERIES_KEY_FIELDS,
            ("units", pa.float64()),
            ("received_at", pa.timestamp("us")),
        ]
    ),
    "stock_snapshot": pa.schema(
        [("line_no", pa.int64()), *_SERIES_KEY_FIELDS, ("stock", pa.int64())]
    ),
    "product_catalog": pa.schema(
        [(name, pa.string()) for name in ("product_id", "product_name", "category")]
        + [(name, pa.float64()) for name in ("unit_cost", "price", "holding_cost")]
    ),
    "store_master": pa.schema(
        [("store_id", pa.string()), ("city", pa.string()), ("store_size", pa.float64())]
    ),
    "planner_estimates": pa.schema(
        [("model", pa.string()), ("week", pa.date32()), *_SERIES_KEY_FIELDS]
        + [(f"demand_{label}", pa.float64()) for label in ("p10", "p50", "p90")]
    ),
    "csv_deliveries": pa.schema(
        [
            ("delivery_id", pa.int64()),
            ("file_name", pa.string()),
            ("content", pa.string()),
        ]
    ),
}

SALES_FILE = "ventas_historicas.csv"
STOCK_FILE = "inventario_actual.csv"
PRODUCTS_FILE = "catalogo_productos.csv"
STORES_FILE = "maestro_tiendas.csv"
CSV_HEADERS = {
    SALES_FILE: "fecha,id_tienda,id_producto,unidades_vendidas",
    STOCK_FILE: "id_tienda,id_producto,stock_actual",
    PRODUCTS_FILE: "id_producto,nombre,costo_unitario,precio_venta,costo_almacenamiento_semanal",
    STORES_FILE: "id_tienda,ciudad,tamaño_m2",
}


def write_rows(folder: Path, table: str, rows: Sequence[tuple], part: int = 0) -> None:
    """Write rows as one Parquet part file of a table in the source folder."""
    schema = SCHEMAS[table]
    path = folder / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path / f"part-{part}.parquet")


def write_source_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all six source tables as Parquet, leaving unspecified tables empty."""
    for table in SCHEMAS:
        write_rows(folder, table, tables.get(table, []))
    return str(folder)


def write_csv_folder(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the four sources as CSV files."""
    for spec in SOURCE_SPECS:
        column_indices = [
            SCHEMAS[spec.table].names.index(name) for name in spec.columns
        ]
        with open(folder / spec.file_name, "w", encoding="utf-8", newline="") as file:
            writer = csv.writer(file)
            writer.writerow(field.headers[0] for field in spec.fields)
            writer.writerows(
                [row[index] for index in column_indices] for row in tables[spec.table]
            )
    return str(folder)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, NaN, duplicates, ties, near-identical IDs and outlier dates.

    Sales are skewed: one store-product pair accounts for a third of the rows.
    """
    rng = random.Random(7)
    stores = ["S1", "S2", "S3", "S4", "s1", "S1 ", "", "unknown"]
    products = ["P1", "P2", "P3", "P4", "P5", "P6", "P7", 'P"8,', "unknown"]
    dates = [date(2023, 12, 25) + timedelta(days=offset) for offset in range(112)]
    outlier_dates = [None, date(2021, 1, 1), date(1969, 12, 29), date(2024, 12, 30)]
    quantities = [
        0.0,
        1.0,
        2.0,
        3.0,
        5.0,
        0.25,
        80.0,
        -1.0,
        -40.0,
        None,
        nan,
        inf,
        -inf,
    ]

    def generate_sale(store: str | None, product: str | None) -> tuple:
        sale_date = rng.choice(outlier_dates if rng.random() < 0.03 else dates)
        delay = timedelta(days=rng.choice([0, 0, 1, 2, 20]), hours=rng.choice([0, 23]))
        received_at = datetime.combine(sale_date or dates[0], time()) + delay
        return sale_date, store, product, rng.choice(quantities), received_at

    sales = [generate_sale("S1", "P1") for _ in range(700)]
    nullable_stores = [*stores, None]
    nullable_products = [*products, None]
    sales += [
        generate_sale(rng.choice(nullable_stores), rng.choice(nullable_products))
        for _ in range(1400)
    ]
    sales += sales[:30] + [
        (*row[:4], row[4] - timedelta(days=3)) for row in sales[-60:]
    ]
    sales += [
        (date(2024, 3, 27), "opened late", "P1", 4.0, datetime(2024, 3, 27, 22)),
        (date(2024, 1, 9), "sent late", "P2", 6.0, datetime(2024, 3, 25)),
        (date(2024, 3, 26), "sent early", "P2", 2.0, datetime(2024, 3, 1)),
        (date(2024, 4, 2), "after the range", "P3", 9.0, datetime(2024, 4, 2)),
        (None, "never dated", "never dated", 1.0, datetime(2024, 2, 2)),
    ]

    stock_levels = [0, 0, 3, 3, 50, -4, None]
    stock = [
        (
            line_no,
            rng.choice([*stores[:-2], None]),
            rng.choice(nullable_products),
            rng.choice(stock_levels),
        )
        for line_no in rng.sample(range(-5, 500), 90)
    ]
    stock += [(900, "uncounted", "P1", None), (901, "uncounted", "P2", None)]

    estimate_values = [0.0, 2.0, 2.0, 7.5, 21.0, 40.0, -3.0, 12.0, None, nan, inf]
    weeks = [date(2024, 3, 11), date(2024, 3, 13), date(2024, 3, 25), date(2024, 4, 1)]
    estimates = [
        (model, week, store, product, *rng.choices(estimate_values, k=3))
        for model in ("planner_a", "planner_b", "Planner_c")
        for week in weeks
        for store in [*stores, "never sold"]
        for product in products
        if rng.random() < 0.6
    ]
    return {
        "daily_sales": sales,
        "stock_snapshot": stock,
        "planner_estimates": estimates,
        "csv_deliveries": _build_edge_case_deliveries(),
        "product_catalog": [
            ("P1", 'Bun, "large"\nsecond line', "Baked", 25.0, 100.0, 25.0),
            ("P2", "Café", None, 70.0, 100.0, 70.0),
            ("P3", "Cafe\u0301", "", 100.0, 80.0, 20.0),
            ("P4", "Café", "Baked", 100.0, 100.0, 0.0),
            ("P5", None, "baked", nan, 0.0, -2.0),
            ("P6", "", "Cold", -5.0, 0.0, None),
            ("P7", " Tea \U0001f375 ", "Cold", 1.0, inf, 0.5),
            ('P"8,', "\uff34ea", "Cold", 1.0, 99.0, 0.5),
        ],
        "store_master": [
            ("S1", "North", 40.0),
            ("S2", "North", 15.5),
            ("S3", "north", nan),
            ("S4", None, 22.0),
            ("", "ALL", 22.0),
            ("S6", "North", 400.0),
            ("S7", "", None),
        ],
    }


def generate_stationary_sales_tables(
    num_stores: int = 20, num_products: int = 8, num_days: int = 98
) -> dict[str, list[tuple]]:
    """Generate clean tables with Poisson daily sales at a constant rate per store and product."""
    rng = np.random.default_rng(3)
    rates = np.outer(
        rng.uniform(0.5, 1.5, num_stores), rng.uniform(3, 22, num_products)
    )
    start = datetime(2024, 1, 1, 22)
    sales = [
        (
            (start + timedelta(day)).date(),
            f"S{s}",
            f"P{p}",
            float(units),
            start + timedelta(day),
        )
        for (day, s, p), units in np.ndenumerate(
            rng.poisson(rates, (num_days, *rates.shape))
        )
    ]
    return {
        "daily_sales": sales,
        "stock_snapshot": [
            (line_no, f"S{s}", f"P{p}", line_no % 60)
            for line_no, (s, p) in enumerate(np.ndindex(rates.shape))
        ],
        "product_catalog": [
            (f"P{p}", f"Product {p}", "Food", 50.0, 60.0 + 10 * p, 25.0)
            for p in range(num_products)
        ],
        "store_master": [
            (f"S{s}", f"City {s % 3}", 20.0 + s) for s in range(num_stores)
        ],
    }


def _build_edge_case_deliveries() -> list[tuple]:
    base_files = {
        SALES_FILE: CSV_HEADERS[SALES_FILE]
        + "\n2024-01-02,A,X,3" * 2
        + "\n2024-02-01,B,Y,-2\n",
        STOCK_FILE: f"{CSV_HEADERS[STOCK_FILE]}\nA,X,4\nA,X,-1.0\n,X,-1.5\n,X,s/d",
        PRODUCTS_FILE: f'{CSV_HEADERS[PRODUCTS_FILE]}\nX,"Bun, ""big""",5,4,-1\nY,,-2,0,NaN\n',
        STORES_FILE: f'{CSV_HEADERS[STORES_FILE]}\nA,Hill,"12,5"\nB, Vale ,30.5\n',
    }
    reordered_csv = (
        '\ufeff\r\n\n"nota",unidades_vendidas,producto_id,tienda_id,id_tienda,"fecha"\r\n'
        '"a, b",1.5,X,A,second,2024-03-31,surplus\r\n\r\n'
        ',1e3,X,A,,2024-01-01\r\n,+4,"",A,,2024-01-01\r\n,\u0663,X,a\r\n \r\n,.5,X,A ,,2024-01-08'
    )
    edge_case_dates = (
        "2024-02-30",
        "2024-1-5",
        "0000-01-01",
        "2024-01-05 ",
        "05/01/2024",
        "2024-02-29",
    )
    large_csv_body = "".join(
        f"\n2024-01-{line_no % 28 + 1:02d},A,X,{line_no}" for line_no in range(4001)
    )
    deliveries = [
        base_files,
        {**base_files, SALES_FILE: reordered_csv},
        {
            **base_files,
            SALES_FILE: CSV_HEADERS[SALES_FILE]
            + "".join(f"\n{day},A,X,1" for day in edge_case_dates),
        },
        {**base_files, SALES_FILE: CSV_HEADERS[SALES_FILE] + large_csv_body},
        {**base_files, SALES_FILE: "FECHA,id_tienda,unidades_vendidas\nnot a date,A,1"},
        {**base_files, SALES_FILE: "\ufeff\r\n"},
        {**base_files, STOCK_FILE: ""},
        {**base_files, PRODUCTS_FILE: "id_producto,precio_venta\nX,1"},
        {**base_files, PRODUCTS_FILE: f"{base_files[PRODUCTS_FILE]}X,Again,1,2,3"},
        {
            **base_files,
            STORES_FILE: f"{base_files[STORES_FILE]},No id,1\n,No id either,2",
        },
        {name: text for name, text in base_files.items() if name != STORES_FILE},
        CSV_HEADERS,
        {"notes.txt": "nothing else was sent"},
    ]
    return [
        (delivery_id, name, text)
        for delivery_id, files in enumerate(deliveries)
        for name, text in files.items()
    ]
