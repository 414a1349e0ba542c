"""Tests for source readers and output sinks. The malformed files are synthetic."""

from datetime import date

import pytest

from shelfcast.plans.panels import calendar_panel
from shelfcast.sources.csv_files import InvalidDateError, read_csv
from shelfcast.sources.schema import (
    PRODUCTS,
    SALES,
    STOCK,
    MissingColumnsError,
    conform_to_schema,
)
from shelfcast.sources.sinks import write_csv, write_parquet
from shelfcast.sources.tables import read_strict_sources
from tests.support import as_tuples, assert_same_rows, session_settings
from tests.tables import (
    CSV_HEADERS,
    PRODUCTS_FILE,
    SALES_FILE,
    STOCK_FILE,
    generate_stationary_sales_tables,
    write_csv_folder,
)


def write_file(path, text):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def test_missing_columns_error_names_table_and_columns(spark):
    with pytest.raises(
        MissingColumnsError, match="daily_sales lacks .*: sale_date, units"
    ):
        conform_to_schema(spark.sql("SELECT 'S' AS store_id, 'P' AS product_id"), SALES)


def test_conform_to_schema_casts_types_and_adds_optional_columns(spark):
    raw_products = spark.sql(
        "SELECT 7 AS product_id, 'Bun' AS product_name, '2.5' AS unit_cost, 'x' AS price, "
        "double('nan') AS holding_cost"
    )
    assert as_tuples(conform_to_schema(raw_products, PRODUCTS), *PRODUCTS.columns) == [
        ("7", "Bun", None, 2.5, None, None)
    ]


@pytest.mark.parametrize("extra", ["nota", "tienda_id", ""])
def test_read_csv_resolves_columns_by_name(spark, tmp_path, extra):
    text = (
        f'\ufeffunidades_vendidas,"producto_id",tienda_id,fecha,{extra}\r\n\r\n'
        '2.5,"P ""1"", big",S1 ,2024-01-05,x\r\n'
        "NaN,P2,,2024-01-06 18:30:00,,surplus\r\n"
        "1,P3\r\n"
    )
    assert as_tuples(
        read_csv(spark, write_file(tmp_path / "sales.csv", text), SALES)
    ) == [
        (None, None, "P3", 1.0),
        (date(2024, 1, 5), "S1 ", 'P "1", big', 2.5),
        (date(2024, 1, 6), None, "P2", None),
    ]


@pytest.mark.parametrize("text", ["", "FECHA,id_tienda,id_producto\n"])
def test_read_csv_rejects_missing_required_columns(spark, tmp_path, text):
    with pytest.raises(
        MissingColumnsError, match=f"{SALES_FILE} .* fecha.*unidades_vendidas"
    ):
        read_csv(spark, write_file(tmp_path / "sales.csv", text), SALES)


def test_read_csv_rejects_part_files_with_mismatched_column_order(spark, tmp_path):
    write_file(tmp_path / "a.csv", f"{CSV_HEADERS[SALES_FILE]}\n2024-01-05,S,P,1")
    write_file(
        tmp_path / "b.csv",
        "fecha,id_producto,id_tienda,unidades_vendidas\n2024-01-05,P,S,1",
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), SALES).collect()


def test_stock_line_numbers_preserve_file_order_across_splits(spark, tmp_path):
    text = CSV_HEADERS[STOCK_FILE] + "".join(f"\nS,P,{line}" for line in range(1, 3001))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        stock = read_csv(spark, write_file(tmp_path / "stock.csv", text), STOCK)
        assert as_tuples(stock, "line_no", "stock") == [
            (line, line) for line in range(1, 3001)
        ]


def test_strict_read_allows_missing_columns_but_rejects_invalid_dates(spark, tmp_path):
    write_file(tmp_path / STOCK_FILE, "tienda_id\nS")
    write_file(tmp_path / PRODUCTS_FILE, "producto_id\nP")
    write_file(tmp_path / SALES_FILE, "fecha,tienda_id\n2024-01-05,S\n,S")
    sales = read_strict_sources(spark, str(tmp_path)).sales
    assert as_tuples(sales) == [
        (None, "S", None, None),
        (date(2024, 1, 5), "S", None, None),
    ]
    write_file(tmp_path / SALES_FILE, "fecha,tienda_id\n2024-02-30,S")
    with pytest.raises(InvalidDateError, match="2024-02-30"):
        read_strict_sources(spark, str(tmp_path))


def test_csv_and_parquet_sources_produce_the_same_panel(spark, tmp_path, steady_dir):
    csv_dir = write_csv_folder(tmp_path, **generate_stationary_sales_tables())
    assert_same_rows(calendar_panel(spark, csv_dir), calendar_panel(spark, steady_dir))


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\r",
        "\\",
        '\\"',
    ]
    texts += ["#a", "null", "\ufeffa", "\t", "a\x00b", "\U0001f375", "x" * 100_000]
    numbers = [None, 0.1 + 0.2, 1e-300, -1e22]
    rows = [
        (text, numbers[i % 4], date(2024, 1, i + 1), text)
        for i, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        rows, "first string, number double, day date, last string"
    )
    assert as_tuples(write_csv(df, str(tmp_path / "out"))) == as_tuples(df)


@pytest.mark.parametrize("write", [write_csv, write_parquet])
def test_rerun_overwrites_existing_output(spark, tmp_path, write):
    write(spark.range(100, numPartitions=4), str(tmp_path / "out"))
    assert as_tuples(write(spark.range(1), str(tmp_path / "out"))) == [(0,)]


def test_partitioned_output_preserves_columns(spark, tmp_path):
    df = spark.range(4).selectExpr("date_from_unix_date(int(id) % 2) AS week", "id")
    assert_same_rows(write_parquet(df, str(tmp_path), ["week"]), df)
    assert len(list(tmp_path.glob("week=*"))) == 2
