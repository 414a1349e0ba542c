"""Validate and parse franchise CSV deliveries, stored as a table with one row of text per file.

Column order varies by file, so Spark's CSV reader, which applies one schema per read, cannot be
used. Instead, each file's header is parsed as data to resolve its column positions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    inline,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from shelfcast.functions.numeric import positive_part
from shelfcast.functions.parsing import (
    first_line,
    parse_value,
    split_csv_line,
    split_fields,
    text_lines,
    unquote,
)
from shelfcast.operators.joins import find_duplicate_keys
from shelfcast.session import materialize, get_shuffle_partitions
from shelfcast.sources.schema import (
    PRODUCTS,
    SALES,
    SOURCE_SPECS,
    STOCK,
    Sources,
    SourceSpec,
)

DELIVERY_KEY = ("delivery_id",)
LINES_PER_CHUNK = 2000


def check_headers(
    deliveries: DataFrame, specs: Sequence[SourceSpec] = SOURCE_SPECS
) -> DataFrame:
    """Validate headers, returning ``status``, ``missing_columns`` and ``data_rows`` per file."""
    files = _select_files_with_header(deliveries, specs).withColumn(
        "missing", _value_by_file_type(specs, _missing_headers)
    )
    has_missing_columns = size("missing") > 0
    return files.select(
        *DELIVERY_KEY,
        "file_name",
        when(has_missing_columns, "missing_columns").otherwise("ok").alias("status"),
        when(has_missing_columns, array_join("missing", ",")).alias("missing_columns"),
        positive_part(size(text_lines(col("content"))) - 1)
        .cast("bigint")
        .alias("data_rows"),
    )


def check_folders(deliveries: DataFrame) -> DataFrame:
    """Run :func:`check_headers` and add a ``missing_file`` row for each undelivered file."""
    file_name = explode(lit([spec.file_name for spec in SOURCE_SPECS])).alias(
        "file_name"
    )
    expected = (
        deliveries.select(*DELIVERY_KEY).distinct().select(*DELIVERY_KEY, file_name)
    )
    check_results = expected.join(
        check_headers(deliveries), [*DELIVERY_KEY, "file_name"], "left"
    )
    return check_results.fillna({"status": "missing_file"})


def header_rejections(check_results: DataFrame) -> DataFrame:
    """Return failed header or folder checks as rejections with ``reason`` and ``detail``."""
    return check_results.filter(col("status") != "ok").select(
        *DELIVERY_KEY,
        "file_name",
        col("status").alias("reason"),
        col("missing_columns").alias("detail"),
    )


def duplicate_id_rejections(master: DataFrame, spec: SourceSpec) -> DataFrame:
    """Return deliveries with duplicate product or store ids, each with its lowest duplicate id."""
    (key_column,) = spec.key
    return (
        find_duplicate_keys(master, [*DELIVERY_KEY, key_column])
        .groupBy(*DELIVERY_KEY, lit(spec.file_name).alias("file_name"))
        .agg(lit("repeated_ids").alias("reason"), F.min(key_column).alias("detail"))
    )


def without_rejected(rows: DataFrame, rejections: DataFrame) -> DataFrame:
    """Filter out rows that belong to rejected deliveries."""
    return rows.join(rejections.select(*DELIVERY_KEY), list(DELIVERY_KEY), "left_anti")


def load_files(deliveries: DataFrame, spec: SourceSpec) -> DataFrame:
    """Parse the files for ``spec`` into typed rows, skipping files missing required columns.

    ``row_no`` is the 1-based data row number within each file. Unparseable values become null.
    """
    valid_files = _select_files_with_header(deliveries, [spec]).filter(
        size(_missing_headers(spec)) == 0
    )
    return _cast_to_schema(_parse_raw_rows(valid_files, spec), spec)


def load_folders(deliveries: DataFrame) -> Sources:
    """Load each of the four sources with :func:`load_files`."""
    return Sources(*(load_files(deliveries, spec) for spec in SOURCE_SPECS))


def load_strict(deliveries: DataFrame) -> tuple[DataFrame, Sources]:
    """Load sales, stock and products without header validation; missing columns are null.

    Returns each delivery's ``status`` (``ok``, ``missing_file`` or ``bad_date``) and the rows of
    the ``ok`` deliveries. A file without a header line is treated as missing.
    """
    specs = (SALES, STOCK, PRODUCTS)
    sales, stock, products = (
        _parse_raw_rows(_select_files_with_header(deliveries, [spec]), spec)
        for spec in specs
    )
    sales = materialize(
        _cast_to_schema(sales.withColumn("has_date", col("sale_date") != ""), SALES)
    )
    is_usable = _is_file_of(specs) & (first_line(col("content")) != "")
    file_counts = deliveries.groupBy(*DELIVERY_KEY).agg(
        count_if(is_usable).alias("files")
    )
    is_bad_date = col("has_date") & isnull("sale_date")
    bad_date_counts = sales.filter(is_bad_date).groupBy(*DELIVERY_KEY).count()
    status_expr = (
        when(col("files") < len(specs), "missing_file")
        .when(col("count") > 0, "bad_date")
        .otherwise("ok")
    )
    delivery_stats = file_counts.join(bad_date_counts, list(DELIVERY_KEY), "left")
    status = materialize(
        delivery_stats.select(*DELIVERY_KEY, status_expr.alias("status"))
    )
    rejections = status.filter(col("status") != "ok")
    tables = (
        sales.drop("has_date"),
        _cast_to_schema(stock, STOCK),
        _cast_to_schema(products, PRODUCTS),
    )
    return status, Sources(*(without_rejected(df, rejections) for df in tables))


def _is_file_of(specs: Sequence[SourceSpec]) -> Column:
    return col("file_name").isin([spec.file_name for spec in specs])


def _select_files_with_header(
    deliveries: DataFrame, specs: Sequence[SourceSpec]
) -> DataFrame:
    """Select the files matching ``specs`` and add a ``header`` array of their column names."""
    return (
        deliveries.filter(_is_file_of(specs))
        .withColumn("header", first_line(col("content")))
        .withColumn("header", split_fields(col("header")))
    )


def _value_by_file_type(
    specs: Sequence[SourceSpec], value_fn: Callable[[SourceSpec], Column]
) -> Column:
    return coalesce(*(when(_is_file_of([spec]), value_fn(spec)) for spec in specs))


def _missing_headers(spec: SourceSpec) -> Column:
    """Return the sorted names of required columns not found in ``header`` under any alias."""
    required = sorted(list(field.headers) for field in spec.fields if field.required)
    missing = F.filter(
        lit(required), lambda aliases: ~arrays_overlap(aliases, "header")
    )
    return transform(missing, lambda aliases: aliases[0])


def _parse_raw_rows(files: DataFrame, spec: SourceSpec) -> DataFrame:
    """Return one row per data line, with the declared columns as strings.

    Files are split into chunks of lines and repartitioned, so that a very large file is not
    parsed by a single task.
    """
    indices = array(*(_header_index(field.headers) for field in spec.fields))
    lines = text_lines(col("content"))
    starts = sequence(lit(1), greatest(size("lines") - 1, lit(1)), lit(LINES_PER_CHUNK))
    chunks = (
        files.select(*DELIVERY_KEY, indices.alias("places"), lines.alias("lines"))
        .select(*DELIVERY_KEY, "places", inline(transform(starts, _build_chunk)))
        .repartition(
            get_shuffle_partitions(files.sparkSession), *DELIVERY_KEY, "first_row"
        )
    )
    rows = chunks.select(
        *DELIVERY_KEY, "places", "first_row", posexplode("lines")
    ).select(
        *DELIVERY_KEY,
        "places",
        (col("first_row") + col("pos")).cast("bigint").alias("row_no"),
        split_csv_line(col("col")).alias("fields"),
    )
    cols = (
        get("fields", col("places")[i]).alias(name)
        for i, name in enumerate(spec.columns)
    )
    unquoted = {name: unquote(col(name)) for name in spec.columns}
    return rows.select(*DELIVERY_KEY, "row_no", *cols).withColumns(unquoted)


def _build_chunk(first_row: Column) -> Column:
    lines = F.slice("lines", first_row + 1, LINES_PER_CHUNK)
    return struct(first_row.alias("first_row"), lines.alias("lines"))


def _header_index(aliases: Sequence[str]) -> Column:
    """Return the 0-based index of the first ``header`` entry in ``aliases``, or -1 if not found."""
    matches = transform("header", lambda name: name.isin(*aliases))
    return array_position(matches, True).cast("int") - 1


def _cast_to_schema(raw_df: DataFrame, spec: SourceSpec) -> DataFrame:
    parsed = struct(
        *(parse_value(col(f.name), f.data_type).alias(f.name) for f in spec.fields)
    )
    # The generator blocks predicate pushdown, so downstream filters do not re-parse each line.
    return raw_df.select(*raw_df.drop(*spec.columns).columns, inline(array(parsed)))
