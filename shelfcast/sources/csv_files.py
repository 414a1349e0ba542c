"""CSV readers for the source tables. Columns are resolved by header name, never by position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from shelfcast.functions.parsing import parse_value
from shelfcast.operators.ranking import with_row_number
from shelfcast.sources.schema import (
    GRID_SALES,
    PRODUCTS,
    SALES,
    STOCK,
    Field,
    MissingColumnsError,
    Sources,
    SourceSpec,
)

_TIME_SUFFIX_PATTERN = r"[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?\z"


class InvalidDateError(ValueError):
    """Raised when a sales file read in strict mode contains an invalid date."""


def read_csv(spark: SparkSession, path: str, spec: SourceSpec) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, as a typed source table.

    Raises ``MissingColumnsError`` if a required column is missing. Unparseable values become null.
    """
    return _cast_to_schema(*_read_raw_columns(spark, path, spec))


def read_csv_strict(
    spark: SparkSession,
    sales_path: str,
    stock_path: str,
    products_path: str,
    multi_line: bool = False,
) -> Sources:
    """Read the three inference input files, raising ``InvalidDateError`` on any invalid date.

    Sales must have a week label or date column; other missing columns are filled with nulls. With
    ``multi_line``, quoted values may contain line breaks, but each file is read by a single task.
    """
    paths = {GRID_SALES: sales_path, STOCK: stock_path, PRODUCTS: products_path}
    (sales, spec), stock, products = (
        _read_raw_columns(
            spark, path, spec, needed=SALES.fields[:1], multi_line=multi_line
        )
        for spec, path in paths.items()
    )
    if spec == SALES:
        raw_date = col("sale_date")
        bad_row = sales.filter(
            raw_date.isNotNull() & parse_value(raw_date, "date").isNull()
        ).first()
        if bad_row is not None:
            raise InvalidDateError(f"{sales_path} holds the date {bad_row.sale_date!r}")
    return Sources(
        _cast_to_schema(sales, spec),
        _cast_to_schema(*stock),
        _cast_to_schema(*products),
    )


def _read_raw_columns(
    spark: SparkSession,
    path: str,
    spec: SourceSpec,
    needed: Sequence[Field] | None = None,
    multi_line: bool = False,
) -> tuple[DataFrame, SourceSpec]:
    """Return the declared columns as strings with each row's ``position``, and the matching spec.

    Raises ``MissingColumnsError`` if a required field is missing. If ``needed`` is given, only
    those fields are checked.
    """
    options = {"escape": '"', "multiLine": multi_line}
    header = list(spark.read.csv(path, **options).first() or [None])
    spec = spec.fitting(header)
    indices = {
        field: next(
            (index for index, name in enumerate(header) if name in field.headers), None
        )
        for field in spec.fields
    }
    absent = (field for field in indices if field.required and indices[field] is None)
    missing = [
        field.headers[0] for field in absent if needed is None or field in needed
    ]
    if missing:
        raise MissingColumnsError(spec.file_name, missing)

    # Reusing the header names lets Spark validate every file's header, but they must be unique.
    is_unique = len({name.lower() for name in header if name}) == len(header)
    names = header if is_unique else [f"field_{index}" for index in range(len(header))]
    schema = StructType([StructField(name, StringType()) for name in names])
    raw_df = spark.read.csv(
        path, schema, header=True, enforceSchema=not is_unique, **options
    )

    columns = []
    for field, index in indices.items():
        raw_value = lit(None).cast("string") if index is None else raw_df[index]
        if field.data_type == "date":
            raw_value = regexp_replace(raw_value, _TIME_SUFFIX_PATTERN, "")
        columns.append(raw_value.alias(field.name))
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return raw_df.select(*columns, position.alias("position")), spec


def _cast_to_schema(raw_df: DataFrame, spec: SourceSpec) -> DataFrame:
    columns = [
        parse_value(col(field.name), field.data_type, exponents=True).alias(field.name)
        for field in spec.fields
    ]
    if spec == STOCK:
        return with_row_number(raw_df, [col("position")], "line_no").select(
            "line_no", *columns
        )
    return raw_df.select(*columns)
