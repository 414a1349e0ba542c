"""Source table schemas: columns, types, keys and CSV header aliases."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfcast.functions.numeric import to_finite_double


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, table: str, missing: Iterable[str]) -> None:
        super().__init__(f"{table} lacks the columns: {', '.join(sorted(missing))}")


@dataclass(frozen=True)
class Field:
    """A source column. ``headers`` lists its accepted CSV header names, canonical name first."""

    name: str
    data_type: str
    headers: tuple[str, ...] = ()
    required: bool = True


@dataclass(frozen=True)
class SourceSpec:
    """A source table spec. ``load_marks`` are ingestion metadata columns, not data columns.

    If a table is missing the first field, the ``fallback`` spec applies instead, when set.
    """

    table: str
    fields: tuple[Field, ...]
    file_name: str | None = None
    key: tuple[str, ...] = ()
    load_marks: tuple[Field, ...] = ()
    fallback: SourceSpec | None = None

    @property
    def columns(self) -> list[str]:
        """Names of the data columns."""
        return [field.name for field in self.fields]

    def fitting(self, names: Iterable[str | None]) -> SourceSpec:
        """Return the spec that applies to a table with these column or header names."""
        first_field = self.fields[0]
        has_first_field = not {first_field.name, *first_field.headers}.isdisjoint(names)
        return self if has_first_field or self.fallback is None else self.fallback


# File and header names match the files that the stores send.
_STORE_ID = Field("store_id", "string", ("id_tienda", "tienda_id"))
_PRODUCT_ID = Field("product_id", "string", ("id_producto", "producto_id"))

SALES = SourceSpec(
    table="daily_sales",
    file_name="ventas_historicas.csv",
    fields=(
        Field("sale_date", "date", ("fecha",)),
        _STORE_ID,
        _PRODUCT_ID,
        Field("units", "double", ("unidades_vendidas",)),
    ),
    load_marks=(Field("received_at", "timestamp_ntz", required=False),),
)
# The grid panel needs only each sale's week, so a label such as 2024-W05 may replace the date.
GRID_SALES = replace(
    SALES,
    fields=(Field("week_label", "string", ("semana_anio",)), *SALES.fields[1:]),
    fallback=SALES,
)
STOCK = SourceSpec(
    table="stock_snapshot",
    file_name="inventario_actual.csv",
    fields=(_STORE_ID, _PRODUCT_ID, Field("stock", "bigint", ("stock_actual",))),
    key=("store_id", "product_id"),
    load_marks=(Field("line_no", "bigint"),),
)
PRODUCTS = SourceSpec(
    table="product_catalog",
    file_name="catalogo_productos.csv",
    fields=(
        _PRODUCT_ID,
        Field("product_name", "string", ("nombre",)),
        Field("category", "string", ("categoria",), required=False),
        Field("unit_cost", "double", ("costo_unitario",)),
        Field("price", "double", ("precio_venta",)),
        Field("holding_cost", "double", ("costo_almacenamiento_semanal",)),
    ),
    key=("product_id",),
)
STORES = SourceSpec(
    table="store_master",
    file_name="maestro_tiendas.csv",
    fields=(
        _STORE_ID,
        Field("city", "string", ("ciudad",)),
        Field("store_size", "double", ("tamaño_m2",)),
    ),
    key=("store_id",),
)
SOURCE_SPECS = (SALES, STOCK, PRODUCTS, STORES)

ESTIMATES = SourceSpec(
    table="planner_estimates",
    fields=(
        Field("model", "string"),
        Field("week", "date"),
        _STORE_ID,
        _PRODUCT_ID,
        Field("demand_p10", "double"),
        Field("demand_p50", "double"),
        Field("demand_p90", "double"),
    ),
    key=("model", "week", "store_id", "product_id"),
)
DELIVERIES = SourceSpec(
    table="csv_deliveries",
    fields=(
        Field("delivery_id", "bigint"),
        Field("file_name", "string"),
        Field("content", "string"),
    ),
    key=("delivery_id", "file_name"),
)


@dataclass(frozen=True)
class Sources:
    """Input tables for a run, typed by :func:`conform_to_schema`. Grid models need no ``stores``."""

    sales: DataFrame
    stock: DataFrame
    products: DataFrame
    stores: DataFrame | None = None

    def by_spec(self) -> dict[SourceSpec, DataFrame]:
        """Return the available tables, keyed by source spec."""
        tables = (self.sales, self.stock, self.products, self.stores)
        return {spec: df for spec, df in zip(SOURCE_SPECS, tables) if df is not None}


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Raise :class:`MissingColumnsError` if ``df`` is missing any of ``columns``."""
    missing = set(columns) - set(df.columns)
    if missing:
        raise MissingColumnsError(table, missing)


def conform_to_schema(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Validate a table's columns and cast them to their declared types.

    NaN and infinities are converted to null here, so downstream operators need not handle them.
    Missing optional data columns are added as nulls; undeclared columns pass through.
    """
    declared_fields = (*spec.fields, *spec.load_marks)
    require_columns(
        df, (field.name for field in declared_fields if field.required), spec.table
    )
    actual_types = dict(df.dtypes)
    casts = {}
    for field in declared_fields:
        if field.name not in actual_types:
            if field in spec.fields:
                casts[field.name] = lit(None).cast(field.data_type)
        elif field.data_type == "double":
            casts[field.name] = to_finite_double(field.name)
        elif field.data_type != actual_types[field.name]:
            casts[field.name] = col(field.name).try_cast(field.data_type)
    return df.withColumns(casts) if casts else df
