"""Column expressions for the newsvendor model (Arrow, Harris and Marschak, 1951).

The target stock is the demand quantile at the critical ratio ``underage / (underage + overage)``,
where the underage cost is the unit margin and the overage cost is the weekly holding cost. The
*bounded* policy stays between P10 and P90; the *wide* policy extrapolates beyond them. The
expressions read the ``price``, ``unit_cost``, ``holding_cost``, ``demand_p10``, ``demand_p50`` and
``demand_p90`` columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import ceil, coalesce, col, greatest, lit, try_divide, when

from shelfcast.functions.numeric import clamp, floor_at_zero, positive_part
from shelfcast.functions.quantiles import all_not_null, interpolate, quantile_columns
from shelfcast.settings import QUANTILES

# Service level bounds for each policy, and fallbacks for missing or zero costs.
BOUNDED_SERVICE_LEVELS = (0.1, 0.9)
WIDE_SERVICE_LEVELS = (0.01, 0.99)
NEUTRAL_SERVICE_LEVEL = 0.5
MIN_HOLDING_COST = 0.01
# Prevents floating-point error in the target from rounding the order up by an extra unit.
ROUNDING_TOLERANCE = 1e-9


def unit_margin() -> Column:
    """Return price minus unit cost, which may be negative."""
    return col("price") - col("unit_cost")


def margin_columns() -> dict[str, Column]:
    """Return ``unit_margin`` and ``margin_pct`` (margin / price, null unless price is positive)."""
    price = col("price")
    return {
        "unit_margin": unit_margin(),
        "margin_pct": when(price > 0, unit_margin() / price),
    }


def underage_cost() -> Column:
    """Return the cost per unit of unmet demand, or null if unknown."""
    return floor_at_zero(unit_margin())


def overage_cost() -> Column:
    """Return the cost per unsold unit, or null if unknown."""
    return floor_at_zero("holding_cost")


def bounded_critical_ratio() -> Column:
    """Return the bounded policy's service level, or 0.5 if either cost is null or both are zero."""
    underage = underage_cost()
    ratio = try_divide(underage, underage + overage_cost())
    return clamp(coalesce(ratio, lit(NEUTRAL_SERVICE_LEVEL)), *BOUNDED_SERVICE_LEVELS)


def wide_critical_ratio() -> Column:
    """Return the wide policy's service level, or its lower bound if the margin is null."""
    underage = positive_part(unit_margin())
    overage = greatest("holding_cost", lit(MIN_HOLDING_COST))
    return clamp(underage / (underage + overage), *WIDE_SERVICE_LEVELS)


def wide_target_stock(service_level: Column) -> Column:
    """Estimate demand at a service level from the two nearest quantiles; may be negative."""
    return interpolate(
        service_level, dict(zip(QUANTILES, map(col, quantile_columns(QUANTILES))))
    )


def bounded_target_stock(service_level: Column) -> Column:
    """Interpolate demand between P10 and P90 at a :func:`bounded_critical_ratio` service level.

    Returns null if any quantile is null.
    """
    return when(
        all_not_null(quantile_columns(QUANTILES)), wide_target_stock(service_level)
    )


def order_quantity(target_stock: Column, current_stock: Column) -> Column:
    """Return the whole units needed to reach the target stock, or null if the target is null."""
    return ceil(floor_at_zero(target_stock - current_stock - ROUNDING_TOLERANCE))
