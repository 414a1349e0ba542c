"""Lag features and rolling statistics that exclude the current and all future periods.

Each row holds its series' ``demands`` array and its own index, ``slot``, so a lag is an array
lookup that needs no sort or window function. Rolling statistics read the columns ``lag_1`` to
``lag_<window>``; lags before the start of the history are null.

Expressions are built as SQL strings because a feature set has hundreds of terms, and Spark parses
them much faster than it handles the equivalent Column API calls.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def lag_columns(offsets: Iterable[int]) -> dict[str, Column]:
    """Return ``lag_<offset>`` columns holding the demand ``offset`` periods earlier."""
    return {
        f"lag_{offset}": expr(f"get(demands, slot - {offset})") for offset in offsets
    }


def lag_array(window: int) -> Column:
    """Return an array of up to ``window`` demand values preceding the current period."""
    return expr(
        f"slice(demands, slot - {_lag_count_sql(window)} + 1, {_lag_count_sql(window)})"
    )


def rolling_mean(window: int) -> Column:
    """Return the mean of the available lags, or null if there are none."""
    return expr(
        f"try_divide({_lag_sum_sql('{lag}', window)}, {_lag_count_sql(window)})"
    )


def rolling_std(window: int) -> Column:
    """Return the sample standard deviation of the available lags, or null if fewer than two exist.

    Requires the ``mean_<window>`` column.
    """
    sum_squares_sql = _lag_sum_sql(
        f"({{lag}} - mean_{window}) * ({{lag}} - mean_{window})", window
    )
    count_sql = _lag_count_sql(window)
    return expr(
        f"CASE WHEN {count_sql} > 1 THEN sqrt({sum_squares_sql} / ({count_sql} - 1)) END"
    )


def rolling_min(window: int) -> Column:
    """Return the minimum of the available lags."""
    return expr(f"least(NULL, {', '.join(_lag_names(window))})")


def rolling_max(window: int) -> Column:
    """Return the maximum of the available lags."""
    return expr(f"greatest(NULL, {', '.join(_lag_names(window))})")


def zero_share(window: int) -> Column:
    """Return the fraction of lags with zero demand.

    The period immediately before the start of the history counts as having nonzero demand.
    """
    return expr(
        f"{_lag_sum_sql('double({lag} = 0)', window)} / least({window}, slot + 1)"
    )


def _lag_names(window: int) -> list[str]:
    return [f"lag_{offset}" for offset in range(1, window + 1)]


def _lag_count_sql(window: int) -> str:
    return f"least({window}, slot)"


def _lag_sum_sql(template: str, window: int) -> str:
    return f"({' + '.join(f'coalesce({template.format(lag=lag)}, 0D)' for lag in _lag_names(window))})"
