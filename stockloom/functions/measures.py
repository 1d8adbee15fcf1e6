"""Shared measure definitions for the reporting model, valid at any grain.

Sums ignore nulls and return null if there are no values; ratios return null for a null or zero denominator. Distinct
counts and ratios are non-additive, so compute totals from line items rather than rolling up finer-grained aggregates.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    count_distinct,
    date_format,
    lit,
    to_date,
)

from stockloom.functions.numbers import mean, ratio, ratio_or_zero

_DEFINITIONS: dict[str, Callable[[], Column]] = {
    "revenue": lambda: F.sum("total_amount"),
    "cost": lambda: F.sum("total_cost"),
    "profit": lambda: F.sum("profit"),
    "units": lambda: F.sum("quantity"),
    "line_count": lambda: count("*"),
    "order_count": lambda: count_distinct("order_id"),
    "customer_count": lambda: count_distinct("customer_id"),
    "unit_price_sum": lambda: F.sum("unit_price"),
    "avg_unit_price": lambda: mean("unit_price"),
    "margin": lambda: ratio(measure("profit"), measure("revenue")),
    "aov": lambda: ratio(measure("revenue"), measure("order_count")),
    "items_per_basket": lambda: ratio_or_zero(measure("units"), measure("order_count")),
    "last_refresh": lambda: concat(
        lit("Last refresh: "), date_format(to_date(F.max("order_date")), "dd MMM yyyy")
    ),
    "stock_on_hand": lambda: F.sum("stock_on_hand"),
}


def measure(name: str) -> Column:
    """Return the aggregate expression for a measure. All measures except ``stock_on_hand`` apply to sales lines."""
    if name not in _DEFINITIONS:
        raise KeyError(
            f"Unknown measure {name!r}. Known measures: {', '.join(_DEFINITIONS)}."
        )
    return _DEFINITIONS[name]()


def measures(*names: str) -> list[Column]:
    """Return measure expressions aliased by name, e.g. ``lines.groupBy(...).agg(*measures("revenue"))``."""
    return [measure(name).alias(name) for name in names]
