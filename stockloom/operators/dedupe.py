"""Deduplicate rows by key. Uses aggregations instead of windows, so large groups are reduced before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def keep_first(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order``, preserving all of its values, including nulls."""
    return _deduplicate(rows, keys, order, min_by)


def keep_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``, preserving all of its values, including nulls."""
    return _deduplicate(rows, keys, order, max_by)


def _deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_struct = struct(*[column for column in rows.columns if column not in keys])
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(non_key_struct, struct(*order)).alias("_kept")
    )
    return deduplicated.select(*keys, "_kept.*").select(*rows.columns)
