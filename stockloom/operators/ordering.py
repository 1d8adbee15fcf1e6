"""Global row numbers, running totals and ranks without shuffling to a single partition.

The data is sorted into blocks, one per range partition, and materialized so that the sampled range boundaries
cannot change. Each block is then processed independently and offset by the total of the preceding blocks.
Only those totals are collected: one row per block, plus one per ``by`` group. ``by`` is therefore intended
for a few large groups, such as months; use a regular window function for many small groups.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from stockloom.operators.joins import join_dimensions, join_null_safe
from stockloom.sources.scratch import create_local_df, materialize

SortKeys = Sequence[Column | str]

_BLOCK = "_block"
_ROW = "_row"
_FIRST_ROW = "_first_row"
_ROWS_BEFORE = "_rows_before"
_SUM_BEFORE = "_sum_before"


def with_row_number(
    df: DataFrame, order: SortKeys, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers 1..n within each ``by`` group. ``order`` must have no ties."""
    blocks_df = _blocks_with_offsets(df, order, by, lit(0))
    return blocks_df.select(*df.columns, _position().alias(output_col))


def assign_next_ids(
    df: DataFrame, order: SortKeys, key: str, existing_df: DataFrame
) -> DataFrame:
    """Set ``key`` to consecutive IDs after the maximum in ``existing_df``, starting at 1 if it has none."""
    max_id = existing_df.agg(F.max(key)).first()[0] or 0
    return with_row_number(df.drop(key), order, key).withColumn(key, col(key) + max_id)


def with_running_total(
    df: DataFrame,
    order: SortKeys,
    value_col: str,
    output_col: str,
    by: Sequence[str] = (),
    position: str | None = None,
) -> DataFrame:
    """Add the inclusive running total of ``value_col`` and, optionally, a row number column named ``position``."""
    amount = coalesce(value_col, lit(0))
    running_window = (
        Window.partitionBy(*by, _BLOCK)
        .orderBy(_ROW)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    new_cols = {position: _position()} if position else {}
    new_cols[output_col] = col(_SUM_BEFORE) + F.sum(amount).over(running_window)
    return (
        _blocks_with_offsets(df, order, by, amount)
        .withColumns(new_cols)
        .select(*df.columns, *new_cols)
    )


def with_rank(
    df: DataFrame, value_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the descending rank of ``value_col`` per group, with gaps after ties. Null values get a null rank.

    Equal values are aggregated before ranking, so only one row per distinct value is sorted.
    """
    df = materialize(df)
    value_counts_df = (
        df.where(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(count("*").alias("_tied"))
    )
    join_key = struct(*by, value_col).alias("_tie")
    totals_df = with_running_total(
        value_counts_df, [desc(value_col)], "_tied", "_through", by
    )
    ranks_df = totals_df.select(
        join_key, (col("_through") - col("_tied") + 1).alias(output_col)
    )
    keyed_df = df.select("*", join_key, xxhash64(*df.columns).alias(_ROW))
    return join_dimensions(keyed_df, optional={"_tie": ranks_df}, spread_by=_ROW).drop(
        "_tie", _ROW
    )


def _position() -> Column:
    return col(_ROWS_BEFORE) + col(_ROW) - col(_FIRST_ROW) + 1


def _blocks_with_offsets(
    df: DataFrame, order: SortKeys, by: Sequence[str], amount: Column
) -> DataFrame:
    id_cols = {_BLOCK: spark_partition_id(), _ROW: monotonically_increasing_id()}
    blocks_df = materialize(df.orderBy(*by, *order).withColumns(id_cols))
    totals_df = blocks_df.groupBy(*by, _BLOCK).agg(
        F.min(_ROW).alias(_FIRST_ROW),
        count("*").alias(_ROWS_BEFORE),
        F.sum(amount).alias(_SUM_BEFORE),
    )

    offsets = []
    running_totals = defaultdict(lambda: (0, 0))
    for *group, block, first_row, row_count, total in sorted(
        totals_df.collect(), key=lambda row: row[_BLOCK]
    ):
        rows_before, sum_before = running_totals[tuple(group)]
        offsets.append((*group, block, first_row, rows_before, sum_before))
        running_totals[tuple(group)] = (rows_before + row_count, sum_before + total)

    offsets_df = create_local_df(df.sparkSession, offsets, totals_df.schema)
    return join_null_safe(blocks_df, broadcast(offsets_df), [*by, _BLOCK])
