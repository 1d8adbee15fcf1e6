"""Exact distinct counts that can be merged across any subset of cells.

A value that occurs in only one cell is counted directly. Shared values are assigned bit indices, and each cell stores
them as a sparse bitmap of 64-bit words. Values from the same cells get nearby indices, so the words become denser as
the data grows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_if,
    expr,
    shiftright,
    struct,
    xxhash64,
)

from stockloom.functions.numbers import sum_or_zero
from stockloom.operators.joins import join_dimensions
from stockloom.operators.ordering import with_row_number
from stockloom.sources.scratch import materialize


def build_bitmap_summary(
    rows: DataFrame,
    cell_columns: Sequence[str],
    value_column: str,
    amount_columns: Sequence[str],
) -> DataFrame:
    """Build a summary per cell and ``word``: the summed amounts, the ``bits`` of shared values and ``own_values``.

    Each cell has one row with a null ``word``, which holds its sums and, in ``own_values``, the count of values
    exclusive to that cell. Rows with a null value contribute to the sums but not to the distinct count.
    """
    sums = [F.sum(column).alias(column) for column in amount_columns]
    value_totals = materialize(rows.groupBy(*cell_columns, value_column).agg(*sums))
    cell_key = struct(*cell_columns)
    cell_ranges = (
        value_totals.dropna(subset=value_column)
        .groupBy(value_column)
        .agg(F.min(cell_key).alias("first"), F.max(cell_key).alias("last"))
    )
    shared_values = materialize(cell_ranges.where(col("first") != col("last")))
    bit_indices = with_row_number(
        shared_values, ["first", "last", value_column], "_number"
    )
    bit_indices = bit_indices.select(
        value_column, (col("_number") - 1).alias("_number")
    )
    indexed_values = join_dimensions(
        value_totals.withColumn("_row", xxhash64(*cell_columns)),
        optional={value_column: bit_indices},
        spread_by="_row",
    )

    is_exclusive = col("_number").isNull() & col(value_column).isNotNull()
    cell_totals = indexed_values.groupBy(*cell_columns).agg(
        *sums, count_if(is_exclusive).alias("own_values")
    )
    word_groups = indexed_values.dropna(subset="_number").groupBy(
        *cell_columns, shiftright("_number", 6).alias("word")
    )
    bits = bit_or(expr("shiftleft(1L, int(_number % 64))")).alias("bits")
    return cell_totals.unionByName(word_groups.agg(bits), allowMissingColumns=True)


def merge_bitmap_summary(
    summary: DataFrame,
    group_by: Sequence[Column | str],
    amount_columns: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Roll up a summary by ``group_by``, returning summed amounts and the exact distinct count. Empty sums are 0."""
    sums = [F.sum(column).alias(column) for column in (*amount_columns, "own_values")]
    merged_words = summary.groupBy(*group_by, "word").agg(
        *sums, bit_or("bits").alias("bits")
    )
    distinct_count = (sum_or_zero("own_values") + sum_or_zero(bit_count("bits"))).alias(
        output_column
    )
    return merged_words.groupBy(*group_by).agg(
        *[sum_or_zero(column).alias(column) for column in amount_columns],
        distinct_count
    )
