"""Exact distinct counts with bounded memory per task.

Spark's built-in ``count_distinct`` holds every (cell, value) pair that a task reads, both before and after the shuffle.
That saves little for high-cardinality values, and its memory use grows with the table. Here the rows are first
repartitioned by value across as many tasks as needed, and only then exploded into their cells, so each task counts a
disjoint set of values.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    get,
    lit,
    posexplode,
    spark_partition_id,
    when,
)

from stockloom.functions.numbers import sum_or_zero
from stockloom.operators.joins import hot_keys, is_hot_key
from stockloom.operators.reshape import union_by_name
from stockloom.session import get_task_count

# This many (cell, value) pairs produce a hash table of roughly 100-200 MB.
ENTRIES_PER_TASK = 1_000_000

# Number of distinct values per column that a task can hold in memory to deduplicate them before the shuffle.
FEW_VALUES = ENTRIES_PER_TASK // 5

_SHARE = "_share"


def count_distinct_by(
    rows: DataFrame,
    cell: Sequence[str],
    value: str,
    name: str,
    *,
    entries: int,
    source: DataFrame | None = None,
    hot: Mapping[str, dict] | None = None,
    into_cells: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    amounts: Sequence[str] = (),
) -> DataFrame:
    """Group by ``cell``, summing ``amounts`` and counting distinct non-null values into the column ``name``.

    ``into_cells`` explodes a row into every cell it belongs to, and ``entries`` estimates the resulting row count.
    Hot values and nulls are salted so that their rows stay distributed across tasks. Hot values are detected in
    ``source``, the table that ``rows`` were joined from, so that the joins run only once. If its ``hot_keys`` are
    already computed, pass them as ``hot``.
    """
    needs_salt = col(value).isNull()
    if entries > ENTRIES_PER_TASK:
        needs_salt |= is_hot_key(rows if source is None else source, value, hot)
    task_count = get_task_count(rows.sparkSession, entries, ENTRIES_PER_TASK)
    repartitioned = rows.withColumn(
        _SHARE, when(needs_salt, spark_partition_id())
    ).repartition(task_count, value, _SHARE)

    sums = [F.sum(amount).alias(amount) for amount in amounts]
    deduplicated = (
        into_cells(repartitioned)
        .groupBy(*cell, value, _SHARE)
        .agg(count("*").alias("_rows"), *sums)
    )
    salted_value = when(col(_SHARE).isNotNull(), col(value)).alias("_spread")
    partial_counts = deduplicated.groupBy(*cell, salted_value).agg(
        count(value).alias(name), *sums
    )
    distinct_count = when(col("_spread").isNull(), col(name)).otherwise(1)
    return partial_counts.groupBy(*cell).agg(
        *sums, sum_or_zero(distinct_count).alias(name)
    )


def count_distinct_per_column(
    rows: DataFrame,
    columns: Sequence[str],
    size: int,
    ranges: Mapping[str, Sequence[int | None]],
) -> dict[str, int]:
    """Count the distinct non-null values in each of ``columns``, for a table of ``size`` rows.

    ``ranges`` maps integer columns to their minimum and maximum. A narrow range implies low cardinality, so all such
    columns are counted in one scan. The others share one hot-key detection pass, but are shuffled separately because
    mixing values from different columns compresses worse.
    """
    if not columns:
        return {}
    max_cardinality = min(FEW_VALUES, ENTRIES_PER_TASK // len(columns))
    low_cardinality_columns = [
        column
        for column, (low, high) in ranges.items()
        if low is None or high - low < max_cardinality
    ]
    other_columns = [
        column for column in columns if column not in low_cardinality_columns
    ]
    hot = hot_keys(rows, other_columns) if size > ENTRIES_PER_TASK else None

    def count_column_values(column: str) -> DataFrame:
        distinct_count = count_distinct_by(
            rows.select(column), [], column, "values", entries=size, hot=hot
        )
        return distinct_count.select(lit(column).alias("column"), "values")

    counts = [count_column_values(column) for column in other_columns]
    if low_cardinality_columns:
        unpivoted = rows.select(
            posexplode(array(*low_cardinality_columns)).alias("place", "value")
        )
        low_cardinality_counts = unpivoted.groupBy("place").agg(
            count_distinct("value").alias("values")
        )
        counts.append(
            low_cardinality_counts.select(
                get(lit(low_cardinality_columns), "place").alias("column"), "values"
            )
        )
    return dict.fromkeys(columns, 0) | dict(union_by_name(counts).collect())
