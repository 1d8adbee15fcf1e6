"""Deterministic sampling that depends only on a seed and the row keys.

Random values come from hashes rather than a random number generator, so results are stable across reruns,
repartitioning and task retries.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from stockloom.operators.joins import join_null_safe
from stockloom.operators.ordering import with_row_number
from stockloom.operators.reshape import union_by_name
from stockloom.operators.topk import first_k
from stockloom.session import shuffle_partitions

# Maximum number of reservoirs per group that a task merges at once.
MERGE_FAN_IN = 64


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) from the top 53 bits of a hash of ``seed`` and ``keys``."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def weighted_choice(
    weights: Mapping[object, float], seed: int, *keys: Column | str
) -> Column:
    """Sample one choice per row, with replacement and with probability proportional to its weight."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(
            "Weights must not be negative, and at least one must be positive."
        )
    draw = uniform(seed, *keys) * total
    positive_weights = {
        choice: weight for choice, weight in weights.items() if weight > 0
    }
    *choice_bounds, (last_choice, _) = zip(
        positive_weights, accumulate(positive_weights.values())
    )
    return coalesce(
        *[when(draw < bound, lit(choice)) for choice, bound in choice_bounds],
        lit(last_choice)
    )


def sample_exactly(
    rows: DataFrame, size: int, key: str, seed: int, rank_col: str = "draw_no"
) -> DataFrame:
    """Sample ``size`` rows (or all, if fewer) without replacement, storing the draw order in ``rank_col``."""
    return first_k(rows, size, [uniform(seed, key), col(key)], rank_col)


def sample_per_group(
    rows: DataFrame, by: Sequence[str], key: str, size: int, seed: int
) -> DataFrame:
    """Sample each group with ``build_reservoirs``, adding the group size (``group_rows``) and ``sample_weight``."""
    group_sizes_df = rows.groupBy(*by).agg(count("*").alias("group_rows"))
    weight = col("group_rows") / least("group_rows", lit(size))
    return join_null_safe(
        build_reservoirs(rows, by, key, size, seed), group_sizes_df, by
    ).withColumn("sample_weight", weight)


def sample_by_weight(
    rows: DataFrame, by: Sequence[str], key: str, size: int, seed: int, weight: Column
) -> DataFrame:
    """Draw a weighted sample of ``size`` rows per group using priority sampling (Duffield, Lund and Thorup, 2007).

    The first excluded row determines each sampled row's inclusion probability, whose inverse is its ``sample_weight``.
    The weighted sum over any subset of the sample is an unbiased estimate of its true sum. Rows whose ``weight`` is
    not a positive finite number are never sampled. ``rows`` may also be merged reservoirs of ``size + 1`` rows.
    """
    reservoirs_df = build_reservoirs(
        rows.where((weight > 0) & (weight < math.inf)), by, key, size + 1, seed, weight
    )
    is_sampled = col("draw_no") <= size
    cutoff = F.max(when(~is_sampled, uniform(seed, key) / weight)).over(
        Window.partitionBy(*by)
    )
    return reservoirs_df.withColumn(
        "sample_weight", 1 / least(lit(1.0), weight * cutoff)
    ).where(is_sampled)


def build_reservoirs(
    rows: DataFrame,
    by: Sequence[str],
    key: str,
    size: int,
    seed: int,
    weight: Column | int = 1,
) -> DataFrame:
    """Sample ``size`` rows per group (or all, if fewer) without replacement, numbered by ``draw_no``.

    A reservoir holds the rows with the lowest hashes of ``key``, which must be unique within the group. Each group's
    sample depends only on its own rows, and null is its own group. Merging reservoirs is equivalent to sampling their
    combined input, so each group is sharded across all tasks and tree-reduced: no task processes an entire group.
    Hashes are divided by a positive ``weight``, which favours rows with higher weights.
    """
    sort_keys = [uniform(seed, key) / weight, col(key)]
    num_shards = shuffle_partitions(rows.sparkSession)
    reservoirs_df = rows.withColumn("_shard", pmod(F.hash(key), lit(num_shards)))
    while True:
        row_number = F.row_number().over(
            Window.partitionBy(*by, "_shard").orderBy(*sort_keys)
        )
        reservoirs_df = reservoirs_df.withColumn("draw_no", row_number).where(
            col("draw_no") <= size
        )
        if num_shards == 1:
            return reservoirs_df.drop("_shard")
        num_shards = -(-num_shards // MERGE_FAN_IN)
        reservoirs_df = reservoirs_df.withColumn("_shard", col("_shard") % num_shards)


def merge_reservoirs(
    reservoir_dfs: Iterable[DataFrame],
    by: Sequence[str],
    key: str,
    size: int,
    seed: int,
    weight: Column | int = 1,
) -> DataFrame:
    """Merge the reservoirs of possibly overlapping tables into those of their union, without rereading the tables."""
    return build_reservoirs(
        union_by_name(reservoir_dfs).dropDuplicates([*by, key]),
        by,
        key,
        size,
        seed,
        weight,
    )


def sample_from_shared_population(
    groups: DataFrame, population: DataFrame, size: int, key: str, seed: int
) -> DataFrame:
    """Draw a separate sample of ``size`` rows from a shared ``population`` for each row of ``groups``.

    The population is indexed once. Each group samples indices and joins to only those rows, so the cost scales
    with the population plus the samples rather than their product.
    """
    indexed_df = with_row_number(population, [key], "_member")
    sampled_indices = _sample_distinct_indices(
        indexed_df.count(), size, seed, groups.columns
    )
    return (
        groups.withColumn("_member", explode(sampled_indices))
        .join(indexed_df, "_member")
        .drop("_member")
    )


def _sample_distinct_indices(
    max_index: int, size: int, seed: int, keys: Sequence[str]
) -> Column:
    """Uniformly sample ``size`` distinct indices (or all, if fewer) from 1..``max_index`` using Floyd's algorithm."""

    def sample_next_index(selected: Column, upper_bound: Column) -> Column:
        candidate = pmod(xxhash64(lit(seed), *keys, upper_bound), upper_bound) + 1
        return array_append(
            selected,
            when(array_contains(selected, candidate), upper_bound).otherwise(candidate),
        )

    upper_bounds = F.slice(
        sequence(lit(max(max_index - size, 0)).cast("long"), lit(max_index)), 2, size
    )
    return aggregate(upper_bounds, array().cast("array<long>"), sample_next_index)
