"""Exact counts of frequent item pairs, for baskets of any size.

Regular baskets enumerate all their pairs, which the size limit bounds. An oversized basket would generate far more
pairs than can be frequent, so each item's ``min_count - 1`` largest oversized baskets are deferred.
A frequent pair occurs in at least ``min_count`` baskets, so the smallest of them is deferred for neither item, and
the pair is generated there. Deferred baskets are then only probed for candidate pairs generated elsewhere.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    posexplode,
    row_number,
    size,
    sort_array,
)

from stockloom.operators.joins import join_dimensions, tiled_join
from stockloom.session import shuffle_partitions
from stockloom.sources.scratch import materialize

MAX_REGULAR_BASKET_SIZE = 200

_PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    entries: DataFrame, min_count: int, max_regular_size: int = MAX_REGULAR_BASKET_SIZE
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that occur in at least ``min_count`` baskets, with their ``pair_count``.

    ``entries`` has distinct ``basket`` and ``item`` rows, and is read more than once. ``max_regular_size`` affects
    performance only, not the result.
    """
    basket_sizes = entries.groupBy("basket").agg(count("*").alias("size"))
    oversized_baskets = materialize(basket_sizes.where(col("size") > max_regular_size))
    if oversized_baskets.isEmpty():
        return _count_pairs(_generate_regular_pairs(entries)).where(
            col("pair_count") >= min_count
        )

    entries_with_size = join_dimensions(
        entries, optional={"basket": oversized_baskets}, spread_by="item"
    )
    oversized_entries = materialize(entries_with_size.where(col("size").isNotNull()))
    largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
    deferred_entries = materialize(
        oversized_entries.withColumn("place", row_number().over(largest_first))
        .where(col("place") < min_count)
        .select("basket", "item")
    )

    candidate_pairs = _generate_regular_pairs(
        entries_with_size.where(col("size").isNull())
    ).unionByName(
        _generate_tiled_pairs(
            oversized_entries.join(deferred_entries, ["basket", "item"], "left_anti"),
            max_regular_size,
        )
    )
    candidate_counts = materialize(_count_pairs(candidate_pairs))
    deferred_counts = _count_pairs(
        _find_deferred_pair_occurrences(
            candidate_counts.select(*_PAIR_COLUMNS), deferred_entries, oversized_entries
        )
    )
    totals = (
        candidate_counts.unionByName(deferred_counts)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("pair_count").alias("pair_count"))
    )
    return totals.where(col("pair_count") >= min_count)


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(count("*").alias("pair_count"))


def _generate_regular_pairs(entries: DataFrame) -> DataFrame:
    baskets = entries.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    later_items = F.slice("items", col("index") + 2, size("items"))
    return baskets.select("items", posexplode("items").alias("index", "item_a")).select(
        "item_a", explode(later_items).alias("item_b")
    )


def _generate_tiled_pairs(entries: DataFrame, tile_size: int) -> DataFrame:
    """Generate pairs within oversized baskets, using a tiled self-join to distribute each basket across tasks."""
    tile_count = ceil(count("*") / tile_size)
    tile_grids = materialize(
        entries.groupBy("basket").agg(
            tile_count.alias("left_tiles"), tile_count.alias("right_tiles")
        )
    )
    tiled_entries = join_dimensions(
        entries.select("basket", "item"),
        required={"basket": tile_grids},
        spread_by="item",
    )
    left, right = (
        tiled_entries.withColumnRenamed("item", column) for column in _PAIR_COLUMNS
    )
    pairs = tiled_join(
        left, right, "basket", *_PAIR_COLUMNS, shuffle_partitions(entries.sparkSession)
    )
    return pairs.where(col("item_a") < col("item_b")).select(*_PAIR_COLUMNS)


def _find_deferred_pair_occurrences(
    pairs: DataFrame, deferred_entries: DataFrame, oversized_entries: DataFrame
) -> DataFrame:
    """Return one row per pair and basket that contains both items but was deferred for at least one of them."""
    deferred_by_item = materialize(
        deferred_entries.groupBy("item").agg(collect_list("basket"))
    )
    occurrences = []
    for deferred_column, other_column in (_PAIR_COLUMNS, _PAIR_COLUMNS[::-1]):
        probes = join_dimensions(
            pairs,
            required={
                deferred_column: deferred_by_item.toDF(deferred_column, "baskets")
            },
            spread_by=other_column,
        )
        other_entries = oversized_entries.select(
            "basket", col("item").alias(other_column)
        )
        occurrences.append(
            probes.select(*_PAIR_COLUMNS, explode("baskets").alias("basket")).join(
                other_entries, ["basket", other_column], "semi"
            )
        )
    return occurrences[0].unionByName(occurrences[1]).distinct()
