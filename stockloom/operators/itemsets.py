"""Exact frequent itemsets of any size by pattern growth, and the association rules derived from them.

Items are sorted by ascending frequency. Itemsets with a given prefix are mined from its *projection*: the baskets that
contain the prefix, reduced to the items after it. The most frequent items sort last, so their projections are tiny.
A projection that fits in a task is mined there with an FP-tree. Spark splits larger ones into one projection per item.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
)

from stockloom.functions.numbers import ratio
from stockloom.operators.baskets import MAX_REGULAR_BASKET_SIZE, find_frequent_pairs
from stockloom.operators.fp_tree import mine_frequent_patterns
from stockloom.operators.joins import join_dimensions
from stockloom.operators.reshape import union_by_name
from stockloom.session import shuffle_partitions
from stockloom.sources.scratch import materialize

# Maximum total number of items across the distinct baskets from which a task builds one FP-tree.
MAX_TREE_ITEMS = 100_000
ITEMSETS_PER_BATCH = 10_000


def frequent_itemsets(
    entries: DataFrame,
    min_count: int,
    max_size: float = math.inf,
    ordinary_items: int = MAX_REGULAR_BASKET_SIZE,
    tree_items: int = MAX_TREE_ITEMS,
) -> DataFrame:
    """Return the ``items`` of each frequent itemset, in ascending order, and its ``count``.

    ``entries`` has distinct rows of ``basket`` and integer ``item``, and is read more than once. Single items are
    included, and every basket is counted regardless of size. Note that a frequent itemset of n items has 2**n
    frequent subsets. The last two arguments only affect performance, never the result.
    """
    if min_count < 1 or max_size < 1:
        raise ValueError("A frequent set needs at least one basket and one item.")
    item_counts = materialize(
        entries.groupBy("item").count().where(col("count") >= min_count)
    )
    itemsets = [item_counts.select(array("item").alias("items"), "count")]
    if max_size > 1:
        frequent = join_dimensions(
            entries, required={"item": item_counts}, spread_by="basket"
        )
        itemsets += _extend_prefixes(
            build_initial_projections(frequent, min_count, ordinary_items),
            min_count,
            max_size,
            tree_items,
        )
    return union_by_name(itemsets).withColumn("items", sort_array("items"))


def generate_association_rules(itemsets: DataFrame, num_baskets: int) -> DataFrame:
    """Generate one rule per itemset member (the ``consequent``), with the other ids as ``antecedent``, e.g. '7,12'."""
    itemsets = materialize(itemsets)
    items = col("items")
    counts = itemsets.select(
        array_join(items, ",").alias("antecedent"),
        col("count").alias("with_antecedent"),
    )
    singletons = (
        itemsets.where(size(items) == 1)
        .select(items[0], "count")
        .toDF("consequent", "with_consequent")
    )
    rules = itemsets.where(size(items) > 1).withColumn("consequent", explode(items))
    rules = rules.withColumn(
        "antecedent", array_join(array_remove(items, col("consequent")), ",")
    )
    confidence = ratio("count", "with_antecedent")
    return join_dimensions(
        rules,
        required={"antecedent": counts, "consequent": singletons},
        spread_by="items",
    ).select(
        "antecedent",
        "consequent",
        (size(items) - 1).alias("antecedent_size"),
        col("count").alias("basket_count"),
        ratio("count", lit(num_baskets)).alias("support"),
        confidence.alias("confidence"),
        ratio(confidence, ratio("with_consequent", lit(num_baskets))).alias("lift"),
    )


def build_initial_projections(
    entries: DataFrame, min_count: int, ordinary_items: int
) -> DataFrame:
    """Return a row per single-item ``prefix`` and ``basket``, with the later items (``rest``) and a ``weight``.

    Projecting a basket is quadratic in its size. In oversized baskets, each item therefore keeps only the later items
    with which it forms a frequent pair. This pruning loses no frequent itemsets.
    """
    sorted_items = sort_array(collect_list(struct("count", "item")))["item"].alias(
        "rest"
    )
    sizes = entries.groupBy("basket").agg(F.count("*").alias("size"))
    oversized = materialize(sizes.where(col("size") > ordinary_items))
    with_size = join_dimensions(
        entries, optional={"basket": oversized}, spread_by="item"
    )
    regular = with_size.where(col("size").isNull()).groupBy("basket").agg(sorted_items)
    projections = extend_projections(
        regular.withColumns({"prefix": lit(None), "weight": lit(1)})
    )
    if oversized.isEmpty():
        return projections

    large = materialize(with_size.where(col("size").isNotNull()).drop("size"))
    pairs = materialize(
        find_frequent_pairs(entries.select("basket", "item"), min_count, ordinary_items)
    )
    counts = materialize(large.select("item", "count").distinct())
    lookups = {
        f"item_{side}": counts.toDF(f"item_{side}", f"count_{side}") for side in "ab"
    }
    pairs = join_dimensions(
        pairs.withColumn("pair", xxhash64(*lookups)), required=lookups, spread_by="pair"
    )
    sort_keys = [
        struct(col(f"count_{side}").alias("count"), col(f"item_{side}").alias("item"))
        for side in "ab"
    ]
    ordered = pairs.select(
        least(*sort_keys)["item"].alias("rarer"),
        greatest(*sort_keys)["item"].alias("item"),
    )
    matched = (
        large.select("basket", col("item").alias("rarer"))
        .join(ordered, "rarer")
        .join(large, ["basket", "item"])
    )
    pruned = matched.groupBy("basket", col("rarer").cast("string").alias("prefix")).agg(
        sorted_items
    )
    return projections.unionByName(pruned.withColumn("weight", lit(1)))


def extend_projections(projections: DataFrame) -> DataFrame:
    """Emit a row per item of ``rest``, appending it to the comma-separated ``prefix`` and keeping the later items."""
    exploded = projections.select("*", posexplode("rest").alias("index", "item"))
    rest = F.slice("rest", col("index") + 2, size("rest"))
    return exploded.withColumns(
        {"prefix": concat_ws(",", "prefix", "item"), "rest": rest}
    ).drop("index", "item")


def group_projections(projections: DataFrame, *fields: str) -> DataFrame:
    """Collect each projection into one row of ``prefix`` items and ``baskets``. Each must fit in a single task."""
    # Mining dominates the cost, so repartition explicitly to stop small partitions from being coalesced.
    partitioned = projections.repartition(
        shuffle_partitions(projections.sparkSession), "prefix"
    )
    grouped = partitioned.groupBy("prefix").agg(
        collect_list(struct(*fields)).alias("baskets")
    )
    return grouped.withColumn("prefix", split("prefix", ",").cast("array<long>"))


def _extend_prefixes(
    projections: DataFrame, min_count: int, max_size: float, tree_items: int
) -> Iterator[DataFrame]:
    """Yield frequent extensions of the prefixes. Each pass mines projections that fit in a task and splits the rest."""
    remaining_size = max_size - 1
    while remaining_size > 0:
        distinct = projections.where(size("rest") > 0).groupBy("prefix", "rest")
        projections = materialize(distinct.agg(F.sum("weight").alias("weight")))
        fits_task = (F.sum(size("rest")) <= tree_items).alias("fits")
        prefix_stats = projections.groupBy("prefix").agg(
            fits_task, F.sum("weight").alias("baskets")
        )
        prefix_stats = materialize(prefix_stats.where(col("baskets") >= min_count))
        with_stats = join_dimensions(
            projections, required={"prefix": prefix_stats}, spread_by="rest"
        )
        yield _mine_projections(with_stats.where("fits"), min_count, remaining_size)
        if prefix_stats.where("NOT fits").isEmpty():
            return
        projections = extend_projections(with_stats.where("NOT fits"))
        remaining_size = remaining_size - 1
        counts = (
            projections.groupBy("prefix")
            .agg(F.sum("weight").alias("count"))
            .where(col("count") >= min_count)
        )
        yield counts.select(
            split("prefix", ",").cast("array<long>").alias("items"), "count"
        )


def _mine_projections(
    projections: DataFrame, min_count: int, remaining_size: float
) -> DataFrame:
    def mine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        itemsets = []
        for batch in batches:
            for prefix, baskets in zip(batch["prefix"].to_pylist(), batch["baskets"]):
                weighted = [
                    (basket["rest"], basket["weight"]) for basket in baskets.as_py()
                ]
                for items, count in mine_frequent_patterns(
                    weighted, min_count, remaining_size
                ):
                    itemsets.append({"items": [*prefix, *items], "count": count})
                    if len(itemsets) == ITEMSETS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(itemsets)
                        itemsets = []
        if itemsets:
            yield pa.RecordBatch.from_pylist(itemsets)

    return group_projections(projections, "rest", "weight").mapInArrow(
        mine_batches, "items array<long>, count long"
    )
