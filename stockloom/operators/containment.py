"""Set containment join: count the baskets that contain every item of each given itemset.

Each itemset is joined only to the baskets of its rarest item, and each of those is then probed for the other items.
Baskets are never collected into a row or expanded into subsets, so the cost of a basket of any size depends only on
the itemsets that probe it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    size,
    struct,
    when,
)

from stockloom.operators.joins import join_dimensions, tiled_join
from stockloom.operators.reshape import union_by_name
from stockloom.session import shuffle_partitions
from stockloom.sources.scratch import materialize

# Each join tile pairs about this many of an item's itemsets with this many of its baskets.
TILE_SIZE = 1000


def count_itemset_support(
    itemsets: DataFrame, entries: DataFrame, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return each distinct ``items`` array in ``itemsets`` with the ``count`` of baskets containing it, possibly 0.

    ``entries`` has distinct ``basket`` and ``item`` rows, and is read more than once. An itemset must not be empty or
    contain duplicates. ``tile_side`` affects performance only, not the result.
    """
    item_counts = materialize(entries.groupBy("item").count())
    exploded_itemsets = (
        itemsets.select("items").distinct().withColumn("item", explode("items"))
    )
    rarest_item = F.min(struct(coalesce("count", lit(0)).alias("count"), "item")).alias(
        "rarest"
    )
    keyed_itemsets = (
        join_dimensions(
            exploded_itemsets, optional={"item": item_counts}, spread_by="items"
        )
        .groupBy("items")
        .agg(rarest_item)
    )
    keyed_itemsets = materialize(keyed_itemsets.select("items", "rarest.*"))

    is_singleton = size("items") == 1
    base_counts = keyed_itemsets.select(
        "items", when(is_singleton, col("count")).otherwise(0).alias("count")
    )
    containing_baskets = _find_containing_baskets(
        keyed_itemsets.where(~is_singleton & (col("count") > 0)), entries, tile_side
    )
    return (
        union_by_name([base_counts, containing_baskets.groupBy("items").count()])
        .groupBy("items")
        .agg(F.sum("count").alias("count"))
    )


def _find_containing_baskets(
    keyed_itemsets: DataFrame, entries: DataFrame, tile_side: int
) -> DataFrame:
    """Return one row per itemset (``items``) and ``basket`` that contains it."""
    row_counts = {"left_tiles": count("*"), "right_tiles": F.max("count")}
    tile_grids = keyed_itemsets.groupBy("item").agg(
        *[
            ceil(row_count / tile_side).alias(name)
            for name, row_count in row_counts.items()
        ]
    )
    grid_lookup = {"item": materialize(tile_grids)}
    itemsets = join_dimensions(
        keyed_itemsets.drop("count"), required=grid_lookup, spread_by="items"
    )
    baskets = join_dimensions(entries, required=grid_lookup, spread_by="basket")
    candidates = tiled_join(
        itemsets,
        baskets,
        "item",
        "items",
        "basket",
        shuffle_partitions(entries.sparkSession),
    )

    probes = candidates.select(
        "items", "basket", explode(array_remove("items", col("item"))).alias("item")
    )
    match_counts = (
        probes.join(entries, ["basket", "item"], "semi")
        .groupBy("items", "basket")
        .count()
    )
    return match_counts.where(col("count") == size("items") - 1).drop("count")
