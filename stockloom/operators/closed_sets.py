"""Mine closed frequent itemsets: those that have no proper superset with the same support.

They represent all frequent itemsets losslessly without enumerating subsets: a recurring order of a hundred products is
one closed itemset. Each projection from ``itemsets`` yields its locally closed itemsets. These may still lack a rarer
item, in which case they occur in the same baskets as a longer itemset. So every itemset carries a fingerprint of its
baskets, and one aggregation keeps the longest itemset per fingerprint, with no pairwise comparisons.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from operator import xor
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    max_by,
    size,
    sort_array,
    split,
    xxhash64,
)

from stockloom.operators.baskets import MAX_REGULAR_BASKET_SIZE
from stockloom.operators.itemsets import (
    ITEMSETS_PER_BATCH,
    MAX_TREE_ITEMS,
    build_initial_projections,
    group_projections,
    extend_projections,
)
from stockloom.operators.joins import join_dimensions
from stockloom.operators.reshape import union_by_name
from stockloom.sources.scratch import materialize

# Pickle this module's task functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The two halves of a 128-bit fingerprint, computed as the XOR of the basket hashes.
_FINGERPRINT_COLUMNS = ["high", "low"]


class Basket(NamedTuple):
    """The ``items`` shared by ``weight`` identical baskets, with their combined fingerprint."""

    items: frozenset[int]
    weight: int
    high: int = 0
    low: int = 0


def closed_itemsets(
    entries: DataFrame,
    min_count: int,
    ordinary_items: int = MAX_REGULAR_BASKET_SIZE,
    task_items: int = MAX_TREE_ITEMS,
) -> DataFrame:
    """Return each closed frequent itemset as ascending ``items`` with its support ``count``.

    ``entries`` has distinct ``basket`` and integer ``item`` rows, and is read more than once. Single items are included
    if they are closed, and baskets of any size are counted. ``ordinary_items`` and ``task_items`` affect performance
    only, not the result.
    """
    if min_count < 1:
        raise ValueError("A frequent set needs at least one basket.")
    support_columns = {
        "weight": lit(1),
        **{column: xxhash64(lit(column), "basket") for column in _FINGERPRINT_COLUMNS},
    }
    frequent_items = materialize(
        _aggregate_frequent(entries.withColumns(support_columns), "item", min_count)
    )
    item_counts = frequent_items.select("item", col("weight").alias("count"))
    frequent_entries = join_dimensions(
        entries, required={"item": item_counts}, spread_by="basket"
    )
    projections = build_initial_projections(
        frequent_entries, min_count, ordinary_items
    ).withColumns(support_columns)
    candidates = [
        _prefixes_to_itemsets(frequent_items.withColumnRenamed("item", "prefix")),
        *_extend_prefixes(projections, min_count, task_items),
    ]
    longest_itemset = sort_array(max_by("items", size("items"))).alias("items")
    return (
        union_by_name(candidates)
        .groupBy("weight", *_FINGERPRINT_COLUMNS)
        .agg(longest_itemset)
        .select("items", col("weight").alias("count"))
    )


def enumerate_closed_itemsets(
    baskets: list[Basket], min_count: int
) -> Iterator[Basket]:
    """Yield each closed frequent itemset once, using prefix-preserving closure extension (Uno et al., 2004)."""
    stack = [(baskets, frozenset(), -math.inf)]
    while stack:
        supporting_baskets, parent, added_item = stack.pop()
        if (support := sum(basket.weight for basket in supporting_baskets)) < min_count:
            continue
        itemsets, _, high_hashes, low_hashes = zip(*supporting_baskets)
        closure = frozenset.intersection(*itemsets)
        # Skip a closure that gains an item smaller than the added one: it is reached by adding that item instead.
        if min(closure - parent, default=added_item) < added_item:
            continue
        if closure:
            yield Basket(
                closure, support, reduce(xor, high_hashes), reduce(xor, low_hashes)
            )
        baskets_by_item = defaultdict(list)
        for basket in supporting_baskets:
            for item in basket.items - closure:
                baskets_by_item[item].append(basket)
        stack += [
            (item_baskets, closure, item)
            for item, item_baskets in baskets_by_item.items()
            if item > added_item
        ]


def _extend_prefixes(
    projections: DataFrame, min_count: int, task_items: int
) -> Iterator[DataFrame]:
    """Yield itemsets that extend the prefixes. Each pass mines projections that fit in a task and splits the rest."""
    while True:
        projections = materialize(
            projections.where(size("rest") > 0)
            .groupBy("prefix", "rest")
            .agg(*_support_aggregates())
        )
        fits_in_task = (F.sum(size("rest")) <= task_items).alias("fits")
        prefix_stats = projections.groupBy("prefix").agg(
            fits_in_task, F.sum("weight").alias("baskets")
        )
        prefix_stats = materialize(prefix_stats.where(col("baskets") >= min_count))
        frequent_projections = join_dimensions(
            projections, required={"prefix": prefix_stats}, spread_by="rest"
        )
        yield _mine_projections(frequent_projections.where("fits"), min_count)
        if prefix_stats.where("NOT fits").isEmpty():
            return
        oversized_projections = materialize(
            _move_common_items_to_prefix(frequent_projections.where("NOT fits"))
        )
        projections = extend_projections(oversized_projections)
        yield from (
            _prefixes_to_itemsets(_aggregate_frequent(df, "prefix", min_count))
            for df in (oversized_projections, projections)
        )


def _move_common_items_to_prefix(projections: DataFrame) -> DataFrame:
    """Move items that occur in every basket of a projection to its prefix, so that it is never split on them."""
    entries = projections.select(
        "prefix", "baskets", "weight", explode("rest").alias("item")
    )
    item_counts = entries.groupBy("prefix", "baskets", "item").agg(
        F.sum("weight").alias("weight")
    )
    common_item_groups = item_counts.where(col("weight") == col("baskets")).groupBy(
        "prefix"
    )
    common_items = materialize(
        common_item_groups.agg(sort_array(collect_list("item")).alias("common"))
    )
    return join_dimensions(
        projections, optional={"prefix": common_items}, spread_by="rest"
    ).select(
        concat_ws(",", "prefix", array_join("common", ",")).alias("prefix"),
        coalesce(array_except("rest", "common"), "rest").alias("rest"),
        "weight",
        *_FINGERPRINT_COLUMNS,
    )


def _mine_projections(projections: DataFrame, min_count: int) -> DataFrame:
    def mine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = []
        for batch in batches:
            for prefix, rows in zip(batch["prefix"].to_pylist(), batch["baskets"]):
                baskets = [
                    Basket(frozenset(row.pop("rest")), **row) for row in rows.as_py()
                ]
                for itemset in enumerate_closed_itemsets(baskets, min_count):
                    output_rows.append(
                        itemset._asdict() | {"items": [*prefix, *itemset.items]}
                    )
                    if len(output_rows) == ITEMSETS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(output_rows)
                        output_rows = []
        if output_rows:
            yield pa.RecordBatch.from_pylist(output_rows)

    schema = "items array<long>, weight long, high long, low long"
    return group_projections(
        projections, "rest", "weight", *_FINGERPRINT_COLUMNS
    ).mapInArrow(mine_batches, schema)


def _support_aggregates() -> list[Column]:
    return [
        F.sum("weight").alias("weight"),
        *[bit_xor(column).alias(column) for column in _FINGERPRINT_COLUMNS],
    ]


def _aggregate_frequent(rows: DataFrame, key: str, min_count: int) -> DataFrame:
    return (
        rows.groupBy(key).agg(*_support_aggregates()).where(col("weight") >= min_count)
    )


def _prefixes_to_itemsets(prefixes: DataFrame) -> DataFrame:
    items = split(col("prefix").cast("string"), ",").cast("array<long>")
    return prefixes.select(items.alias("items"), "weight", *_FINGERPRINT_COLUMNS)
