"""Greedy drill-down tree that selects a split attribute independently for each node."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    col,
    explode,
    lit,
    max_by,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from stockloom.operators.joins import join_dimensions
from stockloom.operators.reshape import union_by_name
from stockloom.sources.scratch import materialize


def build_greedy_tree(
    df: DataFrame,
    attributes: Sequence[str],
    measure_cols: Sequence[str],
    by: str,
    depth: int | None = None,
) -> DataFrame:
    """Return one row per node: ``split_path``, attribute values, ``tree_level``, ``next_split`` and summed measures.

    Each node splits on the unused attribute whose top value has the highest sum of ``by``, with ties broken by
    attribute order. Every value, including null, becomes a child, down to ``depth`` or until all attributes are used.
    Unused attributes are null. One aggregation per level evaluates all candidate splits of all its nodes, so the
    cost is quadratic rather than factorial in the number of attributes. Empty input returns no nodes.
    """
    depth = len(attributes) if depth is None else min(depth, len(attributes))
    sums = [F.sum(name).alias(name) for name in measure_cols]
    path = col("_path")
    members = [
        when(array_contains(path, name), col(name)).alias(name) for name in attributes
    ]
    node_key = to_json(struct(path, *members))

    def extend_path(attribute: Column) -> Column:
        return array_append(path, attribute)

    df = materialize(
        df.groupBy(*attributes)
        .agg(*sums)
        .withColumn("_path", array().cast("array<string>"))
    )
    nodes = df.groupBy(path, *members).agg(*sums)
    levels = []
    for level in range(1, depth + 1):
        keyed = df.withColumn("_node", node_key)
        exploded = keyed.withColumn(
            "_tried", explode(array_except(lit(list(attributes)), path))
        )
        candidates = exploded.withColumn("_path", extend_path(col("_tried"))).groupBy(
            "_node", "_tried", path, *members
        )
        candidates = materialize(candidates.agg(*sums))
        score = struct(by, -array_position(lit(list(attributes)), col("_tried")))
        best_splits = {
            "_node": materialize(
                candidates.groupBy("_node").agg(
                    max_by("_tried", score).alias("next_split")
                )
            )
        }

        levels.append(
            join_dimensions(
                nodes.withColumn("_node", node_key), required=best_splits
            ).drop("_node")
        )
        candidates_with_split = join_dimensions(
            candidates.withColumn("_row", xxhash64(*attributes)),
            required=best_splits,
            spread_by="_row",
        )
        nodes = candidates_with_split.where(col("_tried") == col("next_split")).select(
            nodes.columns
        )
        if level < depth:
            rows_with_split = join_dimensions(
                keyed.withColumn("_row", xxhash64(*attributes)),
                required=best_splits,
                spread_by="_row",
            )
            df = materialize(
                rows_with_split.withColumn(
                    "_path", extend_path(col("next_split"))
                ).select(df.columns)
            )

    tree = union_by_name(
        [*levels, nodes.withColumn("next_split", lit(None).cast("string"))]
    )
    split_path = array_join(path, ">").alias("split_path")
    tree_level = size(path).alias("tree_level")
    return tree.select(split_path, *attributes, tree_level, "next_split", *measure_cols)
