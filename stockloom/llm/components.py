"""Distributed connected components using star contraction (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from stockloom.llm.steps import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between ``node`` and ``parent``, map each node to its component's minimum node as ``parent``.

    The minimum node itself has no row. Nodes may be of any orderable type. Self-loops, duplicate edges and edges with a
    null endpoint are ignored. The iteration count grows with the logarithm of a component's size, not its diameter.
    """
    valid_edges = edges.where(col("node") != col("parent"))
    edges = valid_edges.select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    while True:
        edges = store(_compress_paths(_merge_parents(edges)).distinct())
        if _is_star_forest(edges):
            return edges


def _min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(
        F.min("parent").alias("least")
    )


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Attach each node and all its other parents to its minimum parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return edges.join(_min_parents(edges, "node"), "node").select(
        child.alias("node"), col("least").alias("parent")
    )


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Replace each parent with its own minimum parent, if it has one.

    A parent with many children is a hot key. Materializing the lookup side lets Spark split the skewed join.
    """
    joined = edges.join(store(_min_parents(edges, "parent")), "parent", "left")
    return store(joined.select("node", coalesce("least", "parent").alias("parent")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children."""
    endpoints = edges.select(
        posexplode(array("node", "parent")).alias("is_parent", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        count("*").alias("edges"), F.min("is_parent").alias("only_parent")
    )
    return node_stats.where((col("edges") > 1) & (col("only_parent") == 0)).count() == 0
