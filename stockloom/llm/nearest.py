"""Exact top-k search by inner product, pruned by covering radii both between shards and within them.

The data is partitioned into cells, the top nodes of a cover tree, and large cells are split into shards. Each query
first searches one shard of its most promising cell to get a lower bound on its kth score. It is then routed only to
cells whose radius allows that score. For each query block and shard, a dual cover tree search prunes the pairs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    dense_rank,
    desc,
    explode,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from stockloom.llm.arrays import Lists, prefix_sums
from stockloom.llm.cover_tree import CoverTree, DualTreeSearch
from stockloom.llm.steps import store
from stockloom.llm.vector_cells import partition_vectors
from stockloom.session import shuffle_partitions
from stockloom.sources.scratch import create_local_df

QUERIES_PER_BLOCK = 8192
VECTORS_PER_SHARD = 8192

_MEETING = ["cell", "shard", "block"]


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    queries_per_block: int = QUERIES_PER_BLOCK,
    vectors_per_shard: int = VECTORS_PER_SHARD,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties go to the smaller id, and a query
    never matches its own id. Rows with a null id or vector, or with a null or non-finite component, are skipped.
    Shorter vectors are zero-padded. Duplicate data rows match separately, duplicate queries are deduplicated, and
    different queries with the same id share one ranking. If both inputs hold integers, the scores are exact
    integers too, and null if they overflow 64 bits. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, data)
    )
    element_type = "long" if is_integral else "double"
    spark = data.sparkSession
    partitioned, cells = partition_vectors(
        store(_contenders(_filter_valid_vectors(data, element_type), k)),
        vectors_per_shard,
    )
    broadcast_cells = spark.sparkContext.broadcast(cells)
    counts = [
        (cell, max(1, math.ceil(size / vectors_per_shard)))
        for cell, size in enumerate(cells.sizes)
    ]
    shard_counts = broadcast(create_local_df(spark, counts, "cell long, shards long"))
    sharded = partitioned.join(shard_counts, "cell").withColumn(
        "shard", _hash_bucket("shards")
    )

    def find_initial_cell(embeddings: pa.Array) -> pa.Array:
        return broadcast_cells.value.most_promising(embeddings, k)

    def find_candidate_cells(embeddings: pa.Array, lower_bounds: pa.Array) -> pa.Array:
        return broadcast_cells.value.within_reach(embeddings, lower_bounds.to_numpy())

    initial_columns = {
        "cell": arrow_udf(find_initial_cell, "long")("embedding"),
        "floor": lit(-math.inf),
    }
    initial_probes = store(
        _filter_valid_vectors(queries, element_type)
        .distinct()
        .withColumns(initial_columns)
    ).join(shard_counts, "cell")
    first_pass = _search(
        initial_probes.withColumn("shard", _hash_bucket("shards")),
        sharded,
        k,
        queries_per_block,
    )
    first_pass = store(
        first_pass.withColumn(
            "cells",
            arrow_udf(find_candidate_cells, "array<short>")("embedding", "floor"),
        )
    )

    remaining_probes = (
        first_pass.select(
            "vec_id",
            "embedding",
            "floor",
            col("cell").alias("home"),
            explode("cells").alias("cell"),
        )
        .withColumn("cell", col("cell").cast("long"))
        .join(shard_counts, "cell")
        .withColumn("shard", _explode_buckets("shards"))
        .where((col("cell") != col("home")) | (col("shard") != _hash_bucket("shards")))
    )
    matches = first_pass.drop("cells").union(
        _search(remaining_probes, sharded, k, queries_per_block)
    )
    matches = matches.select(col("vec_id").alias("query_id"), inline("found"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{element_type}>")
    )
    return typed.where(
        col("vec_id").isNotNull() & forall("embedding", lambda x: F.abs(x) < math.inf)
    )


def _contenders(data: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per vector. Identical vectors always tie, and one id may be the query's own.

    Spark applies the limit within each partition first, so a very common vector does not skew a single task.
    """
    rank = dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return data.withColumn("place", rank).where(col("place") <= k + 1).drop("place")


def _hash_bucket(count: str) -> Column:
    return pmod(xxhash64(lit(count), "vec_id", "embedding"), count)


def _explode_buckets(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))


def _search(
    visitors: DataFrame, residents: DataFrame, k: int, queries_per_block: int
) -> DataFrame:
    """Return each query with its matches in the target shard (``found``) and its new score lower bound (``floor``).

    ``visitors`` holds the queries and ``residents`` the sharded data. Cells with no queries are not shuffled.
    """

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _top_k_in_shard(block, shard.sort_by("vec_id"), k)

    # Safe to broadcast: there is one row per cell, and the number of cells is bounded.
    num_blocks = ceil(F.count("*") / F.max("shards") / queries_per_block)
    block_counts = broadcast(
        store(visitors.groupBy("cell").agg(num_blocks.alias("blocks")))
    )
    query_side = visitors.join(block_counts, "cell").withColumn(
        "block", _hash_bucket("blocks")
    )
    data_side = residents.join(block_counts, "cell").withColumn(
        "block", _explode_buckets("blocks")
    )
    # The search is CPU-bound, so set the partition count explicitly to keep small partitions from being coalesced.
    num_partitions = shuffle_partitions(visitors.sparkSession)
    query_side = (
        query_side.select(*_MEETING, "vec_id", "embedding", "floor")
        .repartition(num_partitions, *_MEETING)
        .groupBy(*_MEETING)
    )
    data_side = (
        data_side.select(*_MEETING, "vec_id", "embedding")
        .repartition(num_partitions, *_MEETING)
        .groupBy(*_MEETING)
    )
    element_type = residents.schema["embedding"].dataType.elementType.simpleString()
    query_schema = (
        f"cell long, vec_id long, embedding array<{element_type}>, floor double"
    )
    return query_side.cogroup(data_side).applyInArrow(
        search_shard,
        f"{query_schema}, found array<struct<vec_id: long, score: {element_type}>>",
    )


def _top_k_in_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    element_type = shard.schema.field("embedding").type.value_type
    query_ids = block["vec_id"].to_numpy()
    data_ids = shard["vec_id"].to_numpy()
    lower_bounds = block["floor"].to_numpy()
    scores = np.full((len(block), k), -np.inf)
    indices = np.zeros((len(block), k), np.int64)
    if len(block) and len(shard):
        queries, data = _to_padded_matrices(
            Lists.from_arrow(block["embedding"]), Lists.from_arrow(shard["embedding"])
        )
        search = DualTreeSearch(
            CoverTree(queries), query_ids, CoverTree(data), data_ids, k, lower_bounds
        )
        scores, indices = search.scores, search.found

    # Round the kth score down so that converting from extended precision can never prune a tie.
    lower_bounds = np.maximum(
        lower_bounds, np.nextafter(scores[:, -1].astype(float), -np.inf)
    )
    is_match = (scores > -np.inf) & (scores >= lower_bounds[:, None])
    overflows = pa.types.is_integer(element_type) & (
        np.abs(scores[is_match]) >= 2.0**63
    )
    match_scores = pa.array(
        np.where(overflows, 0, scores[is_match]).astype(element_type.to_pandas_dtype()),
        mask=overflows,
    )
    entries = pa.StructArray.from_arrays(
        [data_ids[indices[is_match]], match_scores], ["vec_id", "score"]
    )
    matches = pa.ListArray.from_arrays(
        pa.array(prefix_sums(is_match.sum(axis=1)), pa.int32()), entries
    )
    return pa.table(
        {name: block[name] for name in ("cell", "vec_id", "embedding")}
        | {"floor": lower_bounds, "found": matches}
    )


def _to_padded_matrices(*vector_sets: Lists) -> list[np.ndarray]:
    """Pad the vectors to a common width, using extended precision if integer products may exceed a double's 53 bits."""
    width = max(vectors.sizes.max() for vectors in vector_sets)
    score_bound = width * math.prod(
        np.abs(vectors.values.astype(float)).max(initial=0) for vectors in vector_sets
    )
    dtype = (
        np.longdouble
        if vector_sets[0].values.dtype == np.int64 and score_bound >= 2**53
        else np.float64
    )
    return [vectors.matrix(width, dtype) for vectors in vector_sets]
