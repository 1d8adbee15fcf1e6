"""Near-duplicate detection using MinHash LSH, with every link verified against the full shingle sets.

Documents with identical sets are deduplicated into one node. Nodes that share a band key form a bucket, whose centre
is the member with the most collisions. Buckets with the same centre merge into one candidate group, so nodes sharing
many bands are still compared about once. ``circles.find_components`` then finds exact components without listing pairs.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from stockloom.llm.arrays import Lists, bounded_batches
from stockloom.llm.circles import BLOCK_SHINGLES, find_components
from stockloom.llm.shingles import shingle_sets
from stockloom.llm.sketches import band_keys, bands_needed, sketch
from stockloom.llm.steps import select_id_and_text, store
from stockloom.operators.joins import join_dimensions

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BAND_BINS = 6
FALSE_NEGATIVE_RATE = 1e-9

# Limits on the text bytes and sketch bins per batch. The bin limit also bounds batches of very short texts.
BATCH_BYTES = 1 << 20
BATCH_BINS = 1 << 17


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
    band_bins: int = BAND_BINS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its component's minimum id) and ``kept`` flag.

    Two rows are linked if their shingles' Jaccard similarity is at least ``min_similarity``, treated as an exact
    decimal. There are no false positives. The band count is chosen so that a pair at the threshold is missed with a
    probability of about ``false_negative_rate``, and more similar pairs far less often. ``block_shingles`` limits the
    task size and never changes the result.

    Texts are never truncated. Null and blank texts have no links. Duplicate rows link to each other, and all rows with
    their component's minimum id are kept. Rows with a null id link normally, but never supply the component id and are
    never kept. Other columns are ignored, and empty input gives empty output.
    """
    return _flag_duplicates(
        documents,
        shingle_words,
        min_similarity,
        false_negative_rate,
        band_bins,
        block_shingles,
    ).drop("row")


def deduplicate(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, preserving all input columns regardless of their names.

    Rows with a null id are dropped. Null and blank texts are retained, as are all linked rows that share the minimum
    id. Only the keys of dropped rows are joined back to the texts. Empty input gives empty output.
    """
    with_id = documents.where(col("doc_id").isNotNull())
    flagged = _flag_duplicates(
        documents,
        shingle_words,
        min_similarity,
        FALSE_NEGATIVE_RATE,
        BAND_BINS,
        BLOCK_SHINGLES,
    )
    duplicates = store(flagged.where(~col("kept")).select("row", "kept").distinct())
    rows = with_id.select(_row_key(), struct("*").alias("whole"))
    return (
        join_dimensions(rows, optional={"row": duplicates}, spread_by="whole")
        .where(col("kept").isNull())
        .select("whole.*")
    )


def _flag_duplicates(
    documents: DataFrame,
    shingle_words: int,
    min_similarity: float,
    false_negative_rate: float,
    band_bins: int,
    block_shingles: int,
) -> DataFrame:
    """Compute the result of ``near_duplicates``, including the ``row`` key column."""
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    if (
        min(shingle_words, band_bins) < 1
        or not 0 < threshold <= 1
        or not 0 < false_negative_rate < 1
    ):
        raise ValueError(
            "Shingles and bands must not be empty, and the similarity and the chance must be fractions."
        )
    texts = select_id_and_text(documents).select(_row_key(), "text")
    num_bands = bands_needed(float(threshold), band_bins, false_negative_rate)
    sketches = store(_compute_sketches(texts, shingle_words, num_bands, band_bins))
    nodes = store(
        sketches.where(col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            F.min("row.doc_id").alias("first_id"),
            F.min("row").alias("row"),
            first("keys").alias("keys"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    candidate_groups = _build_candidate_groups(nodes)
    sets = _recompute_shingle_sets(
        texts,
        nodes.join(candidate_groups.select("node").distinct(), "node"),
        shingle_words,
    )
    parents = find_components(candidate_groups, sets, threshold, block_shingles)

    root = coalesce("parent", "node").alias("root")
    node_roots = store(
        nodes.join(parents, "node", "left").select("digest", "first_id", root)
    )
    min_ids = store(node_roots.groupBy("root").agg(F.min("first_id").alias("least_id")))
    components = store(
        join_dimensions(
            node_roots, required={"root": min_ids}, spread_by="digest"
        ).select("digest", "least_id")
    )
    clustered = join_dimensions(
        sketches.select("row", "row.doc_id", "size", "digest"),
        optional={"digest": components},
        spread_by="doc_id",
    )
    component_id = coalesce("least_id", "doc_id")
    is_kept = coalesce(col("doc_id") == component_id, lit(False)).alias("kept")
    return clustered.select(
        "row",
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        is_kept,
    )


def _row_key() -> Column:
    text_hash = xxhash64(coalesce("text", lit(""))).alias("hash")
    return struct(col("doc_id").cast("long").alias("doc_id"), text_hash).alias("row")


def _compute_sketches(
    texts: DataFrame, shingle_words: int, num_bands: int, band_bins: int
) -> DataFrame:
    """Return each ``row`` with the ``size`` and ``digest`` of its shingle set and its LSH band ``keys``."""
    max_rows = max(1, BATCH_BINS // (num_bands * band_bins))

    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch["text"], shingle_words)
        keys = band_keys(sketch(sets, num_bands * band_bins), band_bins)
        columns = {
            "row": batch["row"],
            "size": sets.sizes.astype(np.int64),
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets.each()],
            "keys": Lists.of_sizes(
                np.full(len(batch), num_bands), keys.ravel()
            ).to_arrow(),
        }
        return pa.record_batch(columns)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", BATCH_BYTES):
            yield from (
                sketch_batch(batch.slice(start, max_rows))
                for start in range(0, len(batch), max_rows)
            )

    schema = "row struct<doc_id: long, hash: long>, size long, digest binary, keys array<long>"
    return texts.mapInArrow(sketch_partition, schema)


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return each ``centre`` paired with every ``node`` in its buckets, itself included, and that node's ``size``."""
    entries = nodes.select("node", "size", explode("keys").alias("key"))
    buckets = store(entries.groupBy("key").count().where(col("count") > 1))
    colliding = store(
        join_dimensions(entries, required={"key": buckets}, spread_by="node")
        .groupBy("node", "size")
        .agg(F.sum("count").alias("collisions"), collect_list("key").alias("keys"))
    ).select("node", "size", "collisions", explode("keys").alias("key"))
    centre = F.min(struct(-col("collisions"), "size", "node"))["node"].alias("centre")
    centres = store(colliding.groupBy("key").agg(centre))
    with_centre = join_dimensions(
        colliding, required={"key": centres}, spread_by="node"
    )
    return store(with_centre.select("centre", "node", "size").distinct())


def _recompute_shingle_sets(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute ``shingles`` per candidate ``node``. Few nodes collide, so this is cheaper than storing every set."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", BATCH_BYTES):
            offsets, shingles = shingle_sets(batch["text"], shingle_words)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "shingles": Lists(offsets, shingles.view("i8")).to_arrow(),
                }
            )

    candidate_texts = (
        texts.join(candidates.select("row", "node"), "row")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return store(
        candidate_texts.mapInArrow(shingle_partition, "node long, shingles array<long>")
    )
