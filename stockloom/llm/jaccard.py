"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. Candidate sets are partitioned into shards of bounded size, each with
its own inverted index. A set probes its own shard and every earlier shard that contains one of its prefix shingles,
so each pair is compared at most once. Pairs are never shuffled: a shard emits only link counts and enough edges to
keep its components connected.

Counting links requires comparing all near-duplicates in a group pairwise. When only components are needed, a large
group is first compared against one of its own shards, and the sets connected by that pass are not compared again.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    nullif,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from stockloom.llm.arrays import Lists
from stockloom.llm.components import connected_components
from stockloom.llm.divide_skip import InvertedIndex
from stockloom.llm.shingles import build_shingle_profiles
from stockloom.llm.steps import store
from stockloom.operators.joins import join_dimensions
from stockloom.session import shuffle_partitions

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

# Target number of shingles indexed per shard, and of query shingles probed against a shard per task.
SHARD_SHINGLES = 1 << 18

# An anchor is treated as skewed if its sets span more shards than this. Affects performance only, never the result.
CROWD_SHARDS = 8

_NO_ID = 2**63 - 1
_NODE = "struct<first_id: long, digest: binary>"
_LINK_SCHEMA = f"node {_NODE}, parent {_NODE}, n long"


def cluster_by_similarity(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    shard_shingles: int = SHARD_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its component's minimum id) and ``n_links``.

    Two rows are linked if their similarity is at least ``min_similarity``, treated as an exact decimal. Null and blank
    texts have no links. Duplicate rows link to each other. Rows with a null id link normally but never supply the
    component id. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    If ``count_links`` is false, ``n_links`` is omitted and large near-duplicate groups are processed in linear time.
    """
    clustered = _search(
        documents, shingle_words, min_similarity, shard_shingles, count_links
    )
    component_id = when(col("root").isNull(), col("doc_id")).otherwise(
        nullif("root.first_id", lit(_NO_ID))
    )
    link_columns = [coalesce("n_links", lit(0)).alias("n_links")] if count_links else []
    return clustered.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), *link_columns
    )


def deduplicate_by_similarity(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one full row with the minimum id per component. Rows with null or blank text are always retained."""
    clustered = _search(
        documents, shingle_words, min_similarity, SHARD_SHINGLES, count_links=False
    )
    row_id = coalesce(col("doc_id").cast("long"), lit(_NO_ID)).alias("id")
    is_root = (row_id == col("root.first_id")) & (col("digest") == col("root.digest"))
    representatives = clustered.where(coalesce(is_root, col("n_shingles") > 0))
    keys = representatives.groupBy("digest", row_id).agg(
        F.min("text_hash").alias("text_hash")
    )

    has_words = coalesce(col("text").rlike(r"[^\x20\x09-\x0D]"), lit(False))
    rows = documents.where(has_words).select(
        struct("*").alias("row"), row_id, xxhash64("text").alias("text_hash")
    )
    row_num = row_number().over(Window.partitionBy("id", "text_hash").orderBy("id"))
    deduplicated = (
        rows.join(keys, ["id", "text_hash"], "left_semi")
        .withColumn("copy", row_num)
        .where(col("copy") == 1)
    )
    return deduplicated.select("row.*").union(documents.where(~has_words))


def _search(
    documents: DataFrame,
    shingle_words: int,
    min_similarity: float,
    shard_shingles: int,
    count_links: bool,
) -> DataFrame:
    """Return each row's shingle profile, plus ``n_links`` and the component ``root`` for rows that have links."""
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be above 0 and at most 1."
        )
    profiles = store(build_shingle_profiles(documents, shingle_words, threshold))
    nodes = store(
        profiles.where(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "anchor")
        .agg(
            coalesce(F.min("doc_id"), lit(_NO_ID)).alias("first_id"),
            count("*").alias("copies"),
        )
        .where(col("anchor").isNotNull() | (col("copies") > 1))
    )
    sets = (
        profiles.where(col("anchor").isNotNull())
        .select("digest", "prefix", "shingles")
        .dropDuplicates(["digest"])
    )
    sharded = store(_assign_shards(nodes.dropna(), shard_shingles).join(sets, "digest"))

    skewed = sharded.where(col("rally").isNotNull())
    if count_links or skewed.isEmpty():
        edges = _find_edges(
            sharded, _visits(sharded, threshold), threshold, shard_shingles
        )
    else:
        seed_probes = skewed.where(col("shard") != col("rally")).withColumn(
            "shard", col("rally")
        )
        seed_edges = _find_edges(
            skewed,
            seed_probes.select("digest", "n_shingles", "shard"),
            threshold,
            shard_shingles,
        )
        groups = connected_components(seed_edges).select(
            "node.digest", col("parent.digest").alias("group")
        )
        edges = seed_edges.union(
            _find_edges(
                sharded, _visits(sharded, threshold, groups), threshold, shard_shingles
            )
        )

    duplicate_counts = nodes.select(
        struct("first_id", "digest").alias("node"), (col("copies") - 1).alias("n")
    )
    combined = duplicate_counts.union(edges.drop("parent")).unionByName(
        connected_components(edges), allowMissingColumns=True
    )
    node_stats = combined.groupBy("node").agg(
        F.min("parent").alias("parent"), F.sum("n").alias("n_links")
    )
    roots = store(
        node_stats.select(
            "node.digest", coalesce("parent", "node").alias("root"), "n_links"
        )
    )
    return join_dimensions(
        profiles.drop("anchor", "prefix", "shingles"),
        optional={"digest": roots},
        spread_by="doc_id",
    )


def _assign_shards(nodes: DataFrame, shard_shingles: int) -> DataFrame:
    """Partition each anchor's sets into as few shards as possible. ``rally`` is the first shard of a skewed anchor.

    Larger shards sort first, so it is the sets in small shards that get shuffled as probes.
    """

    def shard_id(bucket: Column) -> Column:
        return shiftleft(-floor(log2("load")), 56) + shiftrightunsigned(
            xxhash64("anchor", bucket), 8
        )

    anchor_sizes = store(nodes.groupBy("anchor").agg(F.sum("n_shingles").alias("load")))
    num_shards = ceil(col("load") / shard_shingles)
    return join_dimensions(
        nodes, required={"anchor": anchor_sizes}, spread_by="digest"
    ).select(
        *["digest", "first_id", "copies", "n_shingles"],
        shard_id(pmod(xxhash64("digest"), num_shards)).alias("shard"),
        when(num_shards > CROWD_SHARDS, shard_id(lit(0).cast("long"))).alias("rally"),
    )


def _visits(
    residents: DataFrame, threshold: Fraction, groups: DataFrame | None = None
) -> DataFrame:
    """Return the earlier shards each set must probe, ignoring candidates known to be in the same ``group``."""
    prefixes = residents.select(
        "digest",
        "n_shingles",
        col("shard").alias("home"),
        explode("prefix").alias("key"),
    )
    size_bounds = [
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
    ]
    if groups is None:
        matches = prefixes.join(
            prefixes.groupBy("key", col("home").alias("shard")).agg(*size_bounds), "key"
        )
    else:
        no_group = lit(b"")
        prefixes = store(
            prefixes.join(groups, "digest", "left").withColumn(
                "group", coalesce("group", no_group)
            )
        )
        prefix_index = prefixes.groupBy(
            "key", col("home").alias("shard"), col("group").alias("held")
        ).agg(*size_bounds)
        group_pairs = prefix_index.join(
            prefixes.select("key", "group").distinct(), "key"
        )
        cross_group_pairs = group_pairs.where(
            (col("held") != col("group")) | (col("group") == no_group)
        )
        matches = prefixes.join(store(cross_group_pairs), ["key", "group"])

    size, (numerator, denominator) = col("n_shingles"), threshold.as_integer_ratio()
    size_filter = (denominator * col("largest") >= numerator * size) & (
        denominator * size >= numerator * col("smallest")
    )
    probes = matches.where((col("shard") < col("home")) & size_filter)
    return store(probes.select("digest", "n_shingles", "shard").distinct())


def _find_edges(
    residents: DataFrame, probes: DataFrame, threshold: Fraction, shard_shingles: int
) -> DataFrame:
    def search_shard(members: pa.Table) -> pa.Table:
        return _find_edges_in_shard(members, threshold)

    # The search is CPU-bound, so set the partition count explicitly to keep small partitions from being coalesced.
    num_partitions = shuffle_partitions(residents.sparkSession)
    comparison_groups = _build_comparison_groups(
        residents, probes, shard_shingles
    ).repartition(num_partitions, "shard", "shift")
    return store(
        comparison_groups.groupBy("shard", "shift").applyInArrow(
            search_shard, _LINK_SCHEMA
        )
    )


def _build_comparison_groups(
    residents: DataFrame, probes: DataFrame, shard_shingles: int
) -> DataFrame:
    """Split each shard's probes into bounded batches (``shift``) and replicate its indexed sets to every batch."""
    batch_counts = store(
        probes.groupBy("shard").agg(
            ceil(F.sum("n_shingles") / shard_shingles).alias("shifts")
        )
    )

    members = residents.select(
        "digest", "first_id", "copies", "n_shingles", "shingles", "shard"
    )
    build_side = join_dimensions(members, optional={"shard": batch_counts}).withColumns(
        {
            "shift": explode(sequence(lit(0), coalesce("shifts", lit(1)) - 1)),
            "is_visitor": lit(False),
        }
    )
    probe_side = join_dimensions(
        probes.drop("n_shingles"), required={"shard": batch_counts}
    ).join(members.drop("shard"), "digest")
    return build_side.unionByName(
        probe_side.withColumns(
            {
                "shift": pmod(xxhash64("digest", "shard"), "shifts"),
                "is_visitor": lit(True),
            }
        )
    )


def _find_edges_in_shard(members: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked ``node``, its local component's minimum node as ``parent``, and its linked row count ``n``."""
    members = members.sort_by([("first_id", "ascending"), ("digest", "ascending")])
    sets = Lists.from_binary(members["shingles"], "<u8")
    sizes = sets.sizes
    row_counts = members["copies"].to_numpy()
    is_probe = members["is_visitor"].to_numpy()
    by_size = np.argsort(sizes, kind="stable")
    indexed_rows = by_size[~is_probe[by_size]]
    indexed_sizes = sizes[indexed_rows]
    shingle_arrays = list(sets.each())
    index = InvertedIndex(
        Lists.from_binary(members["shingles"].take(indexed_rows), "<u8")
    )

    # Compare probes with every indexed set. Compare indexed sets with those before them, in the first batch only.
    searches = [(probe, len(indexed_rows)) for probe in np.flatnonzero(is_probe)]
    if members["shift"][0].as_py() == 0:
        searches += zip(indexed_rows[1:], range(1, len(indexed_rows)))
    numerator, denominator = threshold.as_integer_ratio()
    parents = np.arange(len(members))
    link_counts = np.zeros(len(members), np.int64)
    for query, limit in searches:
        size = sizes[query]
        start, stop = np.searchsorted(
            indexed_sizes,
            [-(-size * numerator // denominator), size * denominator // numerator + 1],
        )
        min_overlaps = -(
            -(indexed_sizes[start : min(stop, limit)] + size)
            * numerator
            // (numerator + denominator)
        )
        matches = indexed_rows[index.search(shingle_arrays[query], start, min_overlaps)]
        link_counts[query] += row_counts[matches].sum()
        link_counts[matches] += row_counts[query]
        merged_roots = np.append(parents[matches], parents[query])
        is_merged = np.zeros(len(members), bool)
        is_merged[merged_roots] = True
        parents[is_merged[parents]] = merged_roots.min()

    nodes = members.select(["first_id", "digest"]).to_struct_array()
    linked = np.flatnonzero(link_counts)
    return pa.table(
        {
            "node": nodes.take(linked),
            "parent": nodes.take(parents[linked]),
            "n": link_counts[linked],
        }
    )
