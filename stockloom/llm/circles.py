"""Exact connected components of similar sets in candidate groups of any size, without materializing all pairs.

Each member is first compared with its group's centre, which connects a cluster of near-duplicates in linear time. After
that, only cross-component pairs matter. Such pairs cannot share a shingle that is unique to one component, so the count
of a set's remaining shingles bounds the size of its matches. This prunes most remaining candidates, such as texts that
only share boilerplate. The remaining outliers are compared with their groups in pairs of bounded-size blocks.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from stockloom.llm.arrays import Lists
from stockloom.llm.components import connected_components
from stockloom.llm.steps import store
from stockloom.operators.joins import join_dimensions
from stockloom.session import shuffle_partitions

# Target number of shingles per block. A task holds two blocks in memory at a time.
BLOCK_SHINGLES = 1 << 17


def find_components(
    candidate_groups: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Map each connected ``node`` to its component's minimum node as ``parent``. The minimum node itself has no row.

    ``candidate_groups`` lists the members of each ``centre``, including itself, as ``node`` and ``size``.
    ``shingle_sets`` holds each member's distinct ``shingles``. Two members of a group are connected if their Jaccard
    similarity is at least ``threshold``.
    """
    members = candidate_groups.where(col("node") != col("centre"))
    parents = connected_components(
        _find_edges(
            _centre_comparison_groups(candidate_groups, block_shingles),
            shingle_sets,
            threshold,
        )
    )
    members = members.join(parents, "node", "left").withColumn(
        "component", coalesce("parent", "node")
    )
    unresolved = _filter_unresolved_members(
        store(
            members.drop("parent").withColumn(
                "reach", _max_match_size(col("size"), threshold)
            )
        )
    )
    unresolved = _filter_unresolved_members(
        _tighten_size_bounds(unresolved, shingle_sets, threshold)
    )
    extra_edges = _find_edges(
        _stray_meetings(unresolved, block_shingles), shingle_sets, threshold
    )
    return (
        parents
        if extra_edges.isEmpty()
        else connected_components(parents.union(extra_edges))
    )


def _max_match_size(max_overlap: Column, threshold: Fraction) -> Column:
    """Return the maximum size of a matching set, given an overlap of at most ``max_overlap`` shingles."""
    numerator, denominator = threshold.as_integer_ratio()
    return call_function(
        "div", max_overlap * (numerator + denominator), lit(numerator)
    ) - col("size")


def _tighten_size_bounds(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Recompute size bounds from shingles shared across components, and drop members with too few of them."""
    node_components = members.select("node", "component").distinct()
    node_shingles = store(shingle_sets.join(node_components, "node")).select(
        "node", "component", explode("shingles").alias("shingle")
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    shared_shingles = {
        "shingle": store(shingle_flags.where("is_shared").select("shingle"))
    }
    shared_counts = (
        join_dimensions(node_shingles, required=shared_shingles, spread_by="node")
        .groupBy("node")
        .count()
    )
    can_meet_threshold = (
        col("count") * threshold.denominator >= col("size") * threshold.numerator
    )
    candidates = (
        members.join(shared_counts, "node")
        .where(can_meet_threshold)
        .withColumn("reach", _max_match_size(col("count"), threshold))
    )
    return store(candidates.select("centre", "node", "size", "component", "reach"))


def _filter_unresolved_members(members: DataFrame) -> DataFrame:
    """Keep members that could still match another component in their group.

    ``is_stray`` flags outliers: members outside the group's largest component by total shingle count.
    """
    component_stats = members.groupBy("centre", "component").agg(
        F.sum("size").alias("load"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
    )
    group_stats = component_stats.groupBy("centre").agg(
        count("*").alias("components"),
        F.max(struct("load", "component"))["component"].alias("heaviest"),
        F.min("smallest").alias("smallest"),
        F.max("farthest").alias("farthest"),
    )
    unresolved = join_dimensions(
        members,
        required={"centre": store(group_stats.where(col("components") > 1))},
        spread_by="node",
    )
    within_bounds = unresolved.where(
        (col("reach") >= col("smallest")) & (col("size") <= col("farthest"))
    )
    return store(
        within_bounds.select(
            *members.columns, (col("component") != col("heaviest")).alias("is_stray")
        )
    )


def _centre_comparison_groups(
    candidate_groups: DataFrame, block_shingles: int
) -> DataFrame:
    """Split each candidate group into blocks and replicate its centre to every block as the only query set."""
    block_counts = store(
        candidate_groups.groupBy("centre").agg(
            _block_count(col("size"), block_shingles).alias("blocks")
        )
    )
    is_centre = col("node") == col("centre")
    num_blocks = col("blocks")
    block_ids = when(is_centre, sequence(lit(0), num_blocks - 1)).otherwise(
        array(_assign_block(num_blocks))
    )
    assignments = join_dimensions(
        candidate_groups, required={"centre": block_counts}, spread_by="node"
    ).withColumn("block", explode(block_ids))
    return assignments.select(
        struct("centre", "block").alias("meeting"),
        "node",
        col("node").alias("component"),
        lit(2**63 - 1).alias("reach"),
        is_centre.alias("is_host"),
        (~is_centre).alias("is_guest"),
    )


def _stray_meetings(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign a group's outliers to its first blocks, and pair each of those with itself and all later blocks."""
    is_outlier = col("is_stray")
    size = col("size")
    block_counts = members.groupBy("centre").agg(
        _block_count(when(is_outlier, size), block_shingles).alias("stray_blocks"),
        _block_count(when(~is_outlier, size), block_shingles).alias("other_blocks"),
    )
    outlier_blocks, other_blocks, block, paired_block = map(
        col, ("stray_blocks", "other_blocks", "block", "partner")
    )
    assignments = join_dimensions(
        members,
        required={"centre": store(block_counts.where(outlier_blocks > 0))},
        spread_by="node",
    ).withColumns(
        {
            "block": when(is_outlier, _assign_block(outlier_blocks)).otherwise(
                outlier_blocks + _assign_block(other_blocks)
            ),
            "partner": explode(
                sequence(
                    lit(0),
                    when(is_outlier, outlier_blocks + other_blocks).otherwise(
                        outlier_blocks
                    )
                    - 1,
                )
            ),
        }
    )
    group_key = struct(
        "centre",
        least(block, paired_block).alias("hosts"),
        greatest(block, paired_block).alias("guests"),
    )
    side_flags = (block <= paired_block).alias("is_host"), (
        block >= paired_block
    ).alias("is_guest")
    return assignments.select(
        group_key.alias("meeting"), "node", "component", "reach", *side_flags
    )


def _block_count(size: Column, block_shingles: int) -> Column:
    return least(ceil(F.sum(size) / block_shingles), count(size))


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _find_edges(
    comparison_groups: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    def compare_group(group: pa.Table) -> pa.Table:
        return _find_edges_in_group(group, threshold)

    # The comparisons dominate the cost, so repartition explicitly to keep small partitions from being coalesced.
    partitioned = comparison_groups.join(shingle_sets, "node").repartition(
        shuffle_partitions(shingle_sets.sparkSession), "meeting"
    )
    return store(
        partitioned.groupBy("meeting").applyInArrow(
            compare_group, "node long, parent long"
        )
    )


def _find_edges_in_group(group: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a minimal set of edges between components that connects all similar pairs in a comparison group.

    Query sets (``is_host``) are compared with candidate sets (``is_guest``).
    """
    numerator, denominator = threshold.as_integer_ratio()
    encoded = pc.list_flatten(group["shingles"]).combine_chunks().dictionary_encode()
    shingle_sets = Lists.of_sizes(
        pc.list_value_length(group["shingles"]).to_numpy(), encoded.indices.to_numpy()
    )
    arrow_sets = shingle_sets.to_arrow()
    sizes = shingle_sets.sizes
    max_match_sizes = group["reach"].to_numpy()
    components, labels = np.unique(group["component"].to_numpy(), return_inverse=True)
    roots = np.arange(len(components))
    is_pending = group["is_guest"].to_numpy().copy()
    in_query = np.zeros(len(encoded.dictionary), bool)

    for query in np.flatnonzero(group["is_host"].to_numpy()):
        is_pending[query] = False
        in_other_component = roots[labels] != roots[labels[query]]
        candidates = np.flatnonzero(
            is_pending
            & in_other_component
            & (sizes <= max_match_sizes[query])
            & (max_match_sizes >= sizes[query])
        )
        if len(candidates):
            query_shingles = shingle_sets.values[
                shingle_sets.offsets[query] : shingle_sets.offsets[query + 1]
            ]
            candidate_sets = Lists.from_arrow(arrow_sets.take(candidates))
            in_query[query_shingles] = True
            overlaps = np.add.reduceat(
                in_query[candidate_sets.values],
                candidate_sets.offsets[:-1],
                dtype=np.int64,
            )
            in_query[query_shingles] = False
            matches = candidates[
                overlaps * denominator
                >= numerator * (sizes[query] + sizes[candidates] - overlaps)
            ]
            merged_roots = roots[labels[np.append(matches, query)]]
            roots[np.isin(roots, merged_roots)] = merged_roots.min()

    is_merged = roots != np.arange(len(roots))
    return pa.table(
        {"node": components[is_merged], "parent": components[roots[is_merged]]}
    )
