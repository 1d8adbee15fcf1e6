"""Leader clustering: in key order, each unassigned node becomes the leader of its unassigned later neighbours.

Unlike connected components, assignment is not transitive: with edges a-b and b-c, b follows a, and c leads
its own cluster. A node is a follower if and only if one of its earlier neighbours is a leader.

A node with no earlier neighbour is always a leader, so plain joins resolve everything except chains. Chains are
resolved in iterative sweeps: each task processes one range partition in key order using only local state, and
the followers it finds are removed from the graph. A sweep resolves the entire first partition and at least one
more step of every chain, so even an arbitrarily long chain needs only about one sweep per partition.
"""

import math
import sys
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stockloom.operators.reshape import union_by_name
from stockloom.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINKS_PER_RANGE = 250_000


def assign_leaders(links: DataFrame) -> DataFrame:
    """Map each ``follower`` to its ``leader``, given edges between an ``earlier`` and a ``later`` key.

    Every node that is not returned as a follower is a leader.
    """
    links = materialize(links.select("earlier", "later"))
    root_links = _anti_join_nodes(links, "earlier", links.select("later").distinct())
    follower_dfs = [materialize(root_links.select("later").distinct())]
    unresolved_links = _remove_incident_edges(links, follower_dfs[-1])
    while unresolved_count := unresolved_links.count():
        num_partitions = math.ceil(unresolved_count / LINKS_PER_RANGE)
        follower_dfs.append(materialize(_sweep(unresolved_links, num_partitions)))
        if num_partitions == 1:
            break
        unresolved_links = _remove_incident_edges(unresolved_links, follower_dfs[-1])

    # Assign leaders last, because a later sweep may find a leader with a lower key.
    leader_links = _anti_join_nodes(links, "earlier", union_by_name(follower_dfs))
    return leader_links.groupBy(col("later").alias("follower")).agg(
        F.min("earlier").alias("leader")
    )


def _anti_join_nodes(links: DataFrame, end: str, nodes: DataFrame) -> DataFrame:
    return links.join(nodes.toDF(end), end, "left_anti")


def _remove_incident_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    return materialize(
        _anti_join_nodes(_anti_join_nodes(links, "earlier", nodes), "later", nodes)
    )


def _sweep(links: DataFrame, ranges: int) -> DataFrame:
    """Return the followers identified in one pass over the range-partitioned edges."""
    dependent_nodes = links.select(
        col("later").alias("earlier"), lit(True).alias("waits")
    ).distinct()
    return (
        links.join(dependent_nodes, "earlier", "left")
        .select("later", "earlier", col("waits").isNull().alias("earlier_leads"))
        .repartitionByRange(ranges, "later")
        .sortWithinPartitions("later")
        .mapInPandas(_resolve_partition, links.select("later").schema)
    )


def _resolve_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the followers in a sorted partition, deferring nodes that depend on other partitions to the next sweep."""
    leader_status = {}
    links = chain.from_iterable(
        batch.itertuples(index=False, name=None) for batch in batches
    )
    for node, node_links in groupby(links, key=itemgetter(0)):
        neighbour_statuses = {
            is_known_leader or leader_status.get(earlier)
            for _, earlier, is_known_leader in node_links
        }
        if True in neighbour_statuses:
            leader_status[node] = False
        elif None not in neighbour_statuses:
            leader_status[node] = True
    if followers := [
        node for node, is_leader in leader_status.items() if not is_leader
    ]:
        yield pd.DataFrame({"later": followers})
