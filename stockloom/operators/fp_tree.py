"""FP-growth (Han, Pei and Yin, 2000) on a projected set of baskets that fits in a single task."""

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Baskets = Sequence[tuple[Sequence[int], int]]


def mine_frequent_patterns(
    baskets: Baskets, min_count: int, max_size: float
) -> Iterator[tuple[tuple[int, ...], int]]:
    """Yield each itemset of 1 to ``max_size`` items whose weighted count is at least ``min_count``, with that count."""
    counts = Counter()
    for items, weight in baskets:
        counts.update(dict.fromkeys(items, weight))
    ranks = {
        item: rank
        for rank, (item, count) in enumerate(counts.most_common())
        if count >= min_count
    }

    # Each node is a path from the root, most frequent item first, so baskets with a common prefix share nodes.
    nodes, weights = {}, Counter()
    for items, weight in baskets:
        node = None
        for item in sorted(ranks.keys() & items, key=ranks.get):
            node = nodes.setdefault((node, item), len(nodes))
            weights[node] += weight
    edges = list(nodes)
    header_table = defaultdict(list)
    for node, (_, item) in enumerate(edges):
        header_table[item].append(node)

    def iter_ancestors(node: int) -> Iterator[int]:
        while (node := edges[node][0]) is not None:
            yield edges[node][1]

    for item, item_nodes in header_table.items():
        yield (item,), counts[item]
        if max_size > 1:
            conditional = [
                (list(iter_ancestors(node)), weights[node]) for node in item_nodes
            ]
            yield from (
                ((item, *rest), count)
                for rest, count in mine_frequent_patterns(
                    conditional, min_count, max_size - 1
                )
            )
