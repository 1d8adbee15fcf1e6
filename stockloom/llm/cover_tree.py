"""Exact maximum inner product search within one task, using dual cover tree traversal (Curtin and Ram, 2014)."""

import numpy as np

# The covering radius shrinks by this factor at each level.
BASE = 1.3
LEAF_POINTS = 192

# Fan-out limit. If covering a node needs more children, further splitting is deferred to the next level.
MAX_CHILDREN = 16

# Relative tolerance added to bounds so that rounding errors never prune a tie.
TOLERANCE = 1e-7


class CoverTree:
    """A tree of nested balls over ``points``. Node 0 is the root, and a node's first child shares its centre.

    Each node stores its ``centre`` point, the ``radius`` that covers its ``members``, their maximum norm (``longest``)
    and its ``children``, whose centres are farther apart than the covering radius of their level.
    """

    def __init__(self, points: np.ndarray, leaf_points: int = LEAF_POINTS):
        self.points = points
        self.norms = np.linalg.norm(points, axis=1)
        self.members = [np.arange(len(points))]
        self.children = []
        centres, radii = [0], []
        for members, centre in zip(self.members, centres):
            distances = np.linalg.norm(points[members] - points[centre], axis=1)
            radii.append(distances.max())
            cover = (
                self._cover(members, centre, distances)
                if len(members) > leaf_points
                else {}
            )
            self.children.append(len(centres) + np.arange(len(cover)))
            centres += cover.keys()
            self.members += cover.values()
        self.centre = np.array(centres)
        self.radius = np.array(radii)
        self.longest = np.array([self.norms[members].max() for members in self.members])
        self.is_leaf = np.array([not len(children) for children in self.children])
        self.is_one_point = [
            not (radius or np.ptp(points[indices], 0).any())
            for indices, radius in zip(self.members, radii)
        ]

    def _cover(
        self, members: np.ndarray, centre: int, distances: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Group members by child centre using farthest-first traversal. Return an empty dict for identical points."""
        covering_radius = distances.max() / BASE
        points = self.points[members]
        centres = [centre]
        nearest = np.zeros(len(members), int)
        while len(centres) < MAX_CHILDREN and distances.max() > covering_radius:
            centres.append(members[distances.argmax()])
            offsets = points - self.points[centres[-1]]
            new_distances = np.sqrt(np.einsum("ij,ij->i", offsets, offsets))
            nearest[new_distances < distances] = len(centres) - 1
            distances = np.minimum(distances, new_distances)
        return {
            child_centre: members[nearest == i]
            for i, child_centre in enumerate(centres)
            if len(centres) > 1
        }


class DualTreeSearch:
    """Find each query's top ``k`` points (``found``) and their ``scores``, breaking ties by lowest point index.

    Points with the same id as the query are excluded. Unfilled slots score negative infinity. ``evaluated`` counts the
    inner products computed after pruning. ``score_floors`` holds the queries' existing kth scores from other data;
    points that score below them may be omitted.
    """

    def __init__(
        self,
        queries: CoverTree,
        query_ids: np.ndarray,
        data: CoverTree,
        data_ids: np.ndarray,
        k: int,
        score_floors: np.ndarray | float = -np.inf,
    ):
        self._floors = np.broadcast_to(score_floors, len(query_ids))
        self._queries = queries
        self._query_ids = query_ids
        self._data = data
        self._data_ids = data_ids
        self._k = k
        self._most_excluded = np.unique(data_ids, return_counts=True)[1].max()
        self.scores = np.full((len(query_ids), k), -np.inf, data.points.dtype)
        self.found = np.zeros((len(query_ids), k), np.int64)
        self.evaluated = 0

        stack = [(0, np.array([0]))]
        while stack:
            query_node, data_nodes = stack.pop()
            data_nodes, bounds = self._promising(query_node, data_nodes)
            internal_nodes = data_nodes[~data.is_leaf[data_nodes]]
            if not queries.is_leaf[query_node] and queries.radius[
                query_node
            ] >= data.radius[internal_nodes].max(initial=0):
                stack += [(child, data_nodes) for child in queries.children[query_node]]
            elif len(internal_nodes):
                child_nodes = [data.children[node] for node in internal_nodes]
                stack.append(
                    (
                        query_node,
                        np.concatenate(
                            [data_nodes[data.is_leaf[data_nodes]], *child_nodes]
                        ),
                    )
                )
            else:
                # A leaf of identical queries can be arbitrarily large, so score it in batches to bound memory use.
                for start in range(0, len(queries.members[query_node]), LEAF_POINTS):
                    self._scan(
                        queries.members[query_node][start : start + LEAF_POINTS],
                        data_nodes,
                        bounds,
                    )

    def _promising(
        self, query_node: int, data_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune data nodes whose score upper bound is below the query node's lowest kth score.

        Return the remaining nodes and their upper bounds, highest bound first.
        """
        queries, data = self._queries, self._data
        centre = queries.centre[query_node]
        radius = queries.radius[query_node]
        max_norm = queries.longest[query_node]
        centres = data.centre[data_nodes]
        radii = data.radius[data_nodes]
        products = data.points[centres] @ queries.points[centre]
        margins = radius * data.norms[centres]
        min_distances = np.maximum(
            np.linalg.norm(data.points[centres] - queries.points[centre], axis=1)
            - radius
            - radii,
            0,
        )
        squared_norms = max_norm**2 + data.longest[data_nodes] ** 2
        bounds = np.minimum(
            products + margins + radii * (queries.norms[centre] + radius),
            (squared_norms - min_distances**2) / 2,
        )
        bounds += TOLERANCE * squared_norms

        # Centres are data points, so their minimum scores give a lower bound on the kth score of every query in the node.
        lower_bounds = np.sort(products - margins - TOLERANCE * squared_norms)[::-1][
            self._k + self._most_excluded - 1 :
        ]
        threshold = lower_bounds.max(
            initial=self._floors[queries.members[query_node]].min()
        )
        order = np.argsort(-bounds)[: np.count_nonzero(bounds >= threshold)]
        return data_nodes[order], bounds[order]

    def _scan(self, rows: np.ndarray, leaves: np.ndarray, bounds: np.ndarray) -> None:
        """Score leaves in growing batches, pruning the rest against the updated kth scores after each batch."""
        num_scanned, score_floors = 0, self._floors[rows]
        while num_scanned < (
            num_candidates := np.count_nonzero(
                bounds >= np.maximum(self.scores[rows, -1], score_floors).min()
            )
        ):
            start, num_scanned = num_scanned, min(num_candidates, 4 * num_scanned + 4)
            self._score(
                rows,
                np.concatenate(
                    [self._contenders(leaf) for leaf in leaves[start:num_scanned]]
                ),
            )

    def _contenders(self, leaf: int) -> np.ndarray:
        """Return a leaf's candidate points. Identical points always tie, so only the lowest indices need scoring."""
        members = self._data.members[leaf]
        return (
            members[: self._k + self._most_excluded]
            if self._data.is_one_point[leaf]
            else members
        )

    def _score(self, rows: np.ndarray, points: np.ndarray) -> None:
        new_scores = self._queries.points[rows] @ self._data.points[points].T
        new_scores[self._query_ids[rows, None] == self._data_ids[points]] = -np.inf
        self.evaluated += new_scores.size
        scores = np.hstack([self.scores[rows], new_scores])
        row, column = np.nonzero(
            scores >= np.partition(scores, -self._k, axis=1)[:, [-self._k]]
        )
        previous = self.found[rows[row], np.minimum(column, self._k - 1)]
        candidates = np.where(
            column < self._k, previous, points[np.maximum(column - self._k, 0)]
        )
        order = np.lexsort((candidates, -scores[row, column], row))
        top_k = order[
            np.searchsorted(row, np.arange(len(rows)))[:, None] + np.arange(self._k)
        ]
        self.scores[rows], self.found[rows] = (
            scores[row[top_k], column[top_k]],
            candidates[top_k],
        )
