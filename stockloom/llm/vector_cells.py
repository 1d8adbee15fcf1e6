"""Partition vectors by the top nodes of a cover tree, so that a search can prune whole shards without scanning them.

The nodes come from a bounded sample. Their radii are computed over all vectors, so sampling never affects results.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, lit, pmod, size, xxhash64

from stockloom.llm.arrays import Lists
from stockloom.llm.cover_tree import TOLERANCE, CoverTree
from stockloom.llm.steps import store

MAX_CELLS = 2048
SAMPLE_PER_CELL = 32
MAX_SAMPLE_COMPONENTS = 1 << 22

# Maximum number of vector-centre dot products that a task holds in memory at once.
PRODUCTS_PER_STEP = 1 << 19


class Cells(NamedTuple):
    """Bounding balls that cover all vectors: ``centres``, ``radii``, maximum norms (``longest``) and ``sizes``."""

    centres: np.ndarray
    radii: np.ndarray
    longest: np.ndarray
    sizes: np.ndarray

    def most_promising(self, queries: pa.Array, k: int) -> pa.Array:
        """Return the cell with the highest-scoring centre per query, among those large enough to give a kth score."""
        eligible_cells = np.flatnonzero(self.sizes >= min(k + 1, self.sizes.max()))
        best_indices = [
            (points @ centres.T).argmax(axis=1)
            for _, points, centres in _iter_padded_batches(
                queries, self.centres[eligible_cells]
            )
        ]
        return pa.array(eligible_cells[np.concatenate(best_indices)])

    def within_reach(self, queries: pa.Array, min_scores: np.ndarray) -> pa.Array:
        """Return, for each query, the non-empty cells whose score upper bound is at least the query's minimum score."""
        candidate_batches = []
        for row_slice, points, centres in _iter_padded_batches(queries, self.centres):
            norms = np.linalg.norm(points, axis=1, keepdims=True)
            upper_bounds = np.minimum(
                points @ centres.T + norms * self.radii, norms * self.longest
            )
            upper_bounds += TOLERANCE * norms * (self.longest + self.radii)
            is_candidate = ~(upper_bounds < min_scores[row_slice, None]) & (
                self.sizes > 0
            )
            candidate_batches.append(
                Lists.of_sizes(
                    is_candidate.sum(axis=1),
                    np.nonzero(is_candidate)[1].astype(np.int16),
                ).to_arrow()
            )
        return pa.concat_arrays(candidate_batches)


def partition_vectors(
    vectors: DataFrame, vectors_per_cell: int
) -> tuple[DataFrame, Cells]:
    """Assign each row to the ``cell`` whose centre is nearest its ``embedding``. Return the rows and cell statistics."""
    centres = vectors.sparkSession.sparkContext.broadcast(
        _select_centres(vectors, vectors_per_cell)
    )

    def assign_cells(embeddings: pa.Array) -> pa.Array:
        batch_results = []
        for _, points, padded_centres in _iter_padded_batches(
            embeddings, centres.value
        ):
            cell_ids = (
                2 * points @ padded_centres.T - (padded_centres**2).sum(axis=1)
            ).argmax(axis=1)
            batch_results.append(
                (
                    cell_ids,
                    np.linalg.norm(points - padded_centres[cell_ids], axis=1),
                    np.linalg.norm(points, axis=1),
                )
            )
        return pa.StructArray.from_arrays(
            [np.concatenate(chunks) for chunks in zip(*batch_results)],
            ["cell", "distance", "norm"],
        )

    assignment = arrow_udf(assign_cells, "cell long, distance double, norm double")(
        "embedding"
    )
    assigned_vectors = store(
        vectors.withColumn("place", assignment).select(*vectors.columns, "place.*")
    )
    cell_stats = np.zeros((3, len(centres.value)))
    for cell_id, *values in (
        assigned_vectors.groupBy("cell")
        .agg(F.max("distance"), F.max("norm"), count("*"))
        .collect()
    ):
        cell_stats[:, cell_id] = values
    return assigned_vectors.drop("distance", "norm"), Cells(centres.value, *cell_stats)


def _select_centres(vectors: DataFrame, vectors_per_cell: int) -> np.ndarray:
    """Return the centroids of the top nodes of a cover tree built on a sample.

    The node with the largest radius times member count is expanded until there are enough nodes.
    """
    vector_count, dimension = vectors.agg(count("*"), F.max(size("embedding"))).first()
    target_cell_count = min(MAX_CELLS, -(-vector_count // vectors_per_cell))
    sample_size = max(
        1,
        min(
            target_cell_count * SAMPLE_PER_CELL,
            MAX_SAMPLE_COMPONENTS // (dimension or 1),
        ),
    )
    sample_key = pmod(
        xxhash64(lit("sample"), *vectors.columns), lit(max(vector_count, 1))
    )
    sample = (
        vectors.where(sample_key < 2 * sample_size)
        .orderBy(sample_key, *vectors.columns)
        .limit(sample_size)
        .toArrow()
    )
    if not len(sample):
        return np.zeros((1, 1))

    tree = CoverTree(
        Lists.from_arrow(sample["embedding"]).matrix(dimension), SAMPLE_PER_CELL // 2
    )
    priorities = np.where(
        tree.is_leaf, 0, -tree.radius * [len(members) for members in tree.members]
    )
    frontier = [(priorities[0], 0)]
    while len(frontier) < target_cell_count and frontier[0][0] < 0:
        for child in tree.children[heapq.heappop(frontier)[1]]:
            heapq.heappush(frontier, (priorities[child], child))
    return np.stack(
        [tree.points[tree.members[node]].mean(axis=0) for _, node in frontier]
    )


def _iter_padded_batches(
    vectors: pa.Array, centres: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each batch's row slice, with its vectors and the centres padded to the same dimension."""
    batch_size = max(1, PRODUCTS_PER_STEP // max(centres.shape))
    for start in range(0, len(vectors), batch_size):
        batch = Lists.from_arrow(vectors[start : start + batch_size])
        dimension = max(centres.shape[1], batch.sizes.max())
        yield slice(start, start + batch_size), batch.matrix(dimension), np.pad(
            centres, [(0, 0), (0, dimension - centres.shape[1])]
        )
