"""Single-pass principal component analysis (PCA) of sparse vectors.

Spark aggregates the covariance matrix, whose size depends only on the vector dimension, and NumPy decomposes it.
MLlib's ``PCA`` is deliberately avoided: on a JVM without native LAPACK it has returned minor components instead
of principal ones for ordinary TF-IDF data.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from stockloom.operators.matrices import sum_over_batches

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# For unit-length vectors, variance below this threshold is only floating-point noise.
MIN_VARIANCE = 1e-13


@dataclass(frozen=True)
class PrincipalAxes:
    """Fitted PCA model: the ``mean`` vector and one row of ``axes`` per entry in ``variances``, largest first."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray

    def project(self, indices: str, values: str, unit_variance: bool = False) -> Column:
        """Centre each vector and project it onto the principal axes. Equal vectors produce identical arrays."""
        scales = (
            np.sqrt(np.maximum(self.variances, MIN_VARIANCE))[:, np.newaxis]
            if unit_variance
            else 1
        )
        axes = self.axes / scales
        projected_mean = axes @ self.mean

        @arrow_udf("array<double>")
        def coordinates(index_lists: pa.Array, value_lists: pa.Array) -> pa.Array:
            row_indices, col_indices, data = _cells(index_lists, value_lists)
            projections = [
                np.bincount(
                    row_indices, data * axis[col_indices], minlength=len(index_lists)
                )
                for axis in axes
            ]
            flat_coords = (np.column_stack(projections) - projected_mean).ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, len(flat_coords) + 1, len(axes)), flat_coords
            )

        return coordinates(indices, values)


def fit_axes(
    vectors: DataFrame, indices: str, values: str, width: int, count: int
) -> PrincipalAxes:
    """Fit the top ``count`` principal axes, padding with zeros if fewer have non-zero variance."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        # Append a column of ones so the same product also yields the column sums and the row count.
        dense = np.zeros((batch.num_rows, width + 1))
        row_indices, col_indices, data = _cells(*batch.columns)
        dense[row_indices, col_indices], dense[:, -1] = data, 1
        return dense.T @ dense

    moments = sum_over_batches(
        vectors.select(indices, values), compute_gram_matrix, (width + 1, width + 1)
    )
    moments /= max(moments[-1, -1], 1)
    mean = moments[-1, :-1]
    eigenvalues, eigenvectors = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))

    axes = np.zeros((count, width))
    variances = np.zeros(count)
    for rank, eigen_index in enumerate(
        np.flatnonzero(eigenvalues > MIN_VARIANCE)[::-1][:count]
    ):
        axis = eigenvectors[:, eigen_index]
        axes[rank], variances[rank] = (
            axis * np.sign(max(axis, key=abs)),
            eigenvalues[eigen_index],
        )
    return PrincipalAxes(mean, axes, variances)


def _cells(
    index_lists: pa.Array, value_lists: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a batch of sparse vectors to coordinate (COO) format: row indices, column indices and values."""
    row_indices = np.repeat(
        np.arange(len(index_lists)), index_lists.value_lengths().to_numpy()
    )
    return (
        row_indices,
        index_lists.flatten().to_numpy(),
        value_lists.flatten().to_numpy(),
    )
