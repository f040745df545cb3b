"""Randomised singular value decomposition (Halko, Martinsson and Tropp, 2011) of a distributed sparse matrix."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.llm.sums import sum_partition_arrays

_OVERSAMPLING = 16


def randomised_svd(
    matrix_df: DataFrame,
    n_columns: int,
    rank: int,
    *,
    power_iterations: int = 2,
    seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``rank`` nonzero singular values, and their right singular vectors as columns.

    ``matrix_df`` holds the distinct ``indices`` and the ``values`` of each row of the matrix ``A``. A random block is
    repeatedly multiplied by ``A'A``. Rows are never shuffled: each task multiplies its own partition, and only
    blocks with ``n_columns`` rows and slightly more than ``rank`` columns are transferred.
    """
    basis = np.random.default_rng(seed).standard_normal(
        (n_columns, min(n_columns, rank + _OVERSAMPLING))
    )
    for _ in range(power_iterations):
        basis, _ = np.linalg.qr(_multiply_gram_matrix(matrix_df, basis))
    eigenvalues, eigenvectors = np.linalg.eigh(
        basis.T @ _multiply_gram_matrix(matrix_df, basis)
    )
    top_indices = np.flatnonzero(eigenvalues > 1e-10 * eigenvalues.max())[::-1][:rank]
    return np.sqrt(eigenvalues[top_indices]), basis @ eigenvectors[:, top_indices]


def _multiply_gram_matrix(matrix_df: DataFrame, block: np.ndarray) -> np.ndarray:
    def accumulate_product(
        product: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for batch in batches:
            for indices, values in zip(batch["indices"], batch["values"]):
                indices = indices.values.to_numpy()
                values = values.values.to_numpy()
                product[indices] += np.outer(values, values @ block[indices])

    return sum_partition_arrays(matrix_df, block.shape, accumulate_product)
