"""Distributed linear algebra: each task computes a partial sum of a fixed-size matrix, and Spark merges them."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mastline.llm.arrays import (
    find_run_offsets,
    lengths_to_offsets,
    offsets_to_run_ids,
    to_binary_array,
)

_OVERSAMPLING = 8
_CELLS_PER_SLICE = 2**12
_ENTRIES_PER_CHUNK = 2**10
_SLICE_SCHEMA = "start bigint, cells binary"


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of the given shape that `batch_fn` returns for each batch. Partial sums are shuffled in slices."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        starts = np.arange(0, len(partial_sum), _CELLS_PER_SLICE)
        yield pa.record_batch(
            {
                "start": starts,
                "cells": to_binary_array(
                    partial_sum, np.append(starts, len(partial_sum))
                ),
            }
        )

    def merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            for start, cells in _decode_slices(batch):
                sums[start] += cells
        return (
            pa.record_batch({"start": [start], "cells": [cells.tobytes()]})
            for start, cells in sums.items()
        )

    slices = (
        df.mapInArrow(sum_partition, _SLICE_SCHEMA)
        .repartition("start")
        .mapInArrow(merge_slices, _SLICE_SCHEMA)
    )
    total = np.zeros(shape)
    for start, cells in _decode_slices(slices.toArrow()):
        total.flat[start : start + len(cells)] = cells
    return total


def right_singular_vectors(
    matrix: DataFrame,
    width: int,
    rank: int,
    seed: int = 0,
    iterations: int = 1,
    sparse_rows: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]] = lambda batch: [
        batch
    ],
) -> np.ndarray:
    """Return up to `rank` leading right singular vectors, as columns, of sparse rows given as `columns` and `values`.

    Uses the randomised SVD of Halko, Martinsson and Tropp: each power iteration refines a random subspace in one
    pass over all rows, and the Nystrom method recovers the singular vectors from the last pass.
    `sparse_rows` can derive the rows from each input batch, so they never have to be materialised.
    """

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        def compute_partial_product(batch: pa.RecordBatch) -> np.ndarray:
            total = np.zeros(basis.shape)
            for rows in sparse_rows(batch):
                offsets = lengths_to_offsets(rows["columns"].value_lengths().to_numpy())
                columns, values = (
                    rows[name].flatten().to_numpy() for name in ("columns", "values")
                )
                values = values.astype(basis.dtype)
                products = _sparse_dense_matmul(offsets, columns, values, basis)
                order = np.sort(
                    columns.astype(np.int64) << 32 | np.arange(len(columns))
                ) & (2**32 - 1)
                run_offsets = find_run_offsets(columns[order])
                total[columns[order[run_offsets[:-1]]]] += _sparse_dense_matmul(
                    run_offsets,
                    offsets_to_run_ids(offsets)[order],
                    values[order],
                    products,
                )
            return total

        return sum_over_batches(matrix, compute_partial_product, basis.shape)

    sketch = np.random.default_rng(seed).normal(
        size=(width, min(width, rank + _OVERSAMPLING))
    )
    for _ in range(max(1, iterations)):
        basis = np.ascontiguousarray(np.linalg.qr(sketch).Q, np.float32)
        sketch = multiply_by_gram(basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    above_tolerance = eigenvalues > 8 * np.finfo(basis.dtype).eps * eigenvalues[-1]
    factor = sketch @ (
        eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    )
    eigenvalues, eigenvectors = np.linalg.eigh(factor.T @ factor)
    return factor @ (eigenvectors / np.sqrt(eigenvalues))[:, ::-1][:, :rank]


def _decode_slices(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    return zip(
        rows["start"].to_pylist(),
        (np.frombuffer(cells.as_buffer()) for cells in rows["cells"]),
    )


def _sparse_dense_matmul(
    offsets: np.ndarray, columns: np.ndarray, values: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Multiply a CSR matrix by a dense matrix, processing rows of equal length together in cache-sized chunks."""
    lengths = np.diff(offsets)
    rows_by_length = np.argsort(lengths, kind="stable")
    run_offsets = find_run_offsets(lengths[rows_by_length])
    product = np.empty((len(lengths), dense.shape[1]), dense.dtype)
    for start, end in zip(run_offsets[:-1], run_offsets[1:]):
        row_indices = rows_by_length[start:end]
        entry_indices = offsets[row_indices, None] + np.arange(lengths[row_indices[0]])
        weights = values[entry_indices][:, None]
        column_indices = columns[entry_indices]
        chunk_size = 1 + _ENTRIES_PER_CHUNK // (1 + entry_indices.shape[1])
        for chunk_start in range(0, len(row_indices), chunk_size):
            chunk = slice(chunk_start, chunk_start + chunk_size)
            product[row_indices[chunk]] = (
                weights[chunk] @ dense.take(column_indices[chunk], axis=0)
            )[:, 0]
    return product
