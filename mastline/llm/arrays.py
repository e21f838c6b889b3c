"""Shared NumPy and Arrow helpers. A ragged array is stored as flat values and the `offsets` of its runs."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_runs(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each run along the first axis. Empty runs sum to zero."""
    non_empty_runs = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    sums[non_empty_runs] = np.add.reduceat(
        values, offsets[non_empty_runs], dtype=sums.dtype
    )
    return sums


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For integers, sorting is much faster than `np.unique`'s hashing."""
    values = np.sort(values)
    return values[find_run_offsets(values)[:-1]]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy Arrow binary array holding the bytes of each run."""
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by an integer key into tables that never split a group. The caller must bound group size."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key_col].to_numpy()
        last_group_start = keys.searchsorted(keys[-1])
        if last_group_start or (pending and pending[-1][key_col][0].as_py() != keys[0]):
            yield pa.Table.from_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.Table.from_batches(pending)
