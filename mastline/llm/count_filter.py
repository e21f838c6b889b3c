"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom filter language models").

A key with count c is inserted once for each level from 1 to 1 + floor(log2 c). Probing successive levels until the
first miss gives its count to within a factor of two; false positives can only raise the estimate. The key space is
range-partitioned into slices, each with a bit array sized for its entries, so tasks build the filter in parallel and
it never saturates.

Odd keys represent unigrams, for which a slice also stores exact counts. An even key is truncated to its slice and a
fingerprint of the next 31 bits, so it takes four bytes to shuffle. With a million keys in a slice, about one in 2,000
collides with another, which is far rarer than a false positive. The number of slices must be a power of two.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mastline.llm.arrays import (
    find_run_offsets,
    lengths_to_offsets,
    sum_runs,
    splitmix64,
    to_list_array,
)

SLICE_SCHEMA = (
    "slice bigint, bits binary, words binary, word_counts binary, tokens bigint"
)
_BITS_PER_PROBE = 5


class CountFilter(NamedTuple):
    """A filter over sorted `slices`, with their `starts` in the 64-bit blocks of `bits` and their sorted unigrams."""

    slice_count: int
    slices: np.ndarray
    starts: np.ndarray
    bits: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray

    @classmethod
    def of(cls, rows: Iterable, slice_count: int) -> "CountFilter":
        """Build a filter from `SLICE_SCHEMA` rows in ascending slice order."""
        slice_ids, starts = [], [0]
        bits = bytearray()
        words = bytearray()
        word_counts = bytearray()
        for row in rows:
            bits += row["bits"]
            words += row["words"]
            word_counts += row["word_counts"]
            slice_ids.append(row["slice"])
            starts.append(len(bits) // 8)
        counts = np.frombuffer(word_counts, "<i8")
        counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        arrays = np.frombuffer(bits, "<u8"), np.frombuffer(words, "<u8"), counts
        return cls(
            slice_count,
            np.array(slice_ids, np.int64),
            np.array(starts, np.uint64),
            *arrays
        )

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of consecutive levels at which the filter contains each key."""
        levels = np.zeros(len(keys), np.int8)
        truncated_bits = _stem_shift(self.slice_count) + 1
        keys = np.where(
            is_unigram(keys), keys, keys >> truncated_bits << truncated_bits
        )
        active_indices, slice_positions = _search_sorted(
            self.slices, get_slice_ids(keys, self.slice_count)
        )
        starts = self.starts[slice_positions]
        sizes = np.diff(self.starts)[slice_positions]
        for level in range(1, 64):
            block_indices, masks = _compute_probes(keys[active_indices], level, sizes)
            is_member = self.bits[starts + block_indices] & masks == masks
            active_indices = active_indices[is_member]
            starts = starts[is_member]
            sizes = sizes[is_member]
            if not len(active_indices):
                break
            levels[active_indices] = level
        return levels

    def exact_counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the exact count of each known unigram key, and zero for all other keys."""
        counts = np.zeros(len(keys), np.int64)
        unigram_indices = np.flatnonzero(is_unigram(keys))
        found, positions = _search_sorted(self.words, keys[unigram_indices])
        counts[unigram_indices[found]] = self.word_counts[positions]
        return counts

    def answers(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the levels of all keys and the exact counts of the unigram keys."""
        return self.levels(keys), self.exact_counts(keys[is_unigram(keys)])


def is_unigram(keys: np.ndarray) -> np.ndarray:
    """Return whether each key represents a unigram."""
    return keys & 1 == 1


def dequantize_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the geometric midpoint of each level's count range."""
    return np.sqrt(2.0 ** (levels - 1.0) * (2.0**levels - 1))


def get_slice_ids(keys: np.ndarray, slice_count: int) -> np.ndarray:
    """Return the slice ID of each key. The mapping preserves key order."""
    return ((keys >> 32) * np.uint64(slice_count) >> 32).view(np.int64)


def encode_by_slice(
    keys: np.ndarray, slice_count: int, **values: np.ndarray
) -> pa.RecordBatch:
    """Encode sorted keys and their associated values as one row of lists per `slice`.

    `codes` holds each key's fingerprint, the 31 bits after its slice prefix, as an even number. A unigram's
    fingerprint is followed by the lower 32 bits of its key, which always form an odd number.
    """
    slice_ids = get_slice_ids(keys, slice_count)
    run_offsets = find_run_offsets(slice_ids)
    unigram_indices = np.flatnonzero(is_unigram(keys))
    fingerprints = (keys >> _stem_shift(slice_count)).astype(np.uint32) >> 1 << 1
    codes = np.insert(
        fingerprints, unigram_indices + 1, keys[unigram_indices].astype(np.uint32)
    )
    value_lists = {
        name: to_list_array(column, run_offsets) for name, column in values.items()
    }
    codes = to_list_array(
        codes.view(np.int32), run_offsets + unigram_indices.searchsorted(run_offsets)
    )
    return pa.record_batch(
        {"slice": slice_ids[run_offsets[:-1]], "codes": codes, **value_lists}
    )


def decode_keys(
    batch: pa.RecordBatch, slice_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode `encode_by_slice` output into a flat array of keys and each row's offsets into it."""
    codes = batch["codes"].flatten().to_numpy().view(np.uint32)
    suffix_indices = np.flatnonzero(codes & 1)
    offsets = lengths_to_offsets(batch["codes"].value_lengths().to_numpy())
    offsets -= suffix_indices.searchsorted(offsets)
    slice_prefixes = np.repeat(
        batch["slice"].to_numpy().view(np.uint64) << 32, np.diff(offsets)
    )
    keys = (slice_prefixes | np.delete(codes, suffix_indices)) << _stem_shift(
        slice_count
    )
    keys[suffix_indices - np.arange(len(suffix_indices)) - 1] |= codes[suffix_indices]
    return keys, offsets


def build_slices(
    batches: Iterable[pa.RecordBatch], slice_count: int, bits_per_entry: int
) -> Iterator[pa.RecordBatch]:
    """Build `SLICE_SCHEMA` rows from `encode_by_slice` rows that have `counts` and are sorted by `slice`.

    Counts are merged incrementally, so a task holds little more than the distinct keys of one slice in memory.
    """
    current_slice, pending = None, []
    for batch in batches:
        slice_ids = batch["slice"].to_numpy()
        run_offsets = find_run_offsets(slice_ids)
        for start, end in zip(run_offsets, run_offsets[1:]):
            if pending and slice_ids[start] != current_slice:
                yield _build_slice_row(
                    current_slice, *_merge_counts(pending), bits_per_entry
                )
                pending = []
            current_slice = slice_ids[start]
            rows = batch[start:end]
            pending.append(
                (decode_keys(rows, slice_count)[0], rows["counts"].flatten().to_numpy())
            )
            if sum(len(keys) for keys, _ in pending) > 2 * len(pending[0][0]):
                pending = [_merge_counts(pending)]
    if pending:
        yield _build_slice_row(current_slice, *_merge_counts(pending), bits_per_entry)


def _stem_shift(slice_count: int) -> int:
    """Return the number of low-order key bits left after the slice prefix and the next 32 bits."""
    return 33 - slice_count.bit_length()


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = keys.argsort()
    keys = keys[order]
    run_offsets = find_run_offsets(keys)
    return keys[run_offsets[:-1]], sum_runs(counts[order], run_offsets, np.int64)


def _build_slice_row(
    slice_id: int, keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> pa.RecordBatch:
    words = keys[is_unigram(keys)].astype("<u8")
    word_counts = counts[is_unigram(keys)].astype("<i8")
    levels = np.frexp(counts)[1]
    bits = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, "<u8")
    for level in range(1, levels.max() + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        block_indices, masks = _compute_probes(keys, level, np.uint64(len(bits)))
        np.bitwise_or.at(bits, block_indices.view(np.int64), masks)
    binary_columns = {"bits": bits, "words": words, "word_counts": word_counts}
    binary_columns = {
        name: [values.tobytes()] for name, values in binary_columns.items()
    }
    return pa.record_batch(
        {"slice": [slice_id], **binary_columns, "tokens": [word_counts.sum()]}
    )


def _compute_probes(
    keys: np.ndarray, level: int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's block index and bit mask for a level. Using a single block makes a probe one memory access."""
    hashes = splitmix64(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    masks = np.zeros(len(keys), np.uint64)
    for i in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return (hashes >> 32) * sizes >> 32, masks


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the queries found in `sorted_values` and their positions in it."""
    positions = sorted_values.searchsorted(queries)
    in_bounds = np.flatnonzero(positions < len(sorted_values))
    found = in_bounds[sorted_values[positions[in_bounds]] == queries[in_bounds]]
    return found, positions[found]
