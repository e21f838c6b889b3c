"""Wavelet matrix over one shard of token ids (Claude, Navarro and Ordóñez, "The wavelet matrix").

Plane 0 stores the most significant bit of every id. The ids are then stably partitioned, zeros before ones, and
plane 1 stores their next bit, and so on. Rank maps a position to the next plane and select maps it back to the
previous one, so accessing, counting or locating an id takes one step per bit.
"""

from collections.abc import Buffer, Iterator
from functools import cached_property

import numpy as np

from mastline.llm.arrays import lengths_to_offsets

_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64
_CHUNK_SIZE = 2**16


def to_bit_planes(ids: np.ndarray) -> np.ndarray:
    """Encode ids as packed bit planes, most significant first, each little-endian and zero-padded to whole blocks."""
    max_id = max(1, int(ids.max()))
    ids = ids.astype(np.min_scalar_type(max_id), copy=False)
    planes = np.zeros(
        (max_id.bit_length(), _count_blocks(len(ids)) * _BLOCK_BITS // 8), np.uint8
    )
    for plane, bit in zip(planes, reversed(range(len(planes)))):
        is_set = ids & (1 << bit) != 0
        plane[: -(-len(ids) // 8)] = np.packbits(is_set, bitorder="little")
        reordered = np.empty_like(ids)
        for start, offsets, target_slice in _stable_partition_by_bit(is_set):
            reordered[target_slice] = ids[start:].take(offsets)
        ids = reordered
    return planes.ravel()


class WaveletMatrix:
    """Query interface over the bit planes of `length` ids. The rank directory adds 12.5% memory overhead."""

    def __init__(self, planes: Buffer, length: int):
        self.length = length
        self._planes = np.frombuffer(planes, "<u8").reshape(
            -1, _count_blocks(length), _BLOCK_WORDS
        )

    def decode(self) -> np.ndarray:
        """Decode all ids by inverting the stable partitions from the last plane to the first."""
        ids = np.zeros(self.length, np.min_scalar_type(2 ** len(self._planes) - 1))
        for bit, plane in enumerate(self._planes[::-1]):
            is_set = np.unpackbits(
                plane.view(np.uint8), count=self.length, bitorder="little"
            ).view(bool)
            ids[self.length - np.count_nonzero(is_set) :] |= 1 << bit
            restored = np.empty_like(ids)
            for start, offsets, target_slice in _stable_partition_by_bit(is_set):
                restored[start:][offsets] = ids[target_slice]
            ids = restored
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self._planes):
            bits = plane.ravel().view(np.int64)[positions >> 6] >> (positions & 63) & 1
            ids = 2 * ids + bits
            positions = self._down(level, positions, bits)
        return ids

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Count the occurrences of each given id."""
        start, end = self._runs(ids)
        return end - start

    def occurrences(self, token_id: int) -> Iterator[np.ndarray]:
        """Yield the positions of an id in ascending order, in chunks of bounded size."""
        (run_start,), (run_end,) = self._runs(np.array([token_id]))
        for start in range(run_start, run_end, _CHUNK_SIZE):
            positions = np.arange(start, min(start + _CHUNK_SIZE, run_end))
            for bit, level in enumerate(reversed(range(len(self._planes)))):
                is_set = token_id >> bit & 1
                positions = self._select(
                    level, is_set, positions - is_set * self._zeros(level)
                )
            yield positions

    @cached_property
    def _ones_before(self) -> list[np.ndarray]:
        """Rank directory: the number of set bits before each block of each plane."""
        return [
            lengths_to_offsets(np.bitwise_count(plane).sum(axis=1))
            for plane in self._planes
        ]

    def _zeros(self, level: int) -> int:
        return self.length - self._ones_before[level][-1]

    def _runs(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the [start, end) range of each id's contiguous run after the final partition."""
        start = np.zeros(len(ids), np.int64)
        end = np.where(ids >> len(self._planes) == 0, self.length, 0)
        for level in range(len(self._planes)):
            bits = ids >> (len(self._planes) - 1 - level) & 1
            start = self._down(level, start, bits)
            end = self._down(level, end, bits)
        return start, end

    def _down(self, level: int, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        ones = self._rank(level, positions)
        return np.where(bits, self._zeros(level) + ones, positions - ones)

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        words = self._planes[level][blocks] << (64 - prefix_lengths)
        return self._ones_before[level][blocks] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def _select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of `bit` for each zero-based n in `ranks`."""
        block_ranks = self._ones_before[level]
        block_ranks = (
            block_ranks
            if bit
            else _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        )
        blocks = block_ranks.searchsorted(ranks, side="right") - 1
        words = self._planes[level][blocks] if bit else ~self._planes[level][blocks]
        ranks = (ranks - block_ranks[blocks])[:, None]

        counts = np.bitwise_count(words).astype(np.int64)
        is_before_target = counts.cumsum(axis=1) <= ranks
        word = is_before_target.sum(axis=1)
        ranks = ranks - (counts * is_before_target).sum(axis=1, keepdims=True)
        bits = np.unpackbits(
            words[np.arange(len(word)), word].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        return (
            _BLOCK_BITS * blocks
            + 64 * word
            + (bits.cumsum(axis=1, dtype=np.int8) <= ranks).sum(axis=1)
        )


def _count_blocks(length: int) -> int:
    return length // _BLOCK_BITS + 1


def _stable_partition_by_bit(
    is_set: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, slice]]:
    """Yield a plane's stable partition in CPU-cache-sized chunks as (chunk start, source offsets, target slice)."""
    target_start = 0
    for bit in (False, True):
        for start in range(0, len(is_set), _CHUNK_SIZE):
            offsets = np.flatnonzero(is_set[start : start + _CHUNK_SIZE] == bit)
            yield start, offsets, slice(target_start, target_start + len(offsets))
            target_start += len(offsets)
