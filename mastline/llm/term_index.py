"""Exact prefix-filtering search for text windows that share enough terms with any of a set of patterns.

A window missing at most d terms of a pattern contains at least w of its d + w rarest terms. Only those are indexed,
so common words add little cost, and there are no false negatives regardless of the number of patterns.
"""

from collections.abc import Iterator

import numpy as np

from mastline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    sum_runs,
)

_MIN_SIGNATURE_TERMS = 4
_TERMS_PER_SIGNATURE_TERM = 6
_PREFILTER_SIZE = 2**19
_HITS_PER_CHUNK = 2**18


class TermIndex:
    """Index of hashed-term patterns, each requiring `min_matches` of its terms within a window of `spans` terms."""

    def __init__(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        min_matches: np.ndarray,
        spans: np.ndarray,
        rarity: np.ndarray,
    ):
        lengths = np.diff(offsets)
        pattern_ids = offsets_to_run_ids(offsets)
        self.spans = spans
        self.witnesses = np.minimum(
            min_matches,
            np.maximum(_MIN_SIGNATURE_TERMS, lengths // _TERMS_PER_SIGNATURE_TERM),
        )
        prefix_lengths = np.where(
            min_matches <= lengths, lengths - min_matches + self.witnesses, 0
        )
        rarest_indices = np.lexsort((-rarity, pattern_ids))[
            concat_ranges(offsets[:-1], prefix_lengths)
        ]

        self.vocabulary, word_ids = np.unique(
            terms[rarest_indices], return_inverse=True
        )
        entries, self.repeats = np.unique(
            pattern_ids[rarest_indices] << 32 | word_ids, return_counts=True
        )
        self.patterns, self.words = _unpack_pairs(entries)
        self.offsets = self.patterns.searchsorted(np.arange(len(offsets)))
        self.sieve = np.zeros(_PREFILTER_SIZE, bool)
        self.sieve[_prefilter_indices(self.vocabulary)] = True

    def candidates(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, pattern index, position in text) candidates. Every matching window contains one."""
        word_ids, positions = self._occurrences(terms)
        text_ids = offsets.searchsorted(positions, side="right") - 1
        word_offsets = lengths_to_offsets(
            np.bincount(word_ids, minlength=len(self.vocabulary))
        )
        posting_starts = word_offsets[self.words]
        posting_counts = np.diff(word_offsets)[self.words]
        hit_offsets = lengths_to_offsets(sum_runs(posting_counts, self.offsets))

        chunk_start = 0
        while chunk_start < len(self.spans):
            chunk_end = max(
                chunk_start + 1,
                hit_offsets.searchsorted(
                    hit_offsets[chunk_start] + _HITS_PER_CHUNK, side="right"
                )
                - 1,
            )
            chunk = np.arange(self.offsets[chunk_start], self.offsets[chunk_end])
            chunk_start = chunk_end
            hits = concat_ranges(posting_starts[chunk], posting_counts[chunk])
            entries = np.repeat(chunk, posting_counts[chunk])
            pattern_ids = self.patterns[entries]

            # A hit counts toward windows starting between `min_starts` and `max_starts`. An earlier window ends before
            # the hit, starts in another text, or already contains the term as many times as the pattern does.
            max_starts = positions[hits]
            prior_hits = hits - self.repeats[entries]
            min_starts = np.maximum(
                max_starts - self.spans[pattern_ids] + 1, offsets[text_ids[hits]]
            )
            min_starts = np.maximum(
                min_starts,
                np.where(
                    prior_hits >= posting_starts[entries],
                    positions[prior_hits.clip(0)] + 1,
                    0,
                ),
            )
            min_starts = np.sort(pattern_ids << 32 | min_starts)
            max_starts = np.sort(pattern_ids << 32 | max_starts)
            last_required = np.arange(len(hits)) + self.witnesses[pattern_ids] - 1
            matched_patterns, starts = _unpack_pairs(
                max_starts[
                    (last_required < len(hits))
                    & (min_starts.take(last_required, mode="clip") <= max_starts)
                ]
            )
            matched_texts = offsets.searchsorted(starts, side="right") - 1
            yield from zip(
                matched_texts.tolist(),
                matched_patterns.tolist(),
                (starts - offsets[matched_texts]).tolist(),
            )

    def _occurrences(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary id and position of each occurrence of an indexed term, sorted by id then position."""
        positions = np.flatnonzero(self.sieve[_prefilter_indices(terms)])
        word_ids = self.vocabulary.searchsorted(terms[positions])
        in_vocabulary = self.vocabulary.take(word_ids, mode="clip") == terms[positions]
        return _unpack_pairs(
            np.sort(word_ids[in_vocabulary] << 32 | positions[in_vocabulary])
        )


def _prefilter_indices(terms: np.ndarray) -> np.ndarray:
    return terms.view(np.int64) & (_PREFILTER_SIZE - 1)


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & (2**32 - 1)
