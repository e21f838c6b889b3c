"""A latent semantic space for comparing corpus passages with benchmark passages.

Terms are hashed into a fixed number of buckets and weighted by inverse document frequency (IDF) over the passages of
both datasets. Only buckets that occur in the benchmark become TF-IDF columns, since no others contribute to a match.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from mastline.llm.algebra import right_singular_vectors, sum_over_batches
from mastline.llm.arrays import (
    find_run_offsets,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    sum_runs,
    sorted_distinct,
    to_list_array,
)
from mastline.llm.texts import split_batches_by_bytes, split_terms, hash_words

PASSAGE_TERMS = 32
_BUCKETS = 2**17
_CORPUS_WEIGHT = 0.25


class LatentSpace(NamedTuple):
    """Maps each bucket to a row of `vectors`: its singular vector coordinates scaled by its IDF. Row 0 is all zeros."""

    bucket_rows: np.ndarray
    vectors: np.ndarray
    row_rarity: np.ndarray

    def rows_of(self, term_hashes: np.ndarray) -> np.ndarray:
        """Return the row index of each hashed term. A passage's vector is the sum of its terms' rows."""
        return self.bucket_rows[_to_buckets(term_hashes)]

    def rarity_of(self, term_hashes: np.ndarray) -> np.ndarray:
        """Return the IDF of each hashed benchmark term."""
        return self.row_rarity[self.rows_of(term_hashes)]


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened term hashes of all texts and the per-text offsets."""
    terms, offsets = split_terms(texts)
    return hash_words(terms), offsets


def passages(
    offsets: np.ndarray, longest: int = PASSAGE_TERMS
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages of at most `longest` terms. Return their offsets and text indices."""
    lengths = np.diff(offsets)
    counts = -(-lengths // longest)
    text_ids = offsets_to_run_ids(lengths_to_offsets(counts))
    starts = (
        offsets[text_ids]
        + concat_ranges(np.zeros_like(counts), counts)
        * lengths[text_ids]
        // counts[text_ids]
    )
    return np.append(starts, offsets[-1]), text_ids


def fit_latent_space(docs: DataFrame, benchmark: DataFrame, rank: int) -> LatentSpace:
    """Fit a latent space by truncated SVD of all benchmark and corpus passages.

    One pass counts frequencies and another decomposes the matrix, whose rows stay local to their tasks. The corpus
    provides background text, and its total weight is capped at a quarter of the benchmark's. The result holds at most
    2**17 * `rank` floats.
    """
    benchmark_counts, corpus_counts = (
        sum_over_batches(df.select("text"), _count_passage_frequencies, (_BUCKETS + 1,))
        for df in (benchmark, docs)
    )
    used_buckets = np.flatnonzero(benchmark_counts[:-1])
    bucket_rows = np.zeros(_BUCKETS, np.int32)
    if not len(used_buckets):
        return LatentSpace(bucket_rows, np.zeros((1, 1), np.float32), np.zeros(1))
    bucket_rows[used_buckets] = 1 + np.arange(len(used_buckets))
    total_counts = benchmark_counts + corpus_counts
    idf = 1 + np.log((1 + total_counts[-1]) / (1 + total_counts[:-1]))

    def vectorize(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return (
            _compute_tf_idf(chunk, idf, bucket_rows)
            for chunk in split_batches_by_bytes([batch])
        )

    corpus_scale = float(
        min(1, _CORPUS_WEIGHT * benchmark_counts[-1] / max(1, corpus_counts[-1])) ** 0.5
    )
    texts = benchmark.select("text", lit(1.0).alias("length")).union(
        docs.select("text", lit(corpus_scale))
    )
    basis = right_singular_vectors(
        texts, len(used_buckets), rank, sparse_rows=vectorize
    )
    vectors = np.vstack([np.zeros(basis.shape[1]), idf[used_buckets, None] * basis])
    return LatentSpace(
        bucket_rows,
        np.ascontiguousarray(vectors, np.float32),
        np.append(0, idf[used_buckets]),
    )


def _to_buckets(term_hashes: np.ndarray) -> np.ndarray:
    return (term_hashes % _BUCKETS).view(np.int64)


def _encode_passage_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's (passage, bucket) pair encoded as one integer, and each passage's text index."""
    term_hashes, offsets = hash_terms(texts)
    offsets, text_ids = passages(offsets)
    return offsets_to_run_ids(offsets) * _BUCKETS + _to_buckets(term_hashes), text_ids


def _count_passage_frequencies(batch: pa.RecordBatch) -> np.ndarray:
    """Return the number of passages containing each bucket, followed by the total passage count."""
    counts = np.zeros(_BUCKETS + 1)
    for chunk in split_batches_by_bytes([batch]):
        cells, text_ids = _encode_passage_buckets(chunk["text"])
        counts += np.append(
            np.bincount(sorted_distinct(cells) & (_BUCKETS - 1), minlength=_BUCKETS),
            len(text_ids),
        )
    return counts


def _compute_tf_idf(
    batch: pa.RecordBatch, idf: np.ndarray, bucket_rows: np.ndarray
) -> pa.RecordBatch:
    """Build a sparse TF-IDF row per passage, scale its norm to its text's `length`, then drop non-benchmark columns."""
    cells, text_ids = _encode_passage_buckets(batch["text"])
    cells, counts = np.unique(cells, return_counts=True)
    passage_ids = cells // _BUCKETS
    buckets = cells & (_BUCKETS - 1)
    values = counts * idf[buckets]
    scales = batch["length"].to_numpy()[text_ids] / np.sqrt(
        sum_runs(values**2, find_run_offsets(passage_ids))
    )
    rows = bucket_rows[buckets]
    used_cells = np.flatnonzero(rows > 0)
    values = values[used_cells] * scales[passage_ids[used_cells]]
    offsets = find_run_offsets(passage_ids[used_cells])
    return pa.record_batch(
        {
            "columns": to_list_array(rows[used_cells] - 1, offsets),
            "values": to_list_array(values, offsets),
        }
    )
