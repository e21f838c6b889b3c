"""Test Bloom filter n-gram scores against a reference model that uses exact counts."""

import math
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from mastline.llm import ngram_model, queries
from mastline.llm.count_filter import (
    CountFilter,
    build_slices,
    encode_by_slice,
    decode_keys,
)
from mastline.llm.ngram_model import score_texts, train_ngram_model
from mastline.sources.storage import list_names, get_shared_folder, write_and_reload
from tests.compare import assert_same_rows
from tests.llm.corpus import make_edge_case_rows, documents, reference_split_words

END_TOKEN = object()


def ngrams(text: str | None, order: int) -> list[list[tuple]]:
    """Return the n-grams ending at each token, shortest first."""
    tokens = (END_TOKEN, *reference_split_words(text), END_TOKEN)
    return [
        [tokens[i - context_len : i + 1] for context_len in range(min(order, i + 1))]
        for i in range(1, len(tokens))
    ]


class ExactModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = Counter(
            ngram
            for text in texts
            for token_ngrams in ngrams(text, order)
            for ngram in token_ngrams
        )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.total = sum(unigram_counts) + len(unigram_counts) + 1

    def quantised(self, ngram: tuple) -> float:
        lower_bound = 2 ** self.counts[ngram].bit_length() // 2
        return math.sqrt(lower_bound * (2 * lower_bound - 1))

    def scores(self, text: str | None) -> tuple:
        ngrams_by_token = ngrams(text, self.order)
        score = 0.0
        for unigram, *higher_order in ngrams_by_token:
            probability = min(1, (self.quantised(unigram) + 1) / self.total)
            for ngram in higher_order:
                probability = (self.quantised(ngram) + 500 * probability) / (
                    self.quantised(ngram[:-1]) + 500
                )
            score += math.log10(probability)
        counts = [self.counts[token_ngrams[0]] for token_ngrams in ngrams_by_token]
        return (
            len(counts),
            sum(map(bool, counts)),
            sum(math.log10((c + 1) / self.total) for c in counts),
            score,
        )


def test_count_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(1)
    keys, absent_keys = np.sort(rng.integers(2**64, size=(2, 100_000), dtype=np.uint64))
    counts = np.append(rng.zipf(2, len(keys) - 1), 2**40)
    slices = build_slices(
        [encode_by_slice(keys, 16, counts=counts)], 16, bits_per_entry=12
    )
    count_filter = CountFilter.of((row.to_pylist()[0] for row in slices), 16)
    excess = count_filter.levels(keys) - [int(count).bit_length() for count in counts]
    assert (
        excess.min() == 0
        and (excess > 0).mean() < 0.015
        and (count_filter.levels(absent_keys) > 0).mean() < 0.015
    )
    assert (
        count_filter.exact_counts(keys) == counts * (keys % 2 == 1)
    ).all() and not count_filter.exact_counts(absent_keys).any()


@pytest.mark.parametrize("slice_bits", [1, 9, 23])
def test_encoding_preserves_unigram_keys_and_truncates_others_to_four_bytes(slice_bits):
    keys = np.random.default_rng(2).integers(2**64, size=5000, dtype=np.uint64)
    keys = sorted([0, 1, 2**64 - 2, 2**64 - 1, *keys.tolist()])
    encoded = encode_by_slice(
        np.array(keys, np.uint64), 2**slice_bits, places=np.arange(len(keys))
    )
    assert encoded["codes"].flatten().nbytes == sum(8 if key % 2 else 4 for key in keys)
    decoded, offsets = decode_keys(encoded, 2**slice_bits)
    assert decoded.tolist() == [
        key if key % 2 else key - key % 2 ** (33 - slice_bits) for key in keys
    ]
    assert offsets.tolist() == encoded["places"].offsets.to_pylist()


def test_shuffle_scoring_matches_broadcast_with_small_chunks_and_batches(
    spark, configure, as_on_a_cluster, monkeypatch
):
    docs = documents(spark, make_edge_case_rows())
    model = train_ngram_model(docs.filter("source = 's1'"))
    broadcast_scores = score_texts(docs, model).collect()
    monkeypatch.setattr(ngram_model, "_SHUFFLED_PORTION_BYTES", 2000)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    assert_same_rows(score_texts(docs, model, max_broadcast_bytes=-1), broadcast_scores)


def test_multi_wave_scoring_cleans_up_intermediate_files(spark):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    docs = write_and_reload(documents(spark, make_edge_case_rows()), "documents")
    old_files = list_shuffle_files()
    old_names = set(list_names(spark, get_shared_folder(spark)))
    scored = score_texts(docs, train_ngram_model(docs), max_broadcast_bytes=-1, waves=2)
    new_names = set(list_names(spark, get_shared_folder(spark))) - old_names
    assert sorted(name.rpartition("-")[0] for name in new_names) == [
        "count-filter",
        "text-scores",
        "text-scores",
    ]

    # Spark deletes shuffle files asynchronously. Those from the two single-row training aggregations may remain.
    deadline = time.monotonic() + 10
    while (
        len({path.name.split("_")[1] for path in list_shuffle_files() - old_files}) > 2
    ):
        assert time.monotonic() < deadline
        time.sleep(0.1)
    assert scored.count() == docs.count()


def test_scoring_rejects_zero_waves(spark):
    docs = documents(spark, [])
    with pytest.raises(ValueError, match="wave"):
        score_texts(docs, train_ngram_model(docs), waves=0)


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_exact_model_with_and_without_broadcast(docs, rows, order):
    model = train_ngram_model(
        docs.filter("source IS DISTINCT FROM 's2'"), order, bits_per_entry=4096
    )
    exact_model = ExactModel([row[1] for row in rows if row[3] != "s2"], order)
    broadcast_scores = score_texts(docs, model, max_broadcast_bytes=2**30).collect()
    assert_same_rows(
        broadcast_scores, [(row[0], *exact_model.scores(row[1])) for row in rows]
    )
    assert_same_rows(score_texts(docs, model, max_broadcast_bytes=-1), broadcast_scores)


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, -1])
def test_model_trained_on_empty_corpus_returns_scores(spark, max_broadcast_bytes):
    model = train_ngram_model(documents(spark, []))
    scored = score_texts(
        documents(spark, [(1, "a b")]), model, max_broadcast_bytes=max_broadcast_bytes
    )
    assert_same_rows(scored, [(1, 3, 0, 0.0, 0.0)])


def test_sample_data_scores_match_exact_model_and_beat_held_out_baseline(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    exact_model = ExactModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], order=2
    )
    scored = queries.language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in scored) == sorted(texts)
    for row in scored:
        n_tokens, n_known, base_score, score = exact_model.scores(texts[row.doc_id])
        assert row[1:6] == (
            row.doc_id in held_out_ids,
            n_tokens,
            n_known,
            exact_model.tokens,
            pytest.approx(base_score),
        )
        assert row.score == pytest.approx(score, rel=0.03, abs=3)
    held_out_rows = [row for row in scored if row.held_out]
    assert sum(row.score for row in held_out_rows) > 0.95 * sum(
        row.base_score for row in held_out_rows
    )
