"""Score texts with a word n-gram model whose counts are stored in a log-frequency Bloom filter.

Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended. Every n-gram of every training
text is counted, without pruning. Unigram probabilities use add-one smoothing of the quantised counts. Each longer
context h uses the shorter context h' as a Dirichlet prior (MacKay and Peto):

    P(w | h) = (c(h w) + prior * P(w | h')) / (c(h) + prior)

An n-gram's count is capped at the counts of its prefix and suffix, which removes most of the filter's errors.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from mastline.llm.arrays import (
    find_run_offsets,
    lengths_to_offsets,
    sum_runs,
    splitmix64,
    sorted_distinct,
    to_list_array,
    iter_complete_groups,
)
from mastline.llm.count_filter import (
    SLICE_SCHEMA,
    CountFilter,
    build_slices,
    encode_by_slice,
    dequantize_counts,
    is_unigram,
    decode_keys,
)
from mastline.llm.texts import (
    SMALL_BATCH_CONF,
    compress_batch,
    decompressed,
    split_batches_by_bytes,
    split_words,
    hash_words,
)
from mastline.operators.relational import union_all
from mastline.session import default_settings
from mastline.sources.storage import scratch_folder, write_and_reload

_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_END_TOKEN = np.uint64(1)
_MIN_SLICES = 512
_TEXT_BYTES_PER_SLICE = 2**25
_KEYS_PER_FLUSH = 2**21
_CHUNK_BYTES = 2**19
_SHUFFLED_PORTION_BYTES = 2**22

# For queries whose results are materialised. Spark otherwise keeps shuffle files until the plan is garbage collected.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class NgramModel:
    """The filter as a materialised table of `slices`, with its size and total and distinct training token counts."""

    slices: DataFrame
    slice_count: int
    size_bytes: int
    order: int
    tokens: int
    distinct_tokens: int


def train_ngram_model(
    docs: DataFrame, order: int = 2, bits_per_entry: int = 12
) -> NgramModel:
    """Count the n-grams of up to `order` tokens in every `text` of `docs`. Twelve bits give about 1% false positives.

    Tasks pre-aggregate counts before the shuffle, so frequent words do not cause skew. Null and empty texts produce
    only the end token, duplicate rows are all counted, and empty input produces an empty model.
    """
    texts = docs.select("text")
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    slice_count = max(
        _MIN_SLICES, 2 ** (text_bytes * order // _TEXT_BYTES_PER_SLICE).bit_length()
    )

    def flush_counts(key_buffer: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys = np.concatenate(key_buffer)
        key_buffer.clear()
        keys.sort()
        runs = find_run_offsets(keys)
        rows = encode_by_slice(
            keys[runs[:-1]], slice_count, counts=np.diff(runs).astype(np.int32)
        )
        return iter(pa.table(rows).to_batches(len(rows) // 16 + 1))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_buffer = []
        for batch in split_batches_by_bytes(batches, _CHUNK_BYTES):
            key_buffer.append(_Ngrams(batch["text"], order).keys)
            if sum(map(len, key_buffer)) >= _KEYS_PER_FLUSH:
                yield from flush_counts(key_buffer)
        if key_buffer:
            yield from flush_counts(key_buffer)

    counts = texts.mapInArrow(
        count_ngrams, "slice bigint, codes array<int>, counts array<int>"
    )
    counts = counts.repartition("slice").sortWithinPartitions("slice")
    slices = counts.mapInArrow(
        lambda batches: build_slices(batches, slice_count, bits_per_entry), SLICE_SCHEMA
    )
    with default_settings(docs.sparkSession, SMALL_BATCH_CONF | _SHUFFLE_CLEANUP_CONF):
        slices = write_and_reload(slices, "count-filter")
    size_bytes, token_count, word_bytes = slices.selectExpr(
        "sum(length(bits) + 2L * length(words))", "sum(tokens)", "sum(length(words))"
    ).first()
    return NgramModel(
        slices,
        slice_count,
        size_bytes or 0,
        order,
        token_count or 0,
        (word_bytes or 0) // 8,
    )


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    prior: float = 500.0,
    max_broadcast_bytes: int = 2**28,
    waves: int = 3,
) -> DataFrame:
    """Compute the log10 probability of the full text, as `score`, for each row of `docs` (`doc_id`, `text`).

    `n_tokens` counts its tokens, `n_known` those seen in training, and `base_score` is the log10 probability under
    exact unigram counts with add-one smoothing. A filter of up to `max_broadcast_bytes` is broadcast. A larger one
    stays distributed and lookups are shuffled to it, with the same result. Lookups run in `waves` passes, with one on
    disk at a time: more waves need less scratch space, but each rereads the filter.

    Null and empty texts are scored as just the end token. Null ids and duplicate rows are preserved, other columns are
    dropped, and empty input produces empty output.
    """
    if waves < 1:
        raise ValueError("There must be at least one wave.")
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    scorer = _Scorer(model.order, prior, model.tokens + model.distinct_tokens + 1)
    if model.size_bytes <= max_broadcast_bytes:
        return _score_by_broadcast(texts, model, scorer)
    return _score_in_waves(texts, model, scorer, waves)


class _Ngrams:
    """The `keys` of the n-grams ending at each token in a batch of texts: all unigrams, then all bigrams, and so on.

    The end token also precedes each text, as the context for its first word.
    """

    def __init__(self, texts: pa.Array, order: int):
        words, offsets = split_words(texts)
        tokens = np.insert(hash_words(words) | 1, offsets[1:], _END_TOKEN)
        self.offsets = offsets + np.arange(len(offsets))
        positions = np.arange(len(tokens)) - np.repeat(
            self.offsets[:-1], np.diff(self.offsets)
        )
        self.exists = np.arange(order)[:, None] <= positions + 1

        keys = [tokens]
        for _ in range(1, order):
            keys.append(
                splitmix64(splitmix64(np.roll(keys[-1], 1)) + tokens) & ~_END_TOKEN
            )
        self.keys = np.stack(keys)[self.exists]


@dataclass(frozen=True)
class _Scorer:
    """Scores a batch of texts from the filter lookup results for its sorted, distinct n-gram keys."""

    order: int
    prior: float
    add_one_total: int

    def __call__(
        self, doc_ids: pa.Array, texts: pa.Array, lookup: Callable[[np.ndarray], tuple]
    ) -> pa.RecordBatch:
        ngrams = _Ngrams(texts, self.order)
        keys, inverse = np.unique(ngrams.keys, return_inverse=True)
        levels, exact_counts = lookup(keys)
        exact_counts = exact_counts[
            lengths_to_offsets(is_unigram(keys))[inverse[: ngrams.offsets[-1]]]
        ]
        counts = np.zeros(ngrams.exists.shape)
        counts[ngrams.exists] = dequantize_counts(levels)[inverse]

        probability = np.minimum((counts[0] + 1) / self.add_one_total, 1)
        for n in range(1, self.order):
            context_counts = np.roll(counts[n - 1], 1) * ngrams.exists[n]
            counts[n] = np.minimum(counts[n], np.minimum(context_counts, counts[n - 1]))
            probability = (counts[n] + self.prior * probability) / (
                context_counts + self.prior
            )
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": np.diff(ngrams.offsets),
                "n_known": sum_runs(exact_counts > 0, ngrams.offsets, np.int64),
                "base_score": sum_runs(
                    np.log10((exact_counts + 1) / self.add_one_total), ngrams.offsets
                ),
                "score": sum_runs(np.log10(probability), ngrams.offsets),
            }
        )


def _score_by_broadcast(
    texts: DataFrame, model: NgramModel, scorer: _Scorer
) -> DataFrame:
    full_filter = CountFilter.of(
        model.slices.orderBy("slice").toLocalIterator(), model.slice_count
    )
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(tuple(full_filter))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_filter = CountFilter(*broadcast_filter.value)
        for batch in split_batches_by_bytes(batches, _CHUNK_BYTES):
            yield scorer(batch["doc_id"], batch["text"], count_filter.answers)

    # Materialise the scores eagerly so that executors can release the broadcast filter.
    try:
        with default_settings(texts.sparkSession, SMALL_BATCH_CONF):
            return write_and_reload(
                texts.mapInArrow(score_batches, _SCORE_SCHEMA), "text-scores"
            )
    finally:
        broadcast_filter.unpersist()


def _score_in_waves(
    texts: DataFrame, model: NgramModel, scorer: _Scorer, waves: int
) -> DataFrame:
    """Write the texts as numbered, compressed chunks partitioned by wave, then score the waves sequentially."""
    spark = texts.sparkSession

    def compress_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _SHUFFLED_PORTION_BYTES):
            yield pa.record_batch({"texts": [compress_batch(batch)]})

    chunks = texts.mapInArrow(compress_chunks, "texts binary").withColumn(
        "portion", monotonically_increasing_id()
    )
    chunks = chunks.withColumn("wave", pmod(xxhash64("portion"), lit(waves)))
    settings = SMALL_BATCH_CONF | _SHUFFLE_CLEANUP_CONF
    with scratch_folder(spark, "text-portions") as folder, default_settings(
        spark, settings
    ):
        chunks.write.parquet(f"{folder}/portions", partitionBy="wave")
        chunks = spark.read.schema(chunks.schema).parquet(f"{folder}/portions")
        wave_dfs = (
            chunks.filter(col("wave") == wave).drop("wave") for wave in range(waves)
        )
        return union_all(
            [
                write_and_reload(_score_by_shuffle(df, model, scorer), "text-scores")
                for df in wave_dfs
            ]
        )


def _score_by_shuffle(
    chunks: DataFrame, model: NgramModel, scorer: _Scorer
) -> DataFrame:
    """Shuffle each chunk's distinct keys to the filter slices, then score the compressed chunks with the results."""
    order = model.order
    slice_count = model.slice_count

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, chunk in zip(
                batch["portion"], map(decompressed, batch["texts"])
            ):
                rows = encode_by_slice(
                    sorted_distinct(_Ngrams(chunk["text"], order).keys), slice_count
                )
                yield rows.append_column("portion", pa.repeat(chunk_id, len(rows)))

    def look_up_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_filter = CountFilter.of([], slice_count)
        for batch in batches:
            runs = find_run_offsets(batch["slice"].to_numpy())
            for rows in map(batch.slice, runs, np.diff(runs)):
                if not rows["portion"][0].is_valid:
                    count_filter = CountFilter.of(
                        rows.slice(0, 1).to_pylist(), slice_count
                    )
                    rows = rows.slice(1)
                keys, offsets = decode_keys(rows, slice_count)
                levels, exact_counts = count_filter.answers(keys)
                levels = to_list_array(levels, offsets)
                exact_counts = to_list_array(
                    exact_counts, lengths_to_offsets(is_unigram(keys))[offsets]
                )
                yield rows.select(["portion", "slice"]).append_column(
                    "levels", levels
                ).append_column("exact", exact_counts)

    def score_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in iter_complete_groups(batches, "portion"):
            runs = find_run_offsets(table["portion"].to_numpy())
            for rows in map(table.slice, runs, np.diff(runs)):
                chunk = decompressed(rows["texts"][0])
                lookup_results = tuple(
                    pc.list_flatten(rows[name]).to_numpy()
                    for name in ("levels", "exact")
                )
                yield scorer(chunk["doc_id"], chunk["text"], lambda _: lookup_results)

    requests = chunks.mapInArrow(
        build_requests, "slice bigint, codes array<int>, portion bigint"
    )
    # Nulls sort first, so each slice precedes its lookup requests and each chunk precedes its responses.
    lookup_input = (
        union_all([requests, model.slices])
        .repartition("slice")
        .sortWithinPartitions("slice", "portion")
    )
    responses = lookup_input.mapInArrow(
        look_up_counts,
        "portion bigint, slice bigint, levels array<tinyint>, exact array<bigint>",
    )
    scoring_input = (
        union_all([responses, chunks])
        .repartition("portion")
        .sortWithinPartitions("portion", "slice")
    )
    return scoring_input.mapInArrow(score_chunks, _SCORE_SCHEMA)
