"""Write, read, count and search a tokenized corpus stored as wavelet matrices, one compressed file per shard.

`shards/` contains self-contained, single-row zstd Parquet files, each with the shard's bit `planes`, `n_tokens`,
`doc_ids` and `doc_lengths`. Parquet is only a container format: it lets Spark commit the files on any storage, even
when tasks fail. `starts/` is written last and records each partition's global offset in the corpus.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from mastline.llm.arrays import (
    find_run_offsets,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
)
from mastline.llm.encoding import PieceEncoder
from mastline.llm.texts import SMALL_BATCH_CONF, split_batches_by_bytes
from mastline.llm.wavelet import WaveletMatrix, to_bit_planes
from mastline.session import default_settings

_SHARD_SCHEMA = "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, planes binary"
_PARTITION_OFFSETS_SCHEMA = "part int, part_start bigint"
_TOKENS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    shard_tokens: int = 2**23,
    task_bytes: int = 2**27,
) -> "TokenFiles":
    """Tokenize `docs` (`doc_id`, `text`), append `end_id` to each, and write to a new folder in ascending id order.

    `tokenizer` is a definition from `read_tokenizer`. Each task processes about `task_bytes` of text and closes a
    shard after the document that reaches `shard_tokens`, so documents never span shards. Null and empty texts produce
    only `end_id`. Null ids sort first, ties are broken by a hash of the text, and duplicate rows are all written.
    Other columns are ignored, and empty input produces a corpus with no shards.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    total_bytes = (
        texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 8)).first()[0] or 0
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // task_bytes
    )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, offset = [], 0
        for shard_index, documents in _encode_documents(
            batches, PieceEncoder(tokenizer), end_id, shard_tokens
        ):
            if buffer and shard_index > offset // shard_tokens:
                yield _build_shard_row(buffer, offset)
                buffer, offset = [], offset + sum(len(chunk.ids) for chunk in buffer)
            buffer.append(documents)
        if buffer:
            yield _build_shard_row(buffer, offset)

    # Salt duplicate rows with their source partition id. Unlike a row number, it is deterministic across task retries.
    sort_keys = ["doc_id", xxhash64("text")]
    partitioned_df = texts.withColumn(
        "origin", spark_partition_id()
    ).repartitionByRange(num_partitions, *sort_keys, "origin")
    sorted_df = partitioned_df.drop("origin").sortWithinPartitions(*sort_keys)
    shards = sorted_df.withColumn("part", spark_partition_id()).mapInArrow(
        build_shards, _SHARD_SCHEMA
    )
    writer = shards.write.option("maxRecordsPerFile", 1).option(
        "parquet.enable.dictionary", False
    )
    with default_settings(spark, SMALL_BATCH_CONF):
        writer.parquet(f"{folder}/shards", compression="zstd")

    partition_sizes = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{folder}/shards")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    partition_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/starts"
    )
    return TokenFiles(spark, folder)


@dataclass(frozen=True)
class _EncodedDocuments:
    """A chunk of consecutive encoded documents from one partition."""

    part: pa.Array
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


@dataclass(frozen=True)
class _Shard:
    """A loaded shard: its global offset, document ids, shard-relative document offsets and token wavelet matrix."""

    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    matrix: WaveletMatrix


class TokenFiles:
    """Reader for the completed output of `write_token_files`. Positions are zero-based, corpus-wide token offsets."""

    def __init__(self, spark: SparkSession, folder: str):
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
        partition_offsets = spark.read.schema(_PARTITION_OFFSETS_SCHEMA).parquet(
            f"{folder}/starts"
        )
        self._shards = shards.join(partition_offsets, "part").withColumn(
            "start", col("part_start") + col("offset")
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens`, and `ids` packed as little-endian uint32 values."""

        def read_documents(shard: _Shard) -> Iterator[dict]:
            token_ids = shard.matrix.decode()
            batch_offsets = find_run_offsets(
                shard.doc_offsets[:-1] // _TOKENS_PER_BATCH
            )
            for start, end in zip(batch_offsets, batch_offsets[1:]):
                offsets = shard.doc_offsets[start : end + 1]
                yield {
                    "doc_id": shard.doc_ids[start:end],
                    "start": shard.start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        token_ids[offsets[0] : offsets[-1]].astype("<u4"),
                        offsets - offsets[0],
                    ),
                }

        return _query_shards(
            self._shards,
            read_documents,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the `token_id` at each requested `position`, skipping positions that are out of range."""
        query_positions = np.unique(np.array(positions, np.int64))

        def read_tokens(shard: _Shard) -> Iterator[dict]:
            start, end = query_positions.searchsorted(
                [shard.start, shard.start + shard.matrix.length]
            )
            yield {
                "position": query_positions[start:end],
                "token_id": shard.matrix.access(
                    query_positions[start:end] - shard.start
                ),
            }

        return _query_shards(
            self._shards, read_tokens, "position bigint, token_id bigint"
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the `occurrences` of each requested `token_id`."""
        query_ids = np.unique(np.array(token_ids, np.int64))

        def count_occurrences(shard: _Shard) -> Iterator[dict]:
            yield {"token_id": query_ids, "occurrences": shard.matrix.count(query_ids)}

        shard_counts = _query_shards(
            self._shards, count_occurrences, "token_id bigint, occurrences bigint"
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every `position` of `token_id`, with its `doc_id` and `offset` within that document."""

        def find_occurrences(shard: _Shard) -> Iterator[dict]:
            for positions in shard.matrix.occurrences(token_id):
                doc_indices = (
                    shard.doc_offsets.searchsorted(positions, side="right") - 1
                )
                yield {
                    "position": shard.start + positions,
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "offset": positions - shard.doc_offsets[doc_indices],
                }

        return _query_shards(
            self._shards,
            find_occurrences,
            "position bigint, doc_id bigint, offset bigint",
        )


def _encode_documents(
    batches: Iterable[pa.RecordBatch],
    encoder: PieceEncoder,
    end_id: int,
    shard_tokens: int,
) -> Iterator[tuple[int, _EncodedDocuments]]:
    """Yield (shard index, encoded documents) for runs of documents starting in the same block of `shard_tokens`."""
    token_offset = 0
    for batch in split_batches_by_bytes(batches, 2**22):
        token_ids, offsets = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        token_ids = token_ids.astype(np.min_scalar_type(token_ids.max()))
        shard_indices = (token_offset + offsets[:-1]) // shard_tokens
        run_offsets = find_run_offsets(shard_indices)
        for start, end in zip(run_offsets, run_offsets[1:]):
            # Use `take` to copy the values; a zero-copy slice would keep the batch's texts in memory.
            part = batch["part"].take([0])
            doc_ids = batch["doc_id"].take(np.arange(start, end))
            lengths = np.diff(offsets[start : end + 1])
            yield shard_indices[start], _EncodedDocuments(
                part, doc_ids, lengths, token_ids[offsets[start] : offsets[end]]
            )
        token_offset += len(token_ids)


def _build_shard_row(chunks: list[_EncodedDocuments], offset: int) -> pa.RecordBatch:
    planes = to_bit_planes(np.concatenate([chunk.ids for chunk in chunks]))
    lengths = np.concatenate([chunk.lengths for chunk in chunks])
    return pa.record_batch(
        {
            "part": chunks[0].part,
            "offset": [offset],
            "n_tokens": [lengths.sum()],
            "doc_ids": to_list_array(
                pa.concat_arrays([chunk.doc_ids for chunk in chunks]), [0, len(lengths)]
            ),
            "doc_lengths": to_list_array(lengths, [0, len(lengths)]),
            "planes": to_binary_array(planes, [0, len(planes)]),
        }
    )


def _query_shards(
    shards: DataFrame, query: Callable[[_Shard], Iterable[dict]], schema: str
) -> DataFrame:
    def query_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, planes in zip(*batch.columns):
                offsets = lengths_to_offsets(lengths.values.to_numpy())
                matrix = WaveletMatrix(planes.as_buffer(), int(offsets[-1]))
                yield from map(
                    pa.record_batch,
                    query(_Shard(start.as_py(), doc_ids.values, offsets, matrix)),
                )

    return shards.select("start", "doc_ids", "doc_lengths", "planes").mapInArrow(
        query_batches, schema
    )
