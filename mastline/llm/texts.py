"""Word tokenization of text columns within a task, in batches of a few megabytes. Nulls are treated as empty."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from mastline.llm.arrays import lengths_to_offsets

# For jobs with memory-intensive tasks. Spark's default Arrow batches of text would be eight times as large.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

_ASCII_SYMBOLS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_CJK_OR_NON_ASCII_SYMBOL_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\pL\pN\pM]"
)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most `max_bytes` of `text`. A text over the limit gets its own batch."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                offsets.searchsorted(offsets[start] + max_bytes, side="right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def compress_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch as a zstd-compressed Arrow IPC stream. Prose shrinks to about a third of its size."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def decompressed(value: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a batch produced by `compress_batch`."""
    return pa.ipc.open_stream(
        value.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their byte offsets."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8(content: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Offsets must fall on character boundaries."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase ASCII letters and split on ASCII whitespace, returning the words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercase alphanumeric terms and per-text offsets. Each ideograph or kana is a separate term."""
    texts = pc.replace_substring_regex(texts, _CJK_OR_NON_ASCII_SYMBOL_PATTERN, r" \1 ")
    content, offsets = utf8_bytes(pc.utf8_lower(texts))
    return split_words(
        from_utf8(content.tobytes().translate(_ASCII_SYMBOLS_TO_SPACES), offsets)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )[encoded.indices.to_numpy()]
