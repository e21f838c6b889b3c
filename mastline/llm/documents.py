"""Helpers for joining operator results back to their source documents.

Operators work on narrow rows and join back to the wide rows once, at the end. Until then, a document is identified by
its `key`: its id and a hash of its text. This distinguishes rows with null or duplicate ids unless their texts match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    equal_null,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def document_key() -> Column:
    """Build the join `key` from `doc_id` and `text`. It is never null, so equal keys join even with a null id."""
    return struct("doc_id", xxhash64("text")).cast(KEY_TYPE).alias("key")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack each document into `key` and `row` structs to avoid name collisions. Unpack with `select("row.*")`."""
    return docs.select(document_key(), struct("*").alias("row"))


def is_in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids are in no fold."""
    return equal_null(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds, lit(fold)
    )


def uniform(*seeds: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on `seeds`, so task retries are deterministic."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(2**53)
