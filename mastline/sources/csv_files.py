"""Parallel reader for folders of extracted CSV files of any size, with support for multiline values.

A line either starts a record or continues a quoted field, depending on all the preceding text. Each task therefore
scans one byte range under both quote states and reports where the last record would end in each. Chaining these
results from the start of the file gives the actual record boundaries, and the resulting splits are parsed in parallel.
"""

import io
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import StructType

from mastline.functions.headers import column_names
from mastline.functions.text import INFERRED_TYPES, type_rank, nullify_tokens
from mastline.session import register_pickle_by_value
from mastline.sources import batching, delimited, task_files
from mastline.sources.batching import flat_map_columnar, flat_map_rows
from mastline.sources.storage import write_and_reload

register_pickle_by_value(batching, delimited, task_files)

_BLOCK_BYTES = 2**20
_HEADER_BYTES = 2**14

# Computes each file's record-aligned split offsets. A range's `ends` holds the end offset of its last record (or null)
# for two cases: the range starts outside quotes, or it starts inside them.
_SPLIT_OFFSETS_EXPR = """aggregate(
    sort_array(collect_list(struct(stop, ends))),
    named_struct('quoted', false, 'cuts', array(0L)),
    (so_far, lines) -> named_struct(
        'quoted', NOT lines.ends[int(so_far.quoted)] <=> lines.stop,
        'cuts', so_far.cuts || array(coalesce(lines.ends[int(so_far.quoted)], 0L))),
    so_far -> array_distinct(so_far.cuts || array(length)))"""


def read_csv(
    spark: SparkSession,
    location: str,
    schema: str | StructType | None = None,
    null_tokens: Sequence[str] = ("",),
    separator: str = ";",
    inference_sample: int | None = None,
    task_bytes: int = 2**26,
) -> DataFrame:
    """Read UTF-8 files with a common header into a typed DataFrame, normalising column names and null tokens.

    `schema` specifies types by normalised name; columns it omits remain strings. Without a schema, types are inferred
    from all records, or from `inference_sample` records if set. The read fails on a mismatched header, a record with
    the wrong field count or a value that cannot be cast. Each task parses about `task_bytes`.
    """
    if len(separator.encode()) != 1 or separator in '"\r\n':
        raise ValueError(
            "the separator must be one ASCII character, and no quote or line break"
        )
    files = (
        spark.read.load(location, "binaryFile")
        .filter("length > 0")
        .select("path", "length")
    )
    file_count, total_bytes = files.agg(count("*"), F.sum("length")).first()
    if not file_count:
        raise ValueError(f"{location} holds no header")
    num_partitions = max(
        min(file_count, spark.sparkContext.defaultParallelism),
        total_bytes // task_bytes,
    )
    names = _read_common_header(files, separator)
    splits = write_and_reload(
        _compute_splits(files, separator, task_bytes, num_partitions), "csv-pieces"
    )
    raw_df = _parse_splits(
        splits.repartitionByRange(num_partitions, "path", "start"), names, separator
    )
    raw_df = raw_df.withColumns(nullify_tokens(names, null_tokens))

    if schema is None:
        types = infer_types(
            raw_df if inference_sample is None else raw_df.limit(inference_sample)
        )
    else:
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        require_columns(raw_df, declared_schema.names)
        types = {field.name: field.dataType.simpleString() for field in declared_schema}
    return raw_df.withColumns(
        {
            name: _cast_or_raise(name, dtype)
            for name, dtype in types.items()
            if dtype != "string"
        }
    )


def infer_types(sample: DataFrame) -> dict[str, str]:
    """Infer the narrowest type (bigint, double or string) that fits all values of each string column."""
    ranks = sample.agg(
        *(F.max(type_rank(col(name))).alias(name) for name in sample.columns)
    ).first()
    return {
        name: "string" if rank is None else INFERRED_TYPES[rank]
        for name, rank in ranks.asDict().items()
    }


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Raise a ValueError listing any required columns that are missing from the DataFrame."""
    if missing := [name for name in names if name not in df.columns]:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def _read_common_header(files: DataFrame, separator: str) -> list[str]:
    """Check that all files have identical headers and return the normalised column names."""

    def read_header(file: dict) -> Iterator[dict]:
        with task_files.open_file(file["path"]) as stream:
            yield file | {
                "header": delimited.read_blocks(stream, _HEADER_BYTES, separator)[0]
            }

    header_with_path = struct("header", "path")
    headers = flat_map_rows(files, read_header, "path string, header array<string>")
    min_row, max_row = headers.agg(
        F.min(header_with_path), F.max(header_with_path)
    ).first()
    if min_row.header != max_row.header:
        raise ValueError(
            f"a header does not conform: {min_row.path} has {min_row.header}, {max_row.path} has {max_row.header}"
        )
    return column_names(min_row.header)


def _compute_splits(
    files: DataFrame, separator: str, task_bytes: int, num_partitions: int
) -> DataFrame:
    """Return each file's record-aligned splits as rows of `path`, `start` and `stop`."""

    def find_candidate_boundaries(byte_range: dict) -> Iterator[dict]:
        with io.BufferedReader(
            task_files.open_file(byte_range["path"]), _HEADER_BYTES
        ) as stream:
            if byte_range["start"]:
                stream.seek(byte_range["start"] - 1)
                stream.readline(task_bytes + 1)
            start = stream.tell()
            if start >= min(byte_range["start"] + task_bytes, byte_range["length"]):
                return
            text = (
                stream.read(byte_range["start"] + task_bytes - start - 1)
                + stream.readline()
            )
        ends = (
            delimited.find_last_record_end(text, separator),
            delimited.find_last_record_end(b'"' + text, separator) - 1,
        )
        yield byte_range | {
            "stop": start + len(text),
            "ends": [start + end if end > 0 else None for end in ends],
        }

    byte_ranges = files.withColumn(
        "start", explode(expr(f"sequence(0L, length - 1, {task_bytes}L)"))
    )
    schema = "path string, length bigint, stop bigint, ends array<bigint>"
    boundaries_by_file = flat_map_rows(
        byte_ranges.repartition(num_partitions), find_candidate_boundaries, schema
    ).groupBy("path", "length")
    splits_expr = "inline(transform(slice(cuts, 2, size(cuts)), (stop, i) -> named_struct('start', cuts[i], 'stop', stop)))"
    return boundaries_by_file.agg(expr(_SPLIT_OFFSETS_EXPR).alias("cuts")).selectExpr(
        "path", splits_expr
    )


def _parse_splits(splits: DataFrame, names: Sequence[str], separator: str) -> DataFrame:
    def parse_split(split: dict) -> Iterator[list]:
        try:
            with task_files.open_file(split["path"]) as file:
                stream = file.get_stream(split["start"], split["stop"] - split["start"])
                if split["start"]:
                    blocks = delimited.cut(stream, _BLOCK_BYTES, separator)
                else:
                    _, blocks = delimited.read_blocks(stream, _BLOCK_BYTES, separator)
                for block in filter(None, blocks):
                    yield delimited.parse(block, names, separator, strict=True).columns
        except (delimited.MalformedFile, delimited.RecordTooLong) as error:
            raise type(error)(f"{split['path']}: {error}") from None

    return flat_map_columnar(
        splits, parse_split, ", ".join(f"`{name}` string" for name in names)
    )


def _cast_or_raise(name: str, dtype: str) -> Column:
    cast_error = raise_error(concat(lit(f"{name} is not a valid {dtype}: "), name))
    return when(isnotnull(name), coalesce(col(name).try_cast(dtype), cast_error))
