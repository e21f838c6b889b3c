"""DataFrame operations on landed ZIP archives: list members, decompress, validate and parse records.

Each archive is a row of `archive_id`, `source_name`, `file_name` and `landed_at`. Its bytes are either stored inline
in `content` or, if too large for a column value, referenced on shared storage by `path` and `length`.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    octet_length,
    size,
    struct,
    substr,
    substring_index,
    when,
    xxhash64,
)

from mastline.functions import headers
from mastline.functions.periods import PERIOD_COLUMN, with_period
from mastline.functions.text import nullify_tokens
from mastline.session import register_pickle_by_value
from mastline.sources import (
    batching,
    delimited,
    specs,
    storage,
    task_files,
    unzip,
    workbook,
)
from mastline.sources.batching import flat_map_columnar, flat_map_rows
from mastline.sources.specs import SOURCES, Source

register_pickle_by_value(
    batching, delimited, headers, specs, task_files, unzip, workbook
)

BLOCK_BYTES = 2**20
IDENTITY_COLUMNS = ["archive_id", "source_name", "file_name", "landed_at"]
IDENTITY_SCHEMA = (
    "archive_id bigint, source_name string, file_name string, landed_at timestamp_ntz"
)
IS_ACCEPTED = "status = 'accepted'"
IS_REJECTED = "status <> 'accepted'"
PARSE_ERROR_COLUMN = "_fault"

_BLOCK_METADATA_SCHEMA = f"""{IDENTITY_SCHEMA}, block int, header array<string>, columns array<string>, problem string,
    reason string"""
_MEMBER_SCHEMA = "archive_id bigint, ordinal int, member_name string, size_bytes bigint, sha256 string, is_data boolean"
_VALUE_SCHEMA = "archive_id bigint, source_name string, column_name string, early boolean, value string, copies bigint"
_BLOCKS_PER_ROW_GROUP = 16
_MAX_BLOCKS_COUNTED_LOCALLY = 4


def read_landing(
    spark: SparkSession, location: str, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Read archives from a landing location, either a folder of ZIP files or a Parquet table."""
    if _map_names_to_sources(sources).keys() & storage.list_names(spark, location):
        return read_zip_files(spark, location, sources)
    return spark.read.parquet(location)


def read_zip_files(
    spark: SparkSession, folder: str, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Recursively list the ZIP files in a folder as archive rows, including their `relative_path`.

    A file must either have its published name or be in a folder named after its source. Files are only
    listed here and are opened later by tasks, so they can be any size. The ID is a hash of the relative path,
    so, as with any cached download, an overwritten file is only reread on a refresh.
    """
    scan = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.[zZ][iI][pP]"
    )
    # The scan skips zero-byte files. They still need a validation result, so take them from Spark's file listing.
    all_paths = storage.create_literal_df(
        spark, ((storage.decode_uri(uri),) for uri in scan.inputFiles()), "path string"
    )
    relative_path = substr("path", lit(len(storage.qualify_path(spark, folder)) + 2))
    files = all_paths.join(scan, "path", "left").select(
        xxhash64(relative_path).alias("archive_id"),
        substring_index(relative_path, "/", 1).alias("source_name"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        "path",
        relative_path.alias("relative_path"),
        coalesce("length", lit(0)).alias("length"),
    )
    return files.replace(_map_names_to_sources(sources), subset="source_name")


def get_archive_size(archives: DataFrame) -> Column:
    """Return a column with each archive's compressed size in bytes."""
    return (
        col("length")
        if "path" in archives.columns
        else octet_length("content").cast("bigint")
    )


def filter_by_sources(rows: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Filter archives, blocks or validation results to the given sources."""
    return rows.filter(col("source_name").isin([source.name for source in sources]))


def value_by_source(
    sources: Sequence[Source], get_value: Callable[[Source], Column | int | list[str]]
) -> Column:
    """Build a column that selects a per-source value based on the row's `source_name`."""
    return coalesce(
        *(
            when(col("source_name") == source.name, lit(get_value(source)))
            for source in sources
        )
    )


def list_members(
    archives: DataFrame,
    extract_to: str | None = None,
    sources: Sequence[Source] = SOURCES,
) -> DataFrame:
    """List the members of each readable archive with their size, digest and `is_data` flag.

    If `extract_to` is set, evaluating the result also extracts each data member to `archive_id=<id>/` under it.
    """
    sources_by_name = {source.name: source for source in sources}
    folder = extract_to and storage.qualify_path(archives.sparkSession, extract_to)

    def list_archive_members(archive: dict) -> Iterator[dict]:
        for member in unzip.members(
            archive, sources_by_name.get(archive["source_name"]), folder
        ):
            yield member | {"archive_id": archive["archive_id"]}

    return flat_map_rows(
        _select_task_input(archives), list_archive_members, _MEMBER_SCHEMA
    )


def unpack(
    archives: DataFrame,
    sources: Sequence[Source] = SOURCES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Decompress each archive's data member into numbered `text` blocks, ending with a `problem` row on failure.

    Only decompression is limited to one task per archive. Shuffle or `spread` the blocks before parsing them.
    """
    return flat_map_rows(
        _select_task_input(archives),
        _make_decompressor(sources, block_bytes),
        f"{_BLOCK_METADATA_SCHEMA}, text binary",
    )


def spread(blocks: DataFrame, folder: str) -> DataFrame:
    """Stage blocks in small Parquet row groups so archives are decompressed once and can be read in parallel."""
    writer = blocks.write.option("parquet.block.row.count.limit", _BLOCKS_PER_ROW_GROUP)
    writer.parquet(folder, partitionBy="source_name")
    return blocks.sparkSession.read.schema(blocks.schema).parquet(folder)


def inspect(blocks: DataFrame) -> DataFrame:
    """Replace each block's text with a `records` count, or with a `problem` if parsing fails."""
    return flat_map_rows(
        blocks,
        lambda block: [unzip.counted(block)],
        f"{_BLOCK_METADATA_SCHEMA}, records bigint",
    )


def validate(
    inspected_blocks: DataFrame, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Return one validation result per archive: `status`, rejection `reason`, `record_count`, `header`, `columns`."""
    problem = when(isnotnull("problem"), struct("block", "problem", "reason"))
    archives = inspected_blocks.groupBy("archive_id").agg(
        *(
            F.max(name).alias(name)
            for name in (*IDENTITY_COLUMNS[1:], "header", "columns")
        ),
        F.sum("records").alias("records"),
        F.min(problem).alias("first"),
    )

    known_headers = value_by_source(sources, lambda source: list(source.known_headers))
    lacks_columns = size(array_intersect(known_headers, "columns")) < value_by_source(
        sources, lambda s: s.min_known_columns
    )
    missing_message = concat(
        lit("missing "), array_join(array_except(known_headers, "columns"), ", ")
    )
    lacks_records = col("records") < value_by_source(
        sources, lambda source: source.min_records
    )
    status = (
        when(isnotnull("first"), col("first.problem"))
        .when(lacks_columns, "missing_columns")
        .when(lacks_records, "empty")
        .otherwise("accepted")
    )
    reason = (
        when(col("status") == "missing_columns", missing_message)
        .when(col("status") == "empty", "there is no record after the header")
        .otherwise(col("first.reason"))
    )
    record_count = when(expr(IS_ACCEPTED), col("records"))
    return archives.withColumn("status", status).select(
        *IDENTITY_COLUMNS,
        "status",
        reason.alias("reason"),
        record_count.alias("record_count"),
        "header",
        "columns",
    )


def validate_archives(
    archives: DataFrame, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Validate archives without persisting their text.

    Shuffling a block costs more than parsing it, so the task that decompresses an archive counts the records in its
    first blocks locally. Only the remaining text of a large archive is shuffled to other tasks.
    """
    decompress = _make_decompressor(sources, BLOCK_BYTES)

    def decompress_and_count(archive: dict) -> Iterator[dict]:
        for block in decompress(archive):
            yield (
                unzip.counted(block)
                if block.get("block", 0) <= _MAX_BLOCKS_COUNTED_LOCALLY
                else block
            )

    blocks = flat_map_rows(
        _select_task_input(archives),
        decompress_and_count,
        f"{_BLOCK_METADATA_SCHEMA}, records bigint, text binary",
    )
    return validate(inspect(blocks.hint("rebalance")), sources)


def filter_accepted(rows: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Drop rows from rejected archives. Rejections are rare, so Spark usually broadcasts that side of the anti join."""
    return rows.join(
        validation_results.filter(IS_REJECTED).select("archive_id"),
        "archive_id",
        "left_anti",
    )


def stored_name(header: str) -> str:
    """Return an extra header's column name. Reserved names get a `_` suffix, which no normalised header has."""
    return (
        f"{header}_" if header in ("archive_id", "load_id", PERIOD_COLUMN) else header
    )


def parse_blocks(
    blocks: DataFrame, source: Source, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse one source's blocks into raw table rows, matching columns by header and replacing null tokens.

    A malformed block yields a single row with its block number and the reason in the `PARSE_ERROR_COLUMN` struct.
    A block that parses but lacks required columns yields no rows.
    """
    input_columns = [*source.known_headers, *extra_columns]
    output_columns = [*source.columns, *map(stored_name, extra_columns)]

    def parse_block(block: dict) -> Iterator[list]:
        try:
            parse_error, records = None, delimited.parse(
                block["text"], block["columns"]
            )
        except delimited.MalformedFile as error:
            parse_error, records = {
                "block": block["block"],
                "reason": str(error),
            }, pa.table({PARSE_ERROR_COLUMN: [None]})
        parsed_columns = set(records.column_names)
        nulls = pa.nulls(records.num_rows, pa.string())
        if (
            parse_error
            or len(parsed_columns.intersection(source.known_headers))
            >= source.min_known_columns
        ):
            yield [
                block["archive_id"],
                parse_error,
                *(
                    records[name] if name in parsed_columns else nulls
                    for name in input_columns
                ),
            ]

    fields = [
        f"archive_id bigint, {PARSE_ERROR_COLUMN} struct<block: int, reason: string>",
        *(f"`{name}` string" for name in output_columns),
    ]
    data_blocks = (
        filter_by_sources(blocks, [source])
        .filter("block > 0")
        .select("archive_id", "block", "columns", "text")
    )
    rows = flat_map_columnar(data_blocks, parse_block, ", ".join(fields))
    rows = rows.withColumns(nullify_tokens(output_columns, source.null_tokens))
    return with_period(rows) if source.is_monthly else rows


def table_rows(blocks: DataFrame, source: Source) -> DataFrame:
    """Run `parse_blocks` on already validated blocks and drop the parse error column."""
    return parse_blocks(blocks, source).drop(PARSE_ERROR_COLUMN)


def value_counts(blocks: DataFrame, sample_size: Column | int = 0) -> DataFrame:
    """Count the occurrences (`copies`) of each raw `value` per `column_name` in each accepted block.

    The first `sample_size` records of a block are counted separately and flagged as `early`.
    """

    def count_values(block: dict) -> Iterator[list]:
        records = delimited.parse(block["text"], block["columns"])
        split_index = max(block["early_records"], 0)
        for in_sample, part in (
            (True, records[:split_index]),
            (False, records[split_index:]),
        ):
            for name in part.column_names if part.num_rows else ():
                yield [
                    block["archive_id"],
                    block["source_name"],
                    name,
                    in_sample,
                    *part[name].value_counts().flatten(),
                ]

    data_blocks = blocks.filter("block > 0").select(
        "archive_id",
        "source_name",
        "columns",
        "text",
        lit(sample_size).alias("early_records"),
    )
    return flat_map_columnar(data_blocks, count_values, _VALUE_SCHEMA)


def _make_decompressor(
    sources: Sequence[Source], block_bytes: int
) -> Callable[[dict], Iterator[dict]]:
    sources_by_name = {source.name: source for source in sources}

    def decompress(archive: dict) -> Iterator[dict]:
        for block in unzip.text_blocks(
            archive, sources_by_name.get(archive["source_name"]), block_bytes
        ):
            yield block | {name: archive[name] for name in IDENTITY_COLUMNS}

    return decompress


def _map_names_to_sources(sources: Sequence[Source]) -> dict[str, str]:
    """Map the folder and file names expected in a landing folder to their source names."""
    return {
        entry: source.name
        for source in sources
        for entry in (source.name, source.published_as)
    }


def _select_task_input(archives: DataFrame) -> DataFrame:
    payload_columns = [name for name in ("content", "path") if name in archives.columns]
    return archives.select(*IDENTITY_COLUMNS, *payload_columns).withColumn(
        "landed_at", col("landed_at").cast("timestamp_ntz")
    )
