"""Audits of landed files: headers, schema drift, version diffs, column types and null tokens.

`blocks` and `validation_results` are the outputs of `unpack` and `validate` in `mastline.sources.archives`. Blocks are
read twice, so pass them through `spread` first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    md5,
    nullifzero,
    posexplode,
    to_json,
    when,
)

from mastline.functions.text import INFERRED_TYPES, type_rank
from mastline.operators.ordering import with_previous_row
from mastline.operators.relational import join_dimension, stack_columns, union_all
from mastline.sources import archives
from mastline.sources.archives import (
    IS_ACCEPTED,
    filter_accepted,
    filter_by_sources,
    value_by_source,
)
from mastline.sources.specs import CSV_SOURCES, FACT_SOURCES, Source
from mastline.sources.storage import write_and_reload


def build_header_mapping(validation_results: DataFrame) -> DataFrame:
    """Map each header field of every accepted archive to its normalized column name."""
    index = col("place")
    return (
        validation_results.filter(IS_ACCEPTED)
        .select("archive_id", "columns", posexplode("header").alias("place", "header"))
        .select(
            "archive_id",
            (index + 1).alias("position"),
            "header",
            col("columns")[index].alias("column_name"),
        )
    )


def detect_schema_drift(validation_results: DataFrame) -> DataFrame:
    """Detect columns added, removed or moved between consecutive accepted archives of each source."""
    schemas = validation_results.filter(IS_ACCEPTED).select(
        "source_name", "landed_at", "archive_id", "columns"
    )
    old_position, new_position = (
        nullifzero(array_position(columns, col("column_name"))).cast("int")
        for columns in ("previous.columns", "columns")
    )
    return (
        with_previous_row(schemas, ["source_name"], ["landed_at", "archive_id"])
        .filter("previous.columns <> columns")
        .withColumn("column_name", explode(array_union("previous.columns", "columns")))
        .filter(~old_position.eqNullSafe(new_position))
        .select(
            "source_name",
            "archive_id",
            col("previous.archive_id").alias("previous_archive_id"),
            "column_name",
            when(old_position.isNull(), "added")
            .when(new_position.isNull(), "removed")
            .otherwise("moved")
            .alias("change"),
            old_position.alias("old_position"),
            new_position.alias("new_position"),
        )
    )


def diff_file_versions(
    validation_results: DataFrame, records: DataFrame, source: Source
) -> DataFrame:
    """Count the records `kept`, `added` and `removed` between consecutive versions of each file.

    `records` is the source's raw table. Records are compared on its known columns, ignoring order and counting
    duplicates.
    """
    file_keys = ["source_name", "file_name"]
    versions = (
        filter_by_sources(validation_results, [source])
        .filter(IS_ACCEPTED)
        .select(archives.IDENTITY_COLUMNS)
    )
    version_pairs = (
        with_previous_row(versions, file_keys, ["landed_at", "archive_id"])
        .filter("previous IS NOT NULL")
        .select(
            *file_keys,
            "archive_id",
            col("previous.archive_id").alias("previous_archive_id")
        )
    )
    unpivot_expr = stack_columns(
        {"old": "previous_archive_id", "new": "archive_id"}, "side", "version_id"
    )
    version_lookup = version_pairs.select("archive_id", unpivot_expr)
    row_hash = md5(to_json(array(*source.columns)))
    old_count, new_count = col("old"), col("new")
    unchanged_count = least(old_count, new_count)
    diff_counts = (
        join_dimension(
            records.withColumnRenamed("archive_id", "version_id"),
            version_lookup,
            "version_id",
        )
        .groupBy("archive_id", row_hash)
        .agg(*(count_if(col("side") == side).alias(side) for side in ("old", "new")))
        .groupBy("archive_id")
        .agg(
            F.sum(unchanged_count).alias("kept"),
            F.sum(new_count - unchanged_count).alias("added"),
            F.sum(old_count - unchanged_count).alias("removed"),
        )
    )
    return version_pairs.join(diff_counts, "archive_id", "left").fillna(
        0, ["kept", "added", "removed"]
    )


def infer_column_types(
    blocks: DataFrame, sources: Sequence[Source] = FACT_SOURCES
) -> DataFrame:
    """Infer each column's type from a file's leading records and count type mismatches in the remaining records.

    A record's position in its file is its position in its block plus the block's offset, so no single task
    has to assign row numbers to a whole file.
    """
    blocks = filter_by_sources(blocks, sources)
    inspected_blocks = write_and_reload(archives.inspect(blocks), "inspected")
    accepted_blocks = filter_accepted(
        inspected_blocks, archives.validate(inspected_blocks, sources)
    )

    block_offset = F.sum("records").over(
        Window.partitionBy("archive_id").orderBy("block")
    ) - col("records")
    remaining_sample_size = (
        value_by_source(sources, lambda source: source.inference_sample) - block_offset
    )
    blocks_with_limits = blocks.join(
        accepted_blocks.select(
            "archive_id", "block", remaining_sample_size.alias("room")
        ),
        ["archive_id", "block"],
    )

    column_keys = ["archive_id", "column_name"]
    rank = col("rank")
    value_count = col("copies")
    is_sampled = col("early")
    type_counts = (
        archives.value_counts(blocks_with_limits, col("room"))
        .filter(~_is_null_token(sources))
        .groupBy(*column_keys, is_sampled, type_rank(col("value")).alias("rank"))
        .agg(F.sum(value_count).alias("copies"))
    )
    all_columns = accepted_blocks.filter("block = 0").select(
        "archive_id", explode("columns").alias("column_name")
    )
    max_sampled_rank = F.max(when(is_sampled, rank)).over(
        Window.partitionBy(column_keys)
    )
    return (
        union_all([type_counts, all_columns])
        .withColumn(
            "inferred", coalesce(max_sampled_rank, lit(INFERRED_TYPES.index("string")))
        )
        .groupBy(column_keys)
        .agg(
            lit(list(INFERRED_TYPES))[F.max("inferred")].alias("inferred_type"),
            F.sum(when(is_sampled, value_count).otherwise(0)).alias("sampled_values"),
            F.sum(when(rank > col("inferred"), value_count).otherwise(0)).alias(
                "later_misfits"
            ),
        )
    )


def null_tokens(
    blocks: DataFrame, sources: Sequence[Source] = CSV_SOURCES
) -> DataFrame:
    """Count the occurrences of each null token per column, and the accepted archives that contain it."""
    blocks = filter_by_sources(blocks, sources)
    validation_results = write_and_reload(
        archives.validate(archives.inspect(blocks), sources), "verdicts"
    )
    return (
        archives.value_counts(filter_accepted(blocks, validation_results))
        .filter(_is_null_token(sources))
        .groupBy("source_name", "column_name", col("value").alias("token"))
        .agg(
            F.sum("copies").alias("field_count"),
            count_distinct("archive_id").alias("archive_count"),
        )
    )


def _is_null_token(sources: Sequence[Source]) -> Column:
    return value_by_source(
        sources, lambda source: col("value").isin(*source.null_tokens)
    )
