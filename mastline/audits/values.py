"""Audits for parse failures and conflicting raw values."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    greatest,
    size,
    sort_array,
    when,
)

from mastline.functions import sql
from mastline.operators.relational import stack_columns
from mastline.plans.entities import READING_KEY, REPORT_KEY, parse_indicators
from mastline.rules import INDICATORS
from mastline.sources import specs
from mastline.sources.storage import write_and_reload

# Columns that are parsed leniently: invalid values silently become null.
LENIENT_COLUMN_PARSERS = {
    specs.INDICATORS: {
        "resultado": sql.parse_result,
        "numero_de_medidas": sql.parse_count,
        "numero_de_coletores": sql.parse_count,
    },
    specs.AREA_CODES: {"dt_inicio_vigencia_cn": sql.parse_date},
    specs.STATIONS: {"data_licenciamento": sql.parse_date},
}


def find_parse_failures(
    raw: DataFrame, parsers: Mapping[str, Callable[[str], str]]
) -> DataFrame:
    """Return each column's distinct values that parse to null, with row counts. Each value is parsed only once."""
    unpivoted = stack_columns(
        {name: col(name).cast("string") for name in parsers}, "column_name", "raw_value"
    )
    parse_failed = coalesce(
        *(
            when(col("column_name") == name, expr(parse("raw_value")).isNull())
            for name, parse in parsers.items()
        )
    )
    # Keep the check inside the aggregation; as a filter it would be pushed down and evaluated on every raw row.
    return (
        raw.select(unpivoted)
        .filter("raw_value IS NOT NULL")
        .groupBy("column_name", "raw_value")
        .agg(when(parse_failed, count("*")).alias("row_count"))
        .filter("row_count > 0")
    )


def find_station_conflicts(licences: DataFrame) -> DataFrame:
    """Find station numbers registered under multiple municipality codes or carriers, and list both.

    Rows are deduplicated before the lists are collected, so memory per station number is bounded by its output row.
    """
    codes, carriers = (
        sort_array(collect_set(name)) for name in ("codigo_ibge", "prestadora")
    )
    return (
        licences.filter("numero_estacao IS NOT NULL")
        .select("numero_estacao", "codigo_ibge", "prestadora")
        .distinct()
        .groupBy("numero_estacao")
        .agg(
            size(codes).cast("bigint").alias("code_count"),
            size(carriers).cast("bigint").alias("carrier_count"),
            array_join(codes.cast("array<string>"), "|").alias("codes"),
            array_join(carriers, "|").alias("carriers"),
        )
        .filter("code_count > 1 OR carrier_count > 1")
    )


def find_indicator_conflicts(raw: DataFrame) -> DataFrame:
    """Find readings reported with conflicting results. Staging resolves these by keeping the maximum.

    A cheap first pass finds the reports that contain a conflict. Exact counts are computed only for their rows.
    """
    parsed = parse_indicators(raw)
    indicator_values = (
        when(col("indicador") == indicator, col("valor")) for indicator in INDICATORS
    )
    has_conflict = greatest(
        *(F.min(value) < F.max(value) for value in indicator_values)
    )
    conflicting_reports = write_and_reload(
        parsed.groupBy(REPORT_KEY)
        .agg(has_conflict.alias("disagrees"))
        .filter("disagrees"),
        "conflicts",
    )
    return (
        parsed.join(conflicting_reports, REPORT_KEY, "left_semi")
        # Without this hint, the aggregate would reuse the join's partitioning and Spark could not split a skewed key.
        .hint("rebalance")
        .groupBy(READING_KEY)
        .agg(
            count("valor").alias("row_count"),
            count_distinct("valor").alias("distinct_values"),
            F.min("valor").alias("lowest"),
            F.max("valor").alias("highest"),
        )
        .filter("distinct_values > 1")
    )
