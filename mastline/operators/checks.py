"""Data quality checks: definitions, failure counts computed in one pass per table, and failure reports."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from mastline.operators.relational import union_all

NOT_NULL = "not_null"
UNIQUE = "unique"
LATEST_PERIOD = "latest_period_matches_source"

# Optional weight column: the number of original rows that each row represents.
OCCURRENCES_COLUMN = "_copies"


@dataclass(frozen=True)
class Check:
    """An assertion about a column. `source` is the table whose latest period the column must match."""

    kind: str
    column: str
    source: str | None = None


class Metric(NamedTuple):
    """An integer SQL aggregate over a table's rows or distinct `per` values. It may use `OCCURRENCES_COLUMN`."""

    table: str
    aggregate: str
    per: str | None = None


def row_count(table: str, condition: str = "true") -> Metric:
    """Build a metric that counts the rows matching the condition."""
    return Metric(
        table, f"coalesce(sum({OCCURRENCES_COLUMN}) FILTER (WHERE {condition}), 0)"
    )


def not_null(*columns: str) -> tuple[Check, ...]:
    return tuple(Check(NOT_NULL, column) for column in columns)


def get_required_metrics(table: str, check: Check) -> list[Metric]:
    """Return the metrics needed to evaluate a check."""
    if check.kind == NOT_NULL:
        return [row_count(table, f"{check.column} IS NULL")]
    if check.kind == UNIQUE:
        return [
            Metric(
                table,
                f"count_if({check.column} IS NOT NULL AND {OCCURRENCES_COLUMN} > 1)",
                per=check.column,
            )
        ]
    if check.kind == LATEST_PERIOD:
        return [
            Metric(name, f"coalesce(max({check.column}), -1)")
            for name in (table, check.source)
        ]
    raise ValueError(f"unknown kind of check: {check.kind}")


def count_failures(
    table: str, check: Check, metric_values: Mapping[Metric, int]
) -> int:
    """Return the number of null rows or duplicate keys that fail a check, or 1 if the latest periods differ."""
    values = [metric_values[metric] for metric in get_required_metrics(table, check)]
    return int(values[0] != values[1]) if check.kind == LATEST_PERIOD else values[0]


def compute_metrics(
    tables: Mapping[str, DataFrame], metrics: Iterable[Metric]
) -> dict[Metric, int]:
    """Compute all metrics in one query. Metrics with the same table and `per` column share a scan."""
    metrics_by_scan = defaultdict(list)
    for metric in dict.fromkeys(metrics):
        metrics_by_scan[metric.table, metric.per].append(metric)
    if not metrics_by_scan:
        return {}

    metric_dfs = []
    for scan_id, ((table, per), scan_metrics) in enumerate(metrics_by_scan.items()):
        df = _with_occurrences(tables[table])
        df = (
            df.groupBy(per).agg(F.sum(OCCURRENCES_COLUMN).alias(OCCURRENCES_COLUMN))
            if per
            else df
        )
        values = array(*(expr(metric.aggregate) for metric in scan_metrics)).cast(
            "array<bigint>"
        )
        metric_dfs.append(df.agg(lit(scan_id).alias("number"), values.alias("values")))
    values_by_scan = dict(union_all(metric_dfs).collect())
    return {
        metric: value
        for scan_id, scan_metrics in enumerate(metrics_by_scan.values())
        for metric, value in zip(scan_metrics, values_by_scan[scan_id], strict=True)
    }


def summarize_nulls(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[Column]
) -> DataFrame:
    """Count nulls as `failing_rows` per `column_name` and combination of `group_by` values, in one scan."""
    failing_df = _with_occurrences(df).filter(
        " OR ".join(f"{column} IS NULL" for column in columns)
    )
    null_columns = array_compact(
        array(*(when(isnull(column), column) for column in columns))
    )
    exploded = failing_df.select(
        explode(null_columns).alias("column_name"), *group_by, OCCURRENCES_COLUMN
    )
    return exploded.groupBy(*exploded.columns[:-1]).agg(
        F.sum(OCCURRENCES_COLUMN).alias("failing_rows")
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated non-null key with its `occurrences` and `distinct_rows` counts."""
    row_counts = (
        df.filter(isnotnull(key)).groupBy(*df.columns).agg(count("*").alias("copies"))
    )
    key_counts = row_counts.groupBy(key).agg(
        F.sum("copies").alias("occurrences"), count("*").alias("distinct_rows")
    )
    return key_counts.filter("occurrences > 1")


def compare_latest_periods(
    model: DataFrame, source: DataFrame, column: str
) -> DataFrame:
    """Return one row of `model_max`, `source_max` and `passed`. Passes if both inputs are empty, but not just one."""
    periods = union_all(
        [
            model.select(col(column).alias("in_model")),
            source.select(col(column).alias("in_source")),
        ]
    )
    maxima = periods.agg(
        F.max("in_model").alias("model_max"), F.max("in_source").alias("source_max")
    )
    return maxima.withColumn(
        "passed", coalesce("model_max", lit(-1)) == coalesce("source_max", lit(-1))
    )


def _with_occurrences(df: DataFrame) -> DataFrame:
    return (
        df
        if OCCURRENCES_COLUMN in df.columns
        else df.selectExpr("*", f"1 AS {OCCURRENCES_COLUMN}")
    )
