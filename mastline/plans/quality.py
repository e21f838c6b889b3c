"""Run the models' data quality checks and find the records that fail them."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from mastline.operators import checks
from mastline.operators.checks import Metric
from mastline.operators.relational import union_with_labels, union_all
from mastline.plans.models import INDICATORS, MARTS, MODELS, STAGING, STATIONS, Model
from mastline.session import run_concurrently
from mastline.sources.storage import create_literal_df, write_and_reload

log = logging.getLogger(__name__)


class CheckResult(NamedTuple):
    model: str
    column_name: str
    check_name: str
    failures: int
    passed: bool


@dataclass(frozen=True)
class QualityReport:
    """Check results, row counts and any control totals for the checked models."""

    results: tuple[CheckResult, ...]
    row_counts: Mapping[str, int]
    control_totals: Mapping[str, int]

    @property
    def passed(self) -> bool:
        return all(result.passed for result in self.results)

    def failed_checks(self, model: Model) -> int:
        return sum(
            not result.passed for result in self.results if result.model == model.name
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = "model string, column_name string, check_name string, failures bigint, passed boolean"
        return create_literal_df(spark, self.results, schema)

    def __add__(self, other: "QualityReport") -> "QualityReport":
        return QualityReport(
            self.results + other.results,
            {**self.row_counts, **other.row_counts},
            {**self.control_totals, **other.control_totals},
        )


def outlines(staged_dfs: Mapping[Model, DataFrame]) -> dict[str, DataFrame]:
    """Return a reduced DataFrame per model name that gives the same check results, scanning each table once.

    No check reads a count or an indicator value, so the staged facts are reduced to their key columns and to null
    markers for station number and generation. The marts are then derived from these reduced tables.
    """

    def materialize_check_input(model: Model) -> DataFrame:
        df = staged_dfs[model]
        if model is STATIONS:
            null_markers = (
                expr(f"nvl2({name}, '', NULL) AS {name}")
                for name in ("numero_estacao", "geracao")
            )
            df = df.groupBy("codigo_ibge", "prestadora", *null_markers).agg(
                count("*").alias(checks.OCCURRENCES_COLUMN)
            )
        if model is INDICATORS:
            checked_columns = [check.column for check in model.checks]
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in df.dtypes
                if name not in checked_columns
            )
            return write_and_reload(df.select(checked_columns), model.name).selectExpr(
                "*", *null_exprs
            )
        return write_and_reload(df, model.name)

    tables = dict(
        zip(
            STAGING,
            run_concurrently(
                staged_dfs[STATIONS].sparkSession, materialize_check_input, STAGING
            ),
        )
    )
    tables |= {
        mart: mart.apply(*(tables[source] for source in mart.inputs)) for mart in MARTS
    }
    return {model.name: df for model, df in tables.items()}


def run_checks(
    tables: Mapping[str, DataFrame],
    models: Sequence[Model] = MODELS,
    with_totals: bool = False,
) -> QualityReport:
    """Run all model checks in one Spark query over `tables`, keyed by model name. Failed checks do not raise.

    Control totals reuse the same scans, but read columns that would otherwise be pruned.
    """
    model_checks = [(model.name, check) for model in models for check in model.checks]
    row_count_metrics = {model.name: checks.row_count(model.name) for model in models}
    models_with_totals = [
        model for model in models if with_totals and model.control_total
    ]
    total_metrics = {
        model.name: Metric(model.name, model.control_total)
        for model in models_with_totals
    }
    check_metrics = [
        metric
        for name, check in model_checks
        for metric in checks.get_required_metrics(name, check)
    ]
    metric_values = checks.compute_metrics(
        tables, [*check_metrics, *row_count_metrics.values(), *total_metrics.values()]
    )

    results = []
    for name, check in model_checks:
        failures = checks.count_failures(name, check, metric_values)
        results.append(
            CheckResult(name, check.column, check.kind, failures, passed=failures == 0)
        )
        if failures:
            log.warning(
                "%s on %s.%s has %d failures", check.kind, name, check.column, failures
            )
    return QualityReport(
        tuple(results),
        {name: metric_values[metric] for name, metric in row_count_metrics.items()},
        {name: metric_values[metric] for name, metric in total_metrics.items()},
    )


def find_null_failures(
    tables: Mapping[str, DataFrame], models: Sequence[Model] = MODELS
) -> DataFrame:
    """Count the rows that fail a not-null check, grouped by municipality, carrier and period for troubleshooting."""

    def summarize_model_nulls(model: Model) -> DataFrame:
        df = tables[model.name]
        group_columns = [
            _first_existing_column(df, "codigo_ibge", "cod_ibge")
            .cast("bigint")
            .alias("cod_ibge"),
            _first_existing_column(df, "prestadora").cast("string").alias("prestadora"),
            _first_existing_column(df, "mesdatper").cast("int").alias("mesdatper"),
        ]
        not_null_columns = [
            check.column for check in model.checks if check.kind == checks.NOT_NULL
        ]
        return checks.summarize_nulls(df, not_null_columns, group_columns)

    return union_with_labels(
        "model", {model.name: summarize_model_nulls(model) for model in models}
    )


def find_uniqueness_failures(
    tables: Mapping[str, DataFrame], models: Sequence[Model] = MODELS
) -> DataFrame:
    """Return the keys that fail a uniqueness check. Duplicate dimension keys cause join fan-out in the marts."""
    return union_all(
        checks.find_duplicate_keys(tables[model.name], check.column).select(
            lit(model.name).alias("model"), "*"
        )
        for model in models
        for check in model.checks
        if check.kind == checks.UNIQUE
    )


def _first_existing_column(df: DataFrame, *names: str) -> Column:
    return next((col(name) for name in names if name in df.columns), lit(None))
