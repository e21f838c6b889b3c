"""The build job: ingest raw data, build the models, then run data quality checks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mastline.operators.checks import compare_latest_periods
from mastline.plans import models
from mastline.plans.collect import LoadedTable, collect
from mastline.plans.conversion import BY_ARCHIVE, Pace
from mastline.plans.models import MARTS, MODELS, STAGING, Model
from mastline.plans.quality import QualityReport, run_checks
from mastline.rules import DEFAULT_RULES, Rules
from mastline.sources.storage import create_literal_df
from mastline.sources.warehouse import Warehouse

CHECK_RESULTS = "analytics.check_results"


@dataclass(frozen=True)
class BuildResult:
    """A build's loaded tables, quality report, and skipped marts mapped to the models that blocked them."""

    loaded: Sequence[LoadedTable]
    quality: QualityReport
    blocked: Mapping[str, Sequence[str]]

    @property
    def passed(self) -> bool:
        return self.quality.passed

    def objects(self, spark: SparkSession) -> DataFrame:
        """Return the row count, failed check count and control total of each raw table and built model."""
        rows = [(table.table_name, table.row_count, 0, None) for table in self.loaded]
        for model in MODELS:
            if model.name not in self.blocked:
                row_count = self.quality.row_counts[model.name]
                total = self.quality.control_totals.get(model.name)
                rows.append(
                    (model.name, row_count, self.quality.failed_checks(model), total)
                )
        schema = "object_name string, row_count bigint, failed_checks bigint, control_total bigint"
        return create_literal_df(spark, rows, schema)

    def statuses(self, spark: SparkSession) -> DataFrame:
        """Return the status of each model: `passed`, `failed` or `skipped`."""

        def build_status_row(model: Model) -> tuple:
            if model.name in self.blocked:
                return (
                    model.name,
                    "skipped",
                    None,
                    None,
                    ",".join(self.blocked[model.name]),
                )
            failed = self.quality.failed_checks(model)
            return (
                model.name,
                "failed" if failed else "passed",
                self.quality.row_counts[model.name],
                failed,
                None,
            )

        schema = "model string, status string, row_count bigint, failed_checks bigint, blocked_by string"
        return create_literal_df(spark, map(build_status_row, MODELS), schema)


def build(
    warehouse: Warehouse,
    archives_df: DataFrame,
    refresh: bool = False,
    gated: bool = False,
    rules: Rules = DEFAULT_RULES,
    key: Sequence[str] = BY_ARCHIVE,
    pace: Pace = Pace(),
) -> BuildResult:
    """Build the whole warehouse from landed archives and write the quality report to `analytics.check_results`.

    Failed checks are non-blocking by default. With `gated`, staging is checked first, and a mart whose inputs
    fail keeps its previous version. Every step fully overwrites its output, so an interrupted build is safe to rerun.
    """
    loaded_tables = collect(warehouse, archives_df, refresh, key=key, pace=pace)
    if gated:
        models.publish(warehouse, STAGING, rules)
        report = check_published(warehouse, STAGING)
        blocked_marts = {
            mart.name: blockers
            for mart in MARTS
            if (blockers := _find_blocking_models(mart, report))
        }
        unblocked_marts = [mart for mart in MARTS if mart.name not in blocked_marts]
        models.publish(warehouse, unblocked_marts, rules)
        report += check_published(warehouse, unblocked_marts)
    else:
        models.publish(warehouse, MODELS, rules)
        report, blocked_marts = check_published(warehouse), {}
    warehouse.replace_table(
        CHECK_RESULTS, report.to_frame(warehouse.spark).hint("rebalance")
    )
    return BuildResult(loaded_tables, report, blocked_marts)


def check_published(
    warehouse: Warehouse, models_to_check: Sequence[Model] = MODELS
) -> QualityReport:
    """Run the checks against the published tables and views, so that a stale materialized mart is detected."""
    required_models = {
        step for model in models_to_check for step in models.resolve_build_order(model)
    }
    return run_checks(
        {model.name: warehouse.spark.table(model.table) for model in required_models},
        models_to_check,
        with_totals=True,
    )


def check_mart_freshness(warehouse: Warehouse) -> DataFrame:
    """Compare the latest period of the materialized indicator mart with that of the current raw data."""
    mart_df, staged_df = (
        warehouse.spark.table(model.table)
        for model in (models.INDICATOR_MART, models.INDICATORS)
    )
    return compare_latest_periods(mart_df, staged_df, "mesdatper")


def _find_blocking_models(mart: Model, report: QualityReport) -> list[str]:
    """Return the failing models that block a mart. Both geography dimensions ship with every mart, so both count."""
    dependencies = {*mart.inputs, models.MUNICIPALITIES, models.AREA_CODES}
    return sorted(
        dependency.name
        for dependency in dependencies
        if report.failed_checks(dependency)
    )
