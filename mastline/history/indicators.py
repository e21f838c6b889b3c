"""Late-arriving reports and corrections. Tables are partitioned by month, and only affected months are rewritten."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from mastline.functions import sql
from mastline.functions.periods import (
    PERIOD_COLUMN,
    period_pushdown_filter,
    with_period,
)
from mastline.plans import models
from mastline.plans.entities import (
    READING_KEY,
    REPORT_KEY,
    unpivot_reports,
    get_indicator_value,
    get_usable_indicators,
)
from mastline.rules import DEFAULT_RULES, Rules
from mastline.session import default_settings
from mastline.sources import specs
from mastline.sources.storage import (
    list_metadata_files,
    read_metadata_file,
    write_and_reload,
    write_metadata_file,
)
from mastline.sources.warehouse import LOAD_ID, Warehouse

CURRENT_READINGS = "analytics.current_readings"

# Fields of a reading's version struct. Order matters: versions compare by publication time, then by update ID.
_VERSION_COLUMNS = ("published_at", "update_id", "valor", "medidas")

# Each task writes few months, so keep a file open per month to avoid a sort. Above this limit, Spark sorts instead.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def latest_version() -> Column:
    """Return an aggregate expression that selects the latest of a reading's usable updates as a struct."""
    return F.max(struct(*_VERSION_COLUMNS))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest usable update for each reading that has one, in the `latest` column."""
    usable_updates = get_usable_indicators(updates, keep=["published_at", "update_id"])
    return usable_updates.groupBy(READING_KEY).agg(latest_version().alias("latest"))


def initialize_current_readings(warehouse: Warehouse, reports: DataFrame) -> None:
    """Initialize `analytics.current_readings` from a full load.

    Rows are rebalanced by month before unpivoting, since each report expands to up to eight readings.
    """
    base_metadata = {
        "update_id": lit(None).cast("bigint"),
        "origin": lit("base"),
        "published_at": lit(None).cast("timestamp_ntz"),
    }
    readings = unpivot_reports(reports.hint("rebalance", "mesdatper")).withColumns(
        base_metadata
    )
    with default_settings(warehouse.spark, _CONCURRENT_WRITER_CONF):
        warehouse.replace_table(
            CURRENT_READINGS, readings, "mesdatper", rebalance=False
        )


def upsert_readings(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert a batch into `analytics.current_readings`, keeping the latest published value even if it is lower.

    Each row stores its publication time, so batches can arrive out of order or be replayed. One range shuffle serves
    both the merge and the write: each task handles few months, and a large month is split across many tasks.
    """
    updates = updates.withColumn(
        "published_at", col("published_at").cast("timestamp_ntz")
    )
    latest_updates = write_and_reload(get_latest_updates(updates), "updates")
    origin = (
        when(isnull("origin"), "inserted")
        .when((col("origin") == "base") & (col("versions") > 1), "updated")
        .otherwise(col("origin"))
    )
    merged = (
        warehouse.partitions_like(CURRENT_READINGS, latest_updates, "mesdatper")
        .unionByName(
            latest_updates.select(*READING_KEY, "latest.*"), allowMissingColumns=True
        )
        .repartitionByRange(*REPORT_KEY)
        .groupBy(READING_KEY)
        .agg(
            latest_version().alias("won"),
            F.max("origin").alias("origin"),
            count("*").alias("versions"),
        )
        .select(
            *READING_KEY,
            "won.valor",
            "won.medidas",
            "won.update_id",
            origin.alias("origin"),
            "won.published_at",
        )
    )
    warehouse.replace_partitions(CURRENT_READINGS, merged, "mesdatper", rebalance=False)


def refresh_mart(
    warehouse: Warehouse, updates: DataFrame, load_id: str, rules: Rules = DEFAULT_RULES
) -> list[int]:
    """Append updates to the raw indicators as one load, rebuild the affected mart periods, and return those periods.

    Each period is rebuilt from all its raw rows, so the result matches a full rebuild. Reusing a `load_id` replaces
    that load and also rebuilds the periods of the replaced rows. Affected periods are recorded before any table
    changes, so an interrupted refresh is safe to rerun.
    """
    spec = specs.INDICATORS
    existing = warehouse.table(specs.INDICATORS.table)
    column_types = dict(existing.dtypes)
    incoming = updates.select(
        *(col(name).cast(column_types[name]) for name in spec.columns)
    )
    replaced = existing.filter(col(LOAD_ID) == load_id).select(*spec.columns)
    affected = models.INDICATORS.apply(incoming.union(replaced), rules=rules).filter(
        col(PERIOD_COLUMN) >= rules.first_period
    )
    periods = _record_affected_periods(
        warehouse,
        load_id,
        {row[0] for row in affected.select(PERIOD_COLUMN).distinct().collect()},
    )

    warehouse.append(
        spec.table,
        with_period(incoming) if PERIOD_COLUMN in column_types else incoming,
        load_id,
    )
    if periods:
        mart_rows = models.INDICATOR_MART.apply(
            stage_periods(warehouse, periods, rules),
            models.read_current_snapshot(warehouse, models.MUNICIPALITIES, rules),
            models.read_current_snapshot(warehouse, models.AREA_CODES, rules),
            rules=rules,
        )
        warehouse.replace_partitions(
            models.INDICATOR_MART.table, mart_rows, PERIOD_COLUMN, also=periods
        )
    return periods


def stage_periods(
    warehouse: Warehouse, periods: list[int], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the staged indicators for the given periods. Predicate pushdown skips other periods' row groups."""
    raw = warehouse.table(specs.INDICATORS.table)
    if PERIOD_COLUMN in raw.columns:
        raw = raw.filter(col(PERIOD_COLUMN).isin(periods))
    else:
        raw = raw.filter(
            period_pushdown_filter(
                *(expr(sql.parse_count(name)) for name in ("ano", "mes")), periods
            )
        )
    return models.INDICATORS.apply(raw, rules=rules).filter(
        col(PERIOD_COLUMN).isin(periods)
    )


def summarize_restatements(reports: DataFrame, updates: DataFrame) -> DataFrame:
    """Count inserted, raised, lowered and unchanged readings per month and carrier, with the size of the changes."""
    old, new = col("old"), col("latest.valor")
    abs_change = when(new != old, F.abs(new - old))
    return (
        get_latest_updates(updates)
        .join(reports, REPORT_KEY, "left")
        .withColumn("old", get_indicator_value("indicador"))
        .groupBy("mesdatper", "prestadora")
        .agg(
            count_if(old.isNull()).alias("inserted"),
            count_if(new > old).alias("raised"),
            count_if(new < old).alias("lowered"),
            count_if(new == old).alias("unchanged"),
            avg(abs_change).alias("mean_abs_change"),
            F.max(abs_change).alias("max_abs_change"),
        )
    )


def _record_affected_periods(
    warehouse: Warehouse, load_id: str, periods: set[int]
) -> list[int]:
    """Persist and return the union of `periods` and the periods affected by earlier versions of this load."""
    folder = f"{warehouse.folder(specs.INDICATORS.table)}/_periods/{hashlib.sha256(load_id.encode()).hexdigest()}"
    files = list_metadata_files(warehouse.spark, folder)
    all_periods = sorted(
        periods.union(
            read_metadata_file(warehouse.spark, files[-1])["periods"] if files else ()
        )
    )
    write_metadata_file(
        warehouse.spark, f"{folder}/{len(files) + 1:09}.json", {"periods": all_periods}
    )
    return all_periods
