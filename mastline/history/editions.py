"""Change tracking across editions (full snapshots) of the station register.

`editions` are staged station rows with an `edition_date`. A station number has one entry per edition, so each
station's window partition is bounded by the number of edition dates and stays small.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    equal_null,
    explode,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    map_from_entries,
    sequence,
    stack,
    struct,
    try_element_at,
    when,
)

from mastline.functions.generations import generation_label, generation_mask
from mastline.plans.entities import STATION_KEY
from mastline.rules import GENERATIONS
from mastline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STATION_HISTORY = "analytics.station_history"

_TRACKED_COLUMNS = ("prestadora", "codigo_ibge", "geracoes")
_OPEN_VERSION_MARKER = "never"


def get_edition_dates(editions: DataFrame) -> list[date]:
    """Return the distinct edition dates, oldest first."""
    return sorted(
        row.edition_date for row in editions.select("edition_date").distinct().collect()
    )


def is_published_on(dates: Sequence[date]) -> Column:
    """Return a filter for the given edition dates, passed as strings so that placeholders like year 1 reach Spark."""
    return col("edition_date").isin(
        [lit(day.isoformat()).cast("date") for day in dates]
    )


def build_change_feed(editions: DataFrame) -> DataFrame:
    """Return the stations added, removed or changed in each edition, with their old and new values."""
    dates = get_edition_dates(editions)
    edition, entry = col("edition"), col("entry")
    station_window = Window.partitionBy("numero_estacao").orderBy(edition)
    comparison_columns = {
        "before": when(
            lag(edition).over(station_window) == edition - 1,
            lag(entry).over(station_window),
        ),
        "vanishing": when(
            ~lead(edition).over(station_window).eqNullSafe(edition + 1), entry
        ),
    }
    # Compare each entry with the previous edition, and also emit a removal if it is missing from the next one.
    comparisons = stack(
        lit(2), edition, "before", entry, edition + 1, "vanishing", lit(None)
    )
    return (
        _build_station_snapshots(editions, dates)
        .withColumns(comparison_columns)
        .select("numero_estacao", comparisons.alias("edition", "old", "new"))
        .filter(~equal_null("old", "new") & edition.between(2, len(dates)))
        .select(
            _edition_to_date(edition, dates).alias("edition_date"),
            "numero_estacao",
            when(isnull("old"), "added")
            .when(isnull("new"), "removed")
            .otherwise("changed")
            .alias("change"),
            *(
                col(f"{side}.{name}").alias(f"{side}_{name}")
                for name in _TRACKED_COLUMNS
                for side in ("old", "new")
            ),
        )
    )


def merge_editions(warehouse: Warehouse, editions: DataFrame) -> None:
    """Merge one or more editions into `analytics.station_history`, an SCD Type 2 table of station versions.

    Versions of changed and removed stations are closed, and new versions are opened. The table is partitioned by
    close date, so only open versions are rewritten. Editions at or before its high-water mark are skipped, which
    makes the merge idempotent.
    """
    dates, open_versions = get_edition_dates(editions), None
    if warehouse.has_table(STATION_HISTORY):
        history = warehouse.table(STATION_HISTORY)
        high_water_mark = (
            history.agg(F.max(coalesce("valid_to", "valid_from"))).first()[0]
            or date.min
        )
        if skipped := [str(day) for day in dates if day <= high_water_mark]:
            log.warning(
                "%s reaches %s, so editions of %s are passed over",
                STATION_HISTORY,
                high_water_mark,
                skipped,
            )
        dates = [day for day in dates if day > high_water_mark]
        if not dates:
            return
        open_versions = history.filter(col("closed") == _OPEN_VERSION_MARKER)

    snapshots = _build_station_snapshots(editions, dates).withColumn(
        "valid_from", _edition_to_date(col("edition"), dates)
    )
    if open_versions:
        snapshot_columns = {"edition": lit(0), "entry": struct(*_TRACKED_COLUMNS)}
        snapshots = snapshots.union(
            open_versions.withColumns(snapshot_columns).select(snapshots.columns)
        )
    partition_value = coalesce(
        col("valid_to").cast("string"), lit(_OPEN_VERSION_MARKER)
    )
    versions = _versions(snapshots, dates).withColumn("closed", partition_value)
    warehouse.replace_partitions(
        STATION_HISTORY, versions, "closed", also=[_OPEN_VERSION_MARKER]
    )


def compute_generation_churn(editions: DataFrame) -> DataFrame:
    """Per edition, carrier and generation: its stations, and how many were switched on and off since the last."""
    dates = get_edition_dates(editions)
    group_keys = ["prestadora", "geracao"]
    edition = col("edition")
    stations = col("stations")
    retained = col("stayed")
    counts = (
        editions.dropna(subset=STATION_KEY)
        .filter(col("geracao").isin(*GENERATIONS))
        .select(
            *group_keys,
            "numero_estacao",
            _date_to_edition(col("edition_date"), dates).alias("edition"),
        )
        .distinct()
        .withColumn(
            "seen_before",
            lag(edition).over(
                Window.partitionBy("numero_estacao", *group_keys).orderBy(edition)
            ),
        )
        .groupBy(*group_keys, edition)
        .agg(
            count("*").alias("stations"),
            count_if(col("seen_before") == edition - 1).alias("stayed"),
        )
    )
    previous_stations = lag(stations).over(
        Window.partitionBy(group_keys).orderBy(edition)
    )
    return _fill_missing_editions(counts, group_keys, len(dates)).select(
        _edition_to_date(edition, dates).alias("edition_date"),
        *group_keys,
        stations,
        when(edition > 1, stations - retained).alias("opened"),
        (previous_stations - retained).alias("closed"),
    )


def _build_station_snapshots(editions: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Build one `entry` struct per station number and `edition`, the 1-based index into `dates`.

    The minimum carrier is computed in a second aggregation, as a string minimum would make Spark sort every raw row.
    That aggregation shares its shuffle with the downstream windows partitioned by station number.
    """
    min_municipality_code = F.min("codigo_ibge").alias("codigo_ibge")
    entry = struct(
        F.min("prestadora").alias("prestadora"),
        min_municipality_code,
        generation_label(bit_or("generations")).alias("geracoes"),
    )
    return (
        editions.filter(is_published_on(dates) & isnotnull("numero_estacao"))
        .groupBy("edition_date", *STATION_KEY)
        .agg(min_municipality_code, generation_mask().alias("generations"))
        .repartition("numero_estacao")
        .groupBy("numero_estacao", "edition_date")
        .agg(entry.alias("entry"))
        .select(
            "numero_estacao",
            _date_to_edition(col("edition_date"), dates).alias("edition"),
            "entry",
        )
    )


def _versions(snapshots: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Collapse identical entries in consecutive editions into one version, keeping the first `valid_from`."""
    edition, entry = col("edition"), col("entry")
    window = Window.partitionBy("numero_estacao").orderBy(edition)
    is_unchanged = (lag(edition).over(window) == edition - 1) & (
        lag(entry).over(window) == entry
    )
    return (
        snapshots.withColumn(
            "starts_on", when(is_unchanged, None).otherwise(col("valid_from"))
        )
        .withColumn("valid_from", F.max("starts_on").over(window))
        .groupBy("numero_estacao", "valid_from", entry)
        .agg(_edition_to_date(F.max(edition) + 1, dates).alias("valid_to"))
        .select(
            "numero_estacao",
            "valid_from",
            "valid_to",
            isnull("valid_to").alias("is_current"),
            "entry.*",
        )
    )


def _fill_missing_editions(
    counts: DataFrame, keys: Sequence[str], num_editions: int
) -> DataFrame:
    """Return counts per key and `edition`, adding a zero-filled row for each edition in which a key is missing."""
    measures = [name for name in counts.columns if name not in (*keys, "edition")]
    by_edition = map_from_entries(collect_list(struct("edition", struct(*measures))))
    return (
        counts.groupBy(*keys)
        .agg(by_edition.alias("by_edition"))
        .withColumn("edition", explode(sequence(lit(1), lit(num_editions))))
        .withColumn("counts", try_element_at("by_edition", "edition"))
        .select(*keys, "edition", "counts.*")
        .fillna(0, measures)
    )


def _date_array(dates: Sequence[date]) -> Column:
    return lit([day.isoformat() for day in dates]).cast("array<date>")


def _date_to_edition(edition_date: Column, dates: Sequence[date]) -> Column:
    return array_position(_date_array(dates), edition_date).cast("int")


def _edition_to_date(edition: Column, dates: Sequence[date]) -> Column:
    return get(_date_array(dates), edition - 1)
