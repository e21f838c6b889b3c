"""Streaming jobs for the indicator update feed, which may deliver late, out-of-order or duplicate updates."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    expr,
    hour,
    isnull,
    lag,
    lit,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from mastline.functions.periods import period_to_month_index
from mastline.history.indicators import latest_version
from mastline.operators.relational import join_dimension
from mastline.plans.entities import (
    NETWORK_KEY,
    READING_KEY,
    parse_indicators,
    get_indicator_value,
    get_usable_indicators,
)
from mastline.rules import DEFAULT_RULES, Rules
from mastline.sources.storage import write_and_reload
from mastline.sources.warehouse import Warehouse
from mastline.streaming.marts import INDICATOR_SCHEMA
from mastline.streaming.runtime import deduplicate_stream, start, upsert

LATEST_READINGS = "analytics.latest_readings"
FEED_HOURS = "analytics.feed_hours"
PUBLICATION_SLOTS = "analytics.publication_slots"
PUBLICATION_BURSTS = "analytics.publication_bursts"
QUALITY_ALERTS = "analytics.quality_alerts"

UPDATE_SCHEMA = f"update_id bigint, published_at timestamp_ntz, received_at timestamp_ntz, {INDICATOR_SCHEMA}"

_MICROSECOND = timedelta(microseconds=1)


def maintain_latest_readings(
    updates: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each reading's latest published value and version count into `analytics.latest_readings`."""
    latest = (
        _deduplicate_usable_updates(updates)
        .groupBy(READING_KEY)
        .agg(latest_version().alias("latest"), count("*").alias("versions"))
        .select(
            *READING_KEY,
            "latest.update_id",
            "latest.valor",
            "latest.medidas",
            "versions",
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(warehouse, LATEST_READINGS, batch_df, READING_KEY, "mesdatper")

    return start(latest, warehouse, LATEST_READINGS, write_batch, trigger_interval)


def monitor_feed(
    updates: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    late_after: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Track volume, unusable row count and delivery delay per publication hour in `analytics.feed_hours`."""
    hour_key = ["publish_date", "publish_hour"]
    deliveries = parse_indicators(
        updates, keep=["update_id", "published_at", "received_at"]
    ).select(
        "update_id",
        to_date("published_at").alias("publish_date"),
        hour("published_at").alias("publish_hour"),
        isnull("valor").alias("is_unusable"),
        _microseconds_between(col("published_at"), col("received_at")).alias(
            "delay_us"
        ),
    )
    hourly_metrics = (
        deduplicate_stream(deliveries, ["update_id"])
        .groupBy(hour_key)
        .agg(
            count("*").alias("updates"),
            count_if("is_unusable").alias("unusable"),
            count_if(col("delay_us") > late_after // _MICROSECOND).alias("late"),
            F.max("delay_us").alias("max_delay_us"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(warehouse, FEED_HOURS, batch_df, hour_key)

    return start(hourly_metrics, warehouse, FEED_HOURS, write_batch, trigger_interval)


def track_bursts(
    updates: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    max_gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Sessionize each carrier's updates into `analytics.publication_bursts`, splitting on gaps over `max_gap`.

    A session window would send all of a carrier's updates to one task. Updates in the same time slot of length
    `max_gap` always belong to the same burst, so state holds only per-slot aggregates, which are then merged into
    bursts. A late update that fills a gap therefore merges two bursts.
    """
    micros_since_year_one = _microseconds_between(
        lit("0001-01-01").cast("timestamp_ntz"), col("published_at")
    )
    slots = (
        _deduplicate_usable_updates(updates)
        .groupBy(
            "prestadora",
            call_function(
                "div", micros_since_year_one, lit(max_gap // _MICROSECOND)
            ).alias("slot"),
        )
        .agg(
            F.min("published_at").alias("first_published"),
            F.max("published_at").alias("last_published"),
            count("*").alias("updates"),
            F.min("mesdatper").alias("oldest_period"),
            F.max("mesdatper").alias("newest_period"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(warehouse, PUBLICATION_SLOTS, batch_df, ["prestadora", "slot"])
        warehouse.replace_table(
            PUBLICATION_BURSTS,
            _merge_slots_into_bursts(warehouse.table(PUBLICATION_SLOTS), max_gap),
        )

    return start(slots, warehouse, PUBLICATION_BURSTS, write_batch, trigger_interval)


def raise_alerts(
    updates: DataFrame,
    reports: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    min_history_months: int = 6,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append valid updates below their series' minimum over the previous twelve months to `analytics.quality_alerts`.

    `reports` provides the history and is materialized once, when the job starts.
    """
    history = write_and_reload(
        reports.drop("medidas").withColumnRenamed("mesdatper", "past_period"), "history"
    )
    valid_df = get_usable_indicators(updates, ["update_id"], rules).filter(
        col("medidas") >= rules.min_measurements
    )
    is_new_low = (col("history_months") >= min_history_months) & (
        col("valor") < col("previous_low")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts = (
            join_dimension(
                batch_df,
                _compute_trailing_year_stats(
                    batch_df.select(READING_KEY).distinct(), history
                ),
                READING_KEY,
            )
            .filter(is_new_low)
            .select(
                "update_id", *READING_KEY, "valor", "previous_low", "history_months"
            )
        )
        warehouse.append(
            QUALITY_ALERTS, alerts.hint("rebalance"), load_id=f"batch-{batch_id}"
        )

    return start(
        deduplicate_stream(valid_df, ["update_id"]),
        warehouse,
        QUALITY_ALERTS,
        write_batch,
        trigger_interval,
    )


def _compute_trailing_year_stats(readings: DataFrame, history: DataFrame) -> DataFrame:
    """For each distinct reading, compute its series' minimum and value count over the previous twelve months."""
    months_back = period_to_month_index(col("mesdatper")) - period_to_month_index(
        col("past_period")
    )
    value = get_indicator_value("indicador")
    return (
        readings.join(history, NETWORK_KEY)
        .filter(months_back.between(1, 12))
        .groupBy(READING_KEY)
        .agg(
            F.min(value).alias("previous_low"),
            count(value).cast("int").alias("history_months"),
        )
    )


def _merge_slots_into_bursts(slots: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each carrier's consecutive slots into one burst when their updates are at most `max_gap` apart."""
    carrier_window = Window.partitionBy("prestadora").orderBy("slot")
    gap_us = _microseconds_between(
        lag("last_published").over(carrier_window), col("first_published")
    )
    return (
        slots.withColumn("starts_burst", gap_us > max_gap // _MICROSECOND)
        .withColumn("burst", count_if("starts_burst").over(carrier_window))
        .groupBy("prestadora", "burst")
        .agg(
            F.min("first_published").alias("first_published"),
            F.max("last_published").alias("last_published"),
            F.sum("updates").alias("updates"),
            F.min("oldest_period").alias("oldest_period"),
            F.max("newest_period").alias("newest_period"),
        )
        .drop("burst")
    )


def _deduplicate_usable_updates(updates: DataFrame) -> DataFrame:
    return deduplicate_stream(
        get_usable_indicators(updates, keep=["update_id", "published_at"]),
        ["update_id"],
    )


def _microseconds_between(start_ts: Column, end_ts: Column) -> Column:
    """Return microseconds between two NTZ timestamps. Unlike `timestamp_diff`, this ignores the session time zone."""
    return call_function("div", end_ts - start_ts, expr("INTERVAL 1 MICROSECOND"))
