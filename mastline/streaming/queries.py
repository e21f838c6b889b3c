"""Run the streaming jobs over all available data in a folder of tables and return their output.

Given a warehouse `location`, a call resumes from the last checkpoint and reads only new files. Otherwise it
starts from scratch with a new warehouse in the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from mastline.dataset import ARCHIVES, DIMENSION_CHANGES, INDICATOR_UPDATES, Dataset
from mastline.operators.relational import union_with_labels
from mastline.plans import models
from mastline.sources import specs
from mastline.sources.warehouse import LOAD_ID, Warehouse
from mastline.streaming import dimensions, feed, marts
from mastline.streaming.runtime import read_stream


def stream_station_counts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update the state station mart from the licence stream and return it."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    licences = read_stream(
        spark, dataset.path(specs.STATIONS.name), marts.LICENCE_SCHEMA
    )
    dimension_dfs = dataset[models.MUNICIPALITIES], dataset[models.AREA_CODES]
    marts.maintain_state_mart(licences, *dimension_dfs, warehouse).awaitTermination()
    return warehouse.table(marts.LIVE_STATE_MART)


def stream_indicator_mart(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update the wide indicator mart from the stream of long-format indicator rows and return it."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    raw_df = read_stream(
        spark, dataset.path(specs.INDICATORS.name), marts.INDICATOR_SCHEMA
    )
    dimension_dfs = dataset[models.MUNICIPALITIES], dataset[models.AREA_CODES]
    marts.maintain_indicator_mart(raw_df, *dimension_dfs, warehouse).awaitTermination()
    return warehouse.table(marts.LIVE_INDICATOR_MART)


def stream_dimension_changes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update the state and indicator marts from fact and dimension change streams and return their labelled union."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    dimensions.maintain_marts(
        read_stream(spark, dataset.path(specs.STATIONS.name), marts.LICENCE_SCHEMA),
        read_stream(spark, dataset.path(specs.INDICATORS.name), marts.INDICATOR_SCHEMA),
        read_stream(spark, dataset.path(DIMENSION_CHANGES), dimensions.CHANGE_SCHEMA),
        dimensions.Geography(
            dataset[models.MUNICIPALITIES], dataset[models.AREA_CODES]
        ),
        warehouse,
    ).awaitTermination()
    tables = {
        models.STATE_MART.name: marts.LIVE_STATE_MART,
        models.INDICATOR_MART.name: marts.LIVE_INDICATOR_MART,
    }
    return union_with_labels(
        "model", {name: warehouse.table(table) for name, table in tables.items()}
    )


def stream_latest_readings(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the most recently published value of every indicator reading in the feed."""
    warehouse = Warehouse(spark, location)
    feed.maintain_latest_readings(
        _read_update_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.table(feed.LATEST_READINGS)


def stream_feed_monitor(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the feed's volume, unusable row count and delivery delay per publication hour."""
    warehouse = Warehouse(spark, location)
    feed.monitor_feed(
        _read_update_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.table(feed.FEED_HOURS)


def stream_publication_bursts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return each carrier's publication bursts, which indicate when and how far back to refresh the marts."""
    warehouse = Warehouse(spark, location)
    feed.track_bursts(
        _read_update_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.table(feed.PUBLICATION_BURSTS)


def stream_quality_alerts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return valid updates that fall below their series' minimum over the previous twelve months."""
    warehouse = Warehouse(spark, location)
    feed.raise_alerts(
        _read_update_stream(spark, data_dir),
        Dataset(spark, data_dir).reports,
        warehouse,
    ).awaitTermination()
    return warehouse.table(feed.QUALITY_ALERTS).drop(LOAD_ID)


def _read_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(
        spark, Dataset(spark, data_dir).path(INDICATOR_UPDATES), feed.UPDATE_SCHEMA
    )
