"""History jobs over a directory of tables. Jobs that write a table use a new warehouse in the shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mastline.dataset import Dataset
from mastline.functions.periods import with_period
from mastline.history import area_codes, editions, indicators, refresh
from mastline.plans import models
from mastline.plans.build import build
from mastline.sources import specs
from mastline.sources.archives import validate_archives
from mastline.sources.storage import write_and_reload
from mastline.sources.warehouse import Warehouse


def area_code_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's area codes as contiguous validity intervals."""
    return area_codes.build_validity_intervals(
        Dataset(spark, data_dir)[specs.AREA_CODES]
    )


def area_code_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area code in effect in each reported month, alongside the current code shown in the mart."""
    data = Dataset(spark, data_dir)
    return area_codes.get_codes_as_of(
        data.reports, data[specs.AREA_CODES], data[models.AREA_CODES]
    )


def area_code_doubts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipalities whose current area code is missing, conflicting, end-dated or superseded."""
    return area_codes.find_suspect_codes(Dataset(spark, data_dir)[specs.AREA_CODES])


def indicator_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial readings, upsert the updates in two batches by arrival time, and return the stored table."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark)
    indicators.initialize_current_readings(warehouse, data.reports)
    received_at = col("received_at")
    midpoint = data.updates.agg(
        F.min(received_at) + (F.max(received_at) - F.min(received_at)) / 2
    ).scalar()
    for batch_filter in (received_at <= midpoint, received_at > midpoint):
        indicators.upsert_readings(warehouse, data.updates.filter(batch_filter))
    return warehouse.table(indicators.CURRENT_READINGS).drop("published_at")


def indicator_mart_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indicator mart, refresh only the months affected by the updates, and return the full mart."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse([specs.MUNICIPALITIES, specs.AREA_CODES])
    warehouse.append(
        specs.INDICATORS.table, with_period(data[specs.INDICATORS]), load_id="initial"
    )
    models.publish(warehouse, models.resolve_build_order(models.INDICATOR_MART))
    indicators.refresh_mart(warehouse, data.updates, load_id="updates")
    return warehouse.table(models.INDICATOR_MART.table)


def indicator_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how corrections and late-arriving reports change previously published values."""
    data = Dataset(spark, data_dir)
    return indicators.summarize_restatements(data.reports, data.updates)


def refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from each file's earliest version, refresh to its latest, and return the mart groups that changed."""
    archives = Dataset(spark, data_dir).archives
    warehouse = Warehouse(spark)
    validation_results = write_and_reload(validate_archives(archives), "verdicts")
    build(
        warehouse,
        refresh.select_archive_versions(archives, validation_results, latest=False),
    )
    return refresh.refresh(
        warehouse, refresh.select_archive_versions(archives, validation_results)
    )


def station_edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed from successive editions of the station register."""
    return editions.build_change_feed(Dataset(spark, data_dir).editions)


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station history from the earlier editions, merge in the latest edition, and return every version."""
    edition_rows = Dataset(spark, data_dir).editions
    warehouse = Warehouse(spark)
    is_latest = editions.is_published_on(editions.get_edition_dates(edition_rows)[-1:])
    editions.merge_editions(warehouse, edition_rows.filter(~is_latest))
    editions.merge_editions(warehouse, edition_rows.filter(is_latest))
    return warehouse.table(editions.STATION_HISTORY).drop("closed")


def generation_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switch-ons and switch-offs per carrier and generation, from edition to edition."""
    return editions.compute_generation_churn(Dataset(spark, data_dir).editions)
