"""Data quality audit queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from mastline.audits import files, marts, places, values
from mastline.dataset import Dataset
from mastline.operators.profile import profile_columns
from mastline.operators.relational import union_with_labels, union_all
from mastline.plans import models
from mastline.sources import archives, specs, storage
from mastline.sources.warehouse import Warehouse


def archive_members(
    spark: SparkSession, data_dir: str, extract_to: str | None = None
) -> DataFrame:
    """List the members of all archives and extract the data files, by default to the shared directory."""
    extract_dir = extract_to or storage.new_folder(spark, "extracted")
    return storage.materialize(
        archives.list_members(Dataset(spark, data_dir).archives, extract_dir)
    )


def header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the raw headers of each accepted archive to normalized column names."""
    return files.build_header_mapping(_validate_archives(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns added, removed or reordered between consecutive files of a source."""
    return files.detect_schema_drift(_validate_archives(spark, data_dir))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from each fact file's first records and report later type mismatches."""
    return files.infer_column_types(_load_blocks(spark, data_dir, specs.FACT_SOURCES))


def null_token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the placeholder tokens converted to null on load, per source and column."""
    return files.null_tokens(_load_blocks(spark, data_dir, specs.CSV_SOURCES))


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw numbers and dates that fail to parse and become null."""
    dataset = Dataset(spark, data_dir)
    failures = {
        source.name: values.find_parse_failures(dataset[source], parsers)
        for source, parsers in values.LENIENT_COLUMN_PARSERS.items()
    }
    return union_with_labels("table_name", failures)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, padding and length for every column of the four raw tables."""
    dataset = Dataset(spark, data_dir)
    return union_with_labels(
        "table_name",
        {source.name: profile_columns(dataset[source]) for source in specs.SOURCES},
    )


def station_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station numbers registered under multiple municipalities or carriers."""
    return values.find_station_conflicts(Dataset(spark, data_dir).licences)


def indicator_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indicators reported with conflicting results."""
    return values.find_indicator_conflicts(Dataset(spark, data_dir)[specs.INDICATORS])


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipality codes whose fact rows are dropped from the marts or have no area code."""
    dataset = Dataset(spark, data_dir)
    dimensions = dataset[models.MUNICIPALITIES], dataset[models.AREA_CODES]
    fact_models = (models.STATIONS, models.INDICATORS)
    return union_with_labels(
        "model",
        {
            model.name: marts.find_unmatched_codes(dataset[model], *dimensions)
            for model in fact_models
        },
    )


def row_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw fact rows by outcome: included in a mart, or the reason they are dropped."""
    dataset = Dataset(spark, data_dir)
    municipalities = dataset[models.MUNICIPALITIES]
    funnels = {
        specs.STATIONS.name: marts.build_station_funnel(
            dataset.licences, municipalities
        ),
        specs.INDICATORS.name: marts.build_indicator_funnel(
            dataset[specs.INDICATORS], municipalities
        ),
    }
    return union_with_labels("table_name", funnels)


def station_mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the three station marts with each other and with the distinct count of station numbers."""
    dataset = Dataset(spark, data_dir)
    inputs = (
        models.NATIONAL_MART,
        models.STATE_MART,
        models.CITY_MART,
        models.STATIONS,
        models.MUNICIPALITIES,
    )
    return marts.reconcile_station_marts(*(dataset[model] for model in inputs))


def indicator_mart_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate (period, municipality, carrier) keys in the indicator mart and their causes."""
    dataset = Dataset(spark, data_dir)
    return marts.find_indicator_mart_duplicates(
        dataset[models.INDICATORS], dataset[models.MUNICIPALITIES]
    )


def recover_municipality_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a municipality by fuzzy name match for indicator rows whose code is missing or unknown."""
    dataset = Dataset(spark, data_dir)
    return places.recover_codes(
        dataset[specs.INDICATORS], dataset.cities, dataset[specs.AREA_CODES]
    )


def misplaced_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations more than 100 km from their municipality's median station position."""
    return places.find_misplaced_stations(Dataset(spark, data_dir).licences)


def _validate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.validate_archives(Dataset(spark, data_dir).archives)


def _load_blocks(
    spark: SparkSession, data_dir: str, sources: tuple[specs.Source, ...]
) -> DataFrame:
    source_archives = archives.filter_by_sources(
        Dataset(spark, data_dir).archives, sources
    )
    return archives.spread(
        archives.unpack(source_archives), storage.new_folder(spark, "unpacked")
    )
