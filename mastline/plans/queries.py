"""Warehouse jobs over a directory of input tables. Each job uses a new warehouse in the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from mastline.dataset import Dataset
from mastline.plans import models, quality
from mastline.plans.build import build
from mastline.plans.models import Model
from mastline.sources import specs
from mastline.sources.specs import Source
from mastline.sources.storage import materialize
from mastline.sources.warehouse import Warehouse

# Licence row counts, station counts and quality in the latest valid month, by state and carrier.
STATE_OVERVIEW_SQL = """
    WITH states AS (SELECT codigo_municipio_completo AS codigo_ibge, min(cod_uf) AS cod_uf
                    FROM raw.ibge_municipios GROUP BY ALL),
    licences AS (SELECT codigo_ibge, prestadora, count(*) AS licence_rows FROM analytics.stg_estacoes_smp GROUP BY ALL),
    licensed AS (SELECT cod_uf, prestadora, sum(licence_rows) AS licence_rows
                 FROM licences JOIN states USING (codigo_ibge) GROUP BY ALL),
    built AS (SELECT cod_uf, prestadora, sum(tcn_4g) AS stations_4g, sum(tcn_5g) AS stations_5g
              FROM analytics.vw_erbs_uf GROUP BY ALL),
    months AS (SELECT cod_uf, prestadora, mesdatper, avg(ind4) AS mean_ind4
               FROM analytics.vw_indicadores WHERE validade_estatistica = 1 GROUP BY ALL),
    latest AS (SELECT cod_uf, prestadora, max(mesdatper) AS latest_period, max_by(mean_ind4, mesdatper) AS mean_ind4
               FROM months WHERE mean_ind4 IS NOT NULL GROUP BY ALL)
    SELECT cod_uf, prestadora, licence_rows, stations_4g, stations_5g, latest_period, mean_ind4
    FROM built JOIN licensed USING (cod_uf, prestadora) LEFT JOIN latest USING (cod_uf, prestadora)"""


def staged_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return `stg_ibge_municipios`, the typed municipality dimension."""
    return _publish_and_read_model(spark, data_dir, models.MUNICIPALITIES)


def staged_area_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return `stg_areas_locais`, each municipality's current area code."""
    return _publish_and_read_model(spark, data_dir, models.AREA_CODES)


def staged_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return `stg_estacoes_smp`, the licence rows with normalized labels."""
    return _publish_and_read_model(spark, data_dir, models.STATIONS)


def staged_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return `stg_indicadores_rqual`, monthly indicators in wide format with a sample validity flag."""
    return _publish_and_read_model(spark, data_dir, models.INDICATORS)


def national_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return `vw_erbs_br`, stations per carrier and generation."""
    return _publish_and_read_model(spark, data_dir, models.NATIONAL_MART)


def state_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return `vw_erbs_uf`, stations per state, area code, carrier and generation."""
    return _publish_and_read_model(spark, data_dir, models.STATE_MART)


def city_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return `vw_erbs_cid`, stations per municipality, carrier and generation."""
    return _publish_and_read_model(spark, data_dir, models.CITY_MART)


def indicator_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return `vw_indicadores`, monthly quality per municipality and carrier."""
    return _publish_and_read_model(spark, data_dir, models.INDICATOR_MART)


def run_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all eight models and return the materialization, row count and column names of each."""
    warehouse = Dataset(spark, data_dir).warehouse()
    models.publish(warehouse)
    return models.describe_models(warehouse)


def query_published_models(
    spark: SparkSession, data_dir: str, sql: str = STATE_OVERVIEW_SQL
) -> DataFrame:
    """Publish the raw tables and models, then run `sql` against them. Defaults to the state overview query."""
    models.publish(Dataset(spark, data_dir).warehouse())
    return materialize(spark.sql(sql))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all 23 data quality checks."""
    return quality.run_checks(_load_check_inputs(spark, data_dir)).to_frame(spark)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null check failures by municipality, carrier and period."""
    return quality.find_null_failures(_load_check_inputs(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate municipality codes in each dimension."""
    dataset = Dataset(spark, data_dir)
    dimensions = (models.MUNICIPALITIES, models.AREA_CODES)
    return quality.find_uniqueness_failures(
        {model.name: dataset[model] for model in dimensions}, dimensions
    )


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the landed archives and summarize each table and view."""
    return build(Warehouse(spark), Dataset(spark, data_dir).archives).objects(spark)


def build_warehouse_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from the landed archives, skipping marts whose inputs fail checks, and return each model's status."""
    return build(
        Warehouse(spark), Dataset(spark, data_dir).archives, gated=True
    ).statuses(spark)


def _publish_and_read_model(
    spark: SparkSession, data_dir: str, model: Model
) -> DataFrame:
    build_order = models.resolve_build_order(model)
    sources = [
        source
        for step in build_order
        for source in step.inputs
        if isinstance(source, Source)
    ]
    warehouse = Dataset(spark, data_dir).warehouse(sources)
    models.publish(warehouse, build_order)
    return model.sorted(models.read_current_snapshot(warehouse, model))


def _load_check_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return quality.outlines({model: dataset[model] for model in models.STAGING})
