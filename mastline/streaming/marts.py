"""Incrementally maintain the raw tables and marts as archives and rows arrive.

The dimensions are read when a job starts. If they change while it runs, use `mastline.streaming.dimensions`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from mastline.functions import sql
from mastline.plans import marts, models
from mastline.plans.collect import converted_files, publish_load, publish_raw_tables
from mastline.rules import DEFAULT_RULES, Rules
from mastline.sources.archives import IDENTITY_SCHEMA, filter_by_sources
from mastline.sources.specs import FACT_SOURCES, STATIONS
from mastline.sources.warehouse import Warehouse
from mastline.streaming.runtime import deduplicate_stream, join_static, start, upsert

LIVE_STATE_MART = "analytics.live_erbs_uf"
LIVE_STAGED_INDICATORS = "analytics.live_stg_indicadores"
LIVE_INDICATOR_MART = "analytics.live_indicadores"

STATE_GROUP_KEY = ["uf", "cod_uf", "cod_area", "prestadora"]
STAGED_KEY = ["ano", "mes", "prestadora", "codigo_ibge", "uf", "municipio"]

ARCHIVE_SCHEMA = f"{IDENTITY_SCHEMA}, content binary"
LICENCE_SCHEMA = (
    "codigo_ibge bigint, empresa_estacao string, numero_estacao string, geracao string"
)
INDICATOR_SCHEMA = """ano int, mes int, codigo_ibge bigint, prestadora string, uf string, municipio string,
    servico string, tipo string, indicador string, resultado string, numero_de_medidas string,
    numero_de_coletores string"""


def ingest_archives(
    archives: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Ingest each station and indicator archive into its raw table exactly once, and quarantine rejected archives.

    Each batch becomes one load of the collect job, and only that load is published. A replayed batch skips
    archives that are already converted, so the job first publishes all committed loads on startup.
    """
    converted = converted_files(warehouse, FACT_SOURCES)
    publish_raw_tables(warehouse, converted, converted.ledger())

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        for load in converted.convert(batch_df):
            publish_load(warehouse, converted, load)

    return start(
        filter_by_sources(archives, FACT_SOURCES),
        warehouse,
        STATIONS.table,
        write_batch,
        trigger_interval,
    )


def select_countable_licences(raw_df: DataFrame) -> DataFrame:
    """Select the columns the station marts need from licences with a non-null generation, encoded as a bit flag."""
    return models.STATIONS.apply(raw_df.filter("geracao IS NOT NULL")).select(
        col("codigo_ibge").alias("cod_ibge"),
        "prestadora",
        "numero_estacao",
        expr(sql.generation_bit("geracao")).alias("generations"),
    )


def maintain_state_mart(
    licences: DataFrame,
    municipalities: DataFrame,
    area_codes: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain `analytics.live_erbs_uf` to match the state mart over all raw licence rows received so far.

    Each counted station number has its own state store key, so a large UF or carrier is spread across all tasks.
    """
    regions = warehouse.spark.sql(
        marts.regions_sql("{register}", "{codes}"),
        register=municipalities,
        codes=area_codes,
    )
    enriched = join_static(
        select_countable_licences(licences), regions, "cod_ibge"
    ).drop("cod_ibge")
    counts = (
        deduplicate_stream(enriched)
        .groupBy(STATE_GROUP_KEY)
        .agg(*map(expr, marts.STATION_COUNT_EXPRS))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(warehouse, LIVE_STATE_MART, batch_df, STATE_GROUP_KEY)

    return start(counts, warehouse, LIVE_STATE_MART, write_batch, trigger_interval)


def maintain_indicator_mart(
    raw_df: DataFrame,
    municipalities: DataFrame,
    area_codes: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain `analytics.live_indicadores` to match the indicator mart over all raw indicator rows received so far.

    The staging model runs as a streaming aggregation. The mart has no unique key, so the staged rows are
    upserted and the affected monthly partitions are recomputed from them.
    """
    staged = models.INDICATORS.apply(raw_df, rules=rules).filter(
        f"mesdatper >= {rules.first_period}"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(warehouse, LIVE_STAGED_INDICATORS, batch_df, STAGED_KEY, "mesdatper")
        partitions_df = warehouse.partitions_like(
            LIVE_STAGED_INDICATORS, batch_df, "mesdatper"
        )
        mart_df = models.INDICATOR_MART.apply(
            partitions_df, municipalities, area_codes, rules=rules
        )
        warehouse.replace_partitions(LIVE_INDICATOR_MART, mart_df, "mesdatper")

    return start(staged, warehouse, LIVE_INDICATOR_MART, write_batch, trigger_interval)
