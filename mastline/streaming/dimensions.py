"""Incrementally maintain the state and indicator marts as facts arrive and municipalities and area codes change.

Facts are deduplicated or aggregated in streaming state, independently of the dimensions, and then persisted. Each
batch joins the dimensions to only the stations and months affected by its facts or dimension changes. Appends are
keyed by batch ID, so a replayed batch can recover the tables' prior contents and produces the same rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, when
from pyspark.sql.streaming import StreamingQuery

from mastline.functions import sql
from mastline.functions.periods import PERIOD_COLUMN
from mastline.operators.relational import (
    first_per_group,
    join_null_safe,
    join_dimension,
    union_all,
)
from mastline.plans import marts, models
from mastline.rules import DEFAULT_RULES, Rules
from mastline.sources import specs
from mastline.sources.storage import scratch_folder
from mastline.sources.warehouse import LOAD_ID, Warehouse
from mastline.streaming.marts import (
    LIVE_INDICATOR_MART,
    LIVE_STAGED_INDICATORS,
    LIVE_STATE_MART,
    STAGED_KEY,
    STATE_GROUP_KEY,
    select_countable_licences,
)
from mastline.streaming.runtime import deduplicate_stream, start, upsert

DIMENSION_CHANGES = "raw.dimension_changes"
LIVE_LICENCES = "analytics.live_licences"
STATE_MART_STEPS = "analytics.live_erbs_uf_steps"

CHANGE_SCHEMA = """change_id bigint, published_at timestamp_ntz, source_name string, codigo_ibge bigint,
    removed boolean, nome_municipio string, cod_uf int, uf string, cn int"""

_STATION_KEY = ["prestadora", "numero_estacao"]


@dataclass(frozen=True)
class Geography:
    """The staged municipality and area code dimensions."""

    municipalities: DataFrame
    area_codes: DataFrame

    def after(self, changes: DataFrame) -> "Geography":
        """Return the dimensions with each IBGE code's latest published change applied as an upsert or delete."""
        newest_first = [desc("published_at"), desc("change_id")]
        latest_changes = first_per_group(
            changes, ["source_name", "codigo_ibge"], newest_first
        )

        def apply_changes(
            dimension: DataFrame, source: specs.Source, upserts: DataFrame
        ) -> DataFrame:
            codes = latest_changes.filter(col("source_name") == source.name).selectExpr(
                "codigo_ibge AS cod_ibge"
            )
            return dimension.join(codes, "cod_ibge", "left_anti").unionByName(upserts)

        def get_upserts(source: specs.Source) -> DataFrame:
            return latest_changes.filter(col("source_name") == source.name).filter(
                "removed IS NOT TRUE"
            )

        municipality_upserts = get_upserts(specs.MUNICIPALITIES).withColumnRenamed(
            "codigo_ibge", "codigo_municipio_completo"
        )
        area_code_upserts = get_upserts(specs.AREA_CODES).selectExpr(
            "codigo_ibge AS cod_ibge", "cn"
        )
        return Geography(
            apply_changes(
                self.municipalities,
                specs.MUNICIPALITIES,
                models.MUNICIPALITIES.apply(municipality_upserts),
            ),
            apply_changes(self.area_codes, specs.AREA_CODES, area_code_upserts),
        )

    def tallies(self, licences: DataFrame, sign: int) -> DataFrame:
        """Count distinct `stations` and `numbered` stations per state mart group and generation, times `sign`."""
        query = marts.regions_sql("{register}", "{codes}")
        regions = licences.sparkSession.sql(
            query, register=self.municipalities, codes=self.area_codes
        )
        enriched = (
            join_dimension(licences, regions, "cod_ibge")
            .select(*STATE_GROUP_KEY, "generations", "numero_estacao")
            .distinct()
        )
        counts = (sign * count("*")).alias("stations"), (
            sign * count("numero_estacao")
        ).alias("numbered")
        return enriched.groupBy(*STATE_GROUP_KEY, "generations").agg(*counts)


def maintain_marts(
    licences: DataFrame,
    indicators: DataFrame,
    changes: DataFrame,
    initial_dims: Geography,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain both live marts to match a full recompute over all facts and dimension changes received so far.

    Changes are applied on top of `initial_dims`, which must be the same on every restart. This job replaces the
    two single-mart jobs, so it needs a warehouse that they do not write to.
    """
    source_names = sql.format_literals(
        [specs.MUNICIPALITIES.name, specs.AREA_CODES.name]
    )
    streams = {
        "licence": deduplicate_stream(select_countable_licences(licences)),
        "report": models.INDICATORS.apply(indicators, rules=rules).filter(
            col(PERIOD_COLUMN) >= rules.first_period
        ),
        "change": changes.filter(
            f"codigo_ibge IS NOT NULL AND source_name IN ({source_names})"
        ),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_licences, reports, new_changes = (
            batch_df.dropna(subset=name).select(f"{name}.*") for name in streams
        )
        load_id = f"batch-{batch_id}"
        codes = new_changes.selectExpr("codigo_ibge AS cod_ibge")
        warehouse.append(DIMENSION_CHANGES, new_changes.hint("rebalance"), load_id)
        warehouse.append(LIVE_LICENCES, new_licences.hint("rebalance"), load_id)
        all_changes = warehouse.table(DIMENSION_CHANGES)
        before = initial_dims.after(all_changes.filter(col(LOAD_ID) != load_id))
        after = initial_dims.after(all_changes)
        _update_state_mart(warehouse, load_id, codes, before, after)
        _update_indicator_mart(warehouse, reports, codes, after, rules)

    combined_stream = union_all(
        stream.select(struct("*").alias(name)) for name, stream in streams.items()
    )
    return start(
        combined_stream, warehouse, LIVE_INDICATOR_MART, write_batch, trigger_interval
    )


def _update_state_mart(
    warehouse: Warehouse,
    load_id: str,
    codes: DataFrame,
    before: Geography,
    after: Geography,
) -> None:
    """Update the state mart by retracting the affected stations' previous counts and adding their current counts.

    A station is keyed by carrier and station number across all municipalities, so counts are additive across stations.
    """
    licences = warehouse.table(LIVE_LICENCES)
    is_new = col(LOAD_ID) == load_id
    affected_keys = (
        licences.filter(is_new)
        .unionByName(licences.join(codes, "cod_ibge", "left_semi"))
        .select(_STATION_KEY)
    )

    with scratch_folder(warehouse.spark, "touched") as scratch:
        join_null_safe(
            licences, affected_keys.distinct(), _STATION_KEY, "left_semi"
        ).write.parquet(f"{scratch}/licences")
        affected_licences = warehouse.spark.read.schema(licences.schema).parquet(
            f"{scratch}/licences"
        )
        deltas = before.tallies(affected_licences.filter(~is_new), -1).unionByName(
            after.tallies(affected_licences, 1)
        )
        warehouse.append(STATE_MART_STEPS, deltas.hint("rebalance"), load_id)

    grouped_deltas = warehouse.table(STATE_MART_STEPS).groupBy(
        *STATE_GROUP_KEY, "generations"
    )
    totals = grouped_deltas.agg(
        *(F.sum(name).alias(name) for name in ("stations", "numbered"))
    ).filter("stations > 0")
    counts = (
        F.sum(when(col("generations") == bit, col("numbered"))).alias(name)
        for name, bit in zip(marts.COUNT_COLUMNS, sql.GENERATION_BITS.values())
    )
    warehouse.replace_table(
        LIVE_STATE_MART, totals.groupBy(STATE_GROUP_KEY).agg(*counts)
    )


def _update_indicator_mart(
    warehouse: Warehouse,
    reports: DataFrame,
    codes: DataFrame,
    current_dims: Geography,
    rules: Rules,
) -> None:
    """Upsert the staged reports, then recompute months with new reports or any report for a changed IBGE code."""
    upsert(warehouse, LIVE_STAGED_INDICATORS, reports, STAGED_KEY, PERIOD_COLUMN)
    staged = warehouse.table(LIVE_STAGED_INDICATORS)
    affected_reports = reports.unionByName(
        staged.join(codes.toDF("codigo_ibge"), "codigo_ibge", "left_semi")
    )
    periods = [
        row[0] for row in affected_reports.select(PERIOD_COLUMN).distinct().collect()
    ]
    partitions_df = staged.filter(col(PERIOD_COLUMN).isin(periods))
    mart_df = models.INDICATOR_MART.apply(
        partitions_df, current_dims.municipalities, current_dims.area_codes, rules=rules
    )
    warehouse.replace_partitions(
        LIVE_INDICATOR_MART, mart_df, PERIOD_COLUMN, also=periods
    )
