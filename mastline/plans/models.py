"""Define the eight models with their inputs and checks, and publish them to the `analytics` schema."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, count, lit

from mastline.operators.checks import LATEST_PERIOD, UNIQUE, Check, not_null
from mastline.operators.relational import union_with_labels
from mastline.plans import marts, staging
from mastline.rules import DEFAULT_RULES, Rules
from mastline.sources import specs
from mastline.sources.specs import Source
from mastline.sources.storage import materialize, create_literal_df
from mastline.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Model:
    """A named query over raw tables or other models."""

    name: str
    purpose: str
    query: Callable[..., str]
    inputs: tuple["Source | Model", ...]
    checks: tuple[Check, ...]
    order_by: tuple[str, ...] = ()

    partition_by: str | None = None
    """The partition column. If set, the model is materialized as a table; otherwise it is a view."""

    control_total: str | None = None
    """An aggregate expression used as a quick reconciliation check between builds."""

    @property
    def table(self) -> str:
        return f"analytics.{self.name}"

    @property
    def materialized(self) -> str:
        return "table" if self.partition_by else "view"

    def apply(self, *inputs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Apply the model to batch or streaming DataFrames given in `self.inputs` order. The result is unsorted."""
        dfs_by_name = {
            source.name: df for source, df in zip(self.inputs, inputs, strict=True)
        }
        return inputs[0].sparkSession.sql(
            self.query(*(f"{{{name}}}" for name in dfs_by_name), rules), **dfs_by_name
        )

    def sorted(self, df: DataFrame) -> DataFrame:
        """Sort by the model's `order_by` columns, if any, with nulls last."""
        return df.orderBy(*map(asc_nulls_last, self.order_by)) if self.order_by else df


_TOTAL_STATIONS_EXPR = " + ".join(
    f"coalesce(sum({name}), 0)" for name in marts.COUNT_COLUMNS
)
_VALID_ROW_COUNT_EXPR = "coalesce(sum(validade_estatistica), 0)"

MUNICIPALITIES = Model(
    "stg_ibge_municipios",
    "The register of municipalities",
    staging.municipalities,
    inputs=(specs.MUNICIPALITIES,),
    checks=(
        *not_null("cod_ibge", "municipio", "cod_uf", "uf"),
        Check(UNIQUE, "cod_ibge"),
    ),
)
AREA_CODES = Model(
    "stg_areas_locais",
    "The current area code of each municipality",
    staging.area_codes,
    inputs=(specs.AREA_CODES,),
    checks=(*not_null("cod_ibge", "cn"), Check(UNIQUE, "cod_ibge")),
)
STATIONS = Model(
    "stg_estacoes_smp",
    "Station licences with clean labels",
    staging.stations,
    inputs=(specs.STATIONS,),
    checks=not_null("prestadora", "numero_estacao"),
)
INDICATORS = Model(
    "stg_indicadores_rqual",
    "Monthly mobile quality, with the size and validity of its sample",
    staging.indicators,
    inputs=(specs.INDICATORS,),
    checks=not_null("mesdatper", "prestadora", "codigo_ibge"),
    control_total=_VALID_ROW_COUNT_EXPR,
)
NATIONAL_MART = Model(
    "vw_erbs_br",
    "Stations per carrier and generation",
    marts.stations_by_carrier,
    inputs=(STATIONS, MUNICIPALITIES),
    checks=not_null("prestadora"),
    order_by=("prestadora",),
    control_total=_TOTAL_STATIONS_EXPR,
)
STATE_MART = Model(
    "vw_erbs_uf",
    "Stations per state, area code, carrier and generation",
    marts.stations_by_state,
    inputs=(STATIONS, MUNICIPALITIES, AREA_CODES),
    checks=not_null("uf", "prestadora"),
    order_by=("uf", "cod_uf", "prestadora"),
    control_total=_TOTAL_STATIONS_EXPR,
)
CITY_MART = Model(
    "vw_erbs_cid",
    "Stations per municipality, carrier and generation",
    marts.stations_by_city,
    inputs=(STATIONS, MUNICIPALITIES, AREA_CODES),
    checks=not_null("cidade", "capital", "prestadora"),
    order_by=("uf", "cod_uf", "cod_ibge", "prestadora"),
    control_total=_TOTAL_STATIONS_EXPR,
)
INDICATOR_MART = Model(
    "vw_indicadores",
    "Monthly quality per municipality and carrier",
    marts.monthly_quality,
    inputs=(INDICATORS, MUNICIPALITIES, AREA_CODES),
    checks=(
        *not_null("mesdatper", "cn", "cidade"),
        Check(LATEST_PERIOD, "mesdatper", INDICATORS.name),
    ),
    order_by=("mesdatper", "uf", "cod_ibge", "prestadora"),
    partition_by="mesdatper",
    control_total=_VALID_ROW_COUNT_EXPR,
)

STAGING = (MUNICIPALITIES, AREA_CODES, STATIONS, INDICATORS)
MARTS = (NATIONAL_MART, STATE_MART, CITY_MART, INDICATOR_MART)
MODELS = (*STAGING, *MARTS)


def publish(
    warehouse: Warehouse, models: Iterable[Model] = MODELS, rules: Rules = DEFAULT_RULES
) -> None:
    """Build the models in the given order from the warehouse's raw tables and register them in the catalog."""
    for model in models:
        for source in model.inputs:
            if isinstance(source, Source):
                warehouse.attach(source.table)
        query = model.query(*(source.table for source in model.inputs), rules)
        if model.partition_by:
            warehouse.replace_table(
                model.table, warehouse.spark.sql(query), model.partition_by
            )
        else:
            order_by = ", ".join(f"{column} NULLS LAST" for column in model.order_by)
            warehouse.create_view(
                model.table, f"{query} ORDER BY {order_by}" if order_by else query
            )
        warehouse.create_alias(model.table)


def attach(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> None:
    """Register the tables and views of a warehouse built by an earlier session, without recomputing any table."""
    for name in warehouse.table_names():
        warehouse.attach(name)
    publish(warehouse, (model for model in MODELS if not model.partition_by), rules)
    if warehouse.has_table(INDICATOR_MART.table):
        warehouse.create_alias(INDICATOR_MART.table)


def read_current_snapshot(
    warehouse: Warehouse, relation: Source | Model, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Read an unsorted snapshot of a raw table or published model.

    Views are evaluated directly over the table directories instead of through the catalog, so later publishes
    by this or another warehouse do not change the result.
    """
    if isinstance(relation, Source) or relation.partition_by:
        return warehouse.table(relation.table)
    return relation.apply(
        *(
            read_current_snapshot(warehouse, source, rules)
            for source in relation.inputs
        ),
        rules=rules,
    )


def describe_models(warehouse: Warehouse) -> DataFrame:
    """Return the materialization (view or table), row count and column names of each published model."""

    def describe_model(model: Model) -> DataFrame:
        df = warehouse.spark.table(model.table)
        return df.agg(
            lit(model.materialized).alias("materialized"),
            count("*").alias("row_count"),
            lit(",".join(sorted(df.columns))).alias("column_names"),
        )

    return materialize(
        union_with_labels(
            "model", {model.name: describe_model(model) for model in MODELS}
        )
    )


def dictionary(warehouse: Warehouse) -> DataFrame:
    """Build a data dictionary with each published column's type and checks, and its model's inputs and purpose."""
    rows = [
        (
            model.name,
            column,
            dtype,
            [check.kind for check in model.checks if check.column == column],
            [source.table for source in model.inputs],
            model.purpose,
        )
        for model in MODELS
        for column, dtype in warehouse.spark.table(model.table).dtypes
    ]
    schema = "model string, column_name string, type string, checks array<string>, reads array<string>, purpose string"
    return create_literal_df(warehouse.spark, rows, schema)


def resolve_build_order(model: Model) -> list[Model]:
    """Return the model's direct upstream models, followed by the model itself."""
    return [*(source for source in model.inputs if isinstance(source, Model)), model]
