"""Core entities for the analyses: cities, stations, networks, reports, readings and series.

The marts reproduce the published figures, including their quirks. This module uses the strict definitions:

- a city is one municipality code;
- a station is one carrier and station number;
- a network is one carrier in one city;
- a report is one network's indicators in one month, and a reading is one indicator of a report;
- a series is one network's monthly readings of one indicator.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    create_map,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from mastline.functions import sql
from mastline.functions.generations import generation_mask
from mastline.functions.geo import is_valid_position
from mastline.functions.periods import period_to_month_index
from mastline.operators.relational import stack_columns
from mastline.plans.staging import INDICATOR_COLUMNS, is_mobile
from mastline.rules import DEFAULT_RULES, INDICATORS, Rules

STATION_KEY = ["prestadora", "numero_estacao"]
NETWORK_KEY = ["codigo_ibge", "prestadora"]
REPORT_KEY = ["mesdatper", *NETWORK_KEY]
READING_KEY = [*REPORT_KEY, "indicador"]
SERIES_KEY = [*NETWORK_KEY, "indicador"]

_MEASUREMENT_COLUMNS = (
    "freq_tx_mhz",
    "largura_mhz",
    "potencia_w",
    "latitude",
    "longitude",
)


def licences(staged_df: DataFrame) -> DataFrame:
    """Return the staged station rows with any string measurement columns parsed as numbers."""
    string_columns = [
        name
        for name, dtype in staged_df.dtypes
        if name in _MEASUREMENT_COLUMNS and dtype == "string"
    ]
    return staged_df.withColumns(
        {name: expr(sql.parse_result(name)) for name in string_columns}
    )


def cities(municipalities_df: DataFrame) -> DataFrame:
    """Deduplicate staged municipalities by non-null `cod_ibge`, taking the minimum name (`cidade`) and `cod_uf`."""
    return (
        municipalities_df.filter("cod_ibge IS NOT NULL")
        .groupBy("cod_ibge")
        .agg(F.min("municipio").alias("cidade"), F.min("cod_uf").alias("cod_uf"))
    )


def aggregate_by_station(
    licences_df: DataFrame, *agg_exprs: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate staged licence rows by station and any additional grouping columns in `within`.

    Null carriers are filtered out after grouping, because filtering first would make Spark clean each label twice.
    """
    return (
        licences_df.filter("numero_estacao IS NOT NULL")
        .groupBy(*within, *STATION_KEY)
        .agg(count("prestadora").alias("with_carrier"), *agg_exprs)
        .filter("with_carrier > 0")
        .drop("with_carrier")
    )


def get_city_stations(licences_df: DataFrame) -> DataFrame:
    """Return the `generations` bitmask for each city and station pair with at least one known generation."""
    with_city_df = licences_df.filter("codigo_ibge IS NOT NULL")
    return aggregate_by_station(
        with_city_df, generation_mask().alias("generations"), within=["codigo_ibge"]
    ).filter("generations > 0")


def parse_licence_date() -> Column:
    """Parse the licence date, returning null if it is invalid."""
    return expr(sql.parse_date("data_licenciamento"))


def min_position() -> Column:
    """Return an aggregate that picks a station's position as its minimum valid (latitude, longitude) pair.

    `min` over a struct forces a sort-based aggregation, so deduplicate repeated coordinates first.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    return F.min(
        when(is_valid_position(latitude, longitude), struct(latitude, longitude))
    )


def get_station_positions(
    licences_df: DataFrame, lowest: Sequence[str] = ()
) -> DataFrame:
    """Return `latitude`, `longitude` and the minimum of each column in `lowest` per station with a valid position."""
    return (
        aggregate_by_station(licences_df, within=["latitude", "longitude", *lowest])
        .groupBy(STATION_KEY)
        .agg(
            min_position().alias("position"),
            *(F.min(name).alias(name) for name in lowest),
        )
        .filter("position IS NOT NULL")
        .select(*STATION_KEY, *lowest, "position.*")
    )


def parse_indicators(
    raw_df: DataFrame, keep: Sequence[str] = (), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse each raw indicator row into its reading key, `valor` and `medidas`. `valor` is null for unusable rows.

    A usable row is a mobile row with a valid month, a municipality code, a carrier, one of the eight indicators
    and a finite result.
    """
    typed_df = raw_df.selectExpr(
        f"{sql.strict_integer('ano')} AS ano",
        f"{sql.strict_integer('mes')} AS mes",
        f"{sql.municipality_code('codigo_ibge')} AS codigo_ibge",
        f"{sql.cleaned('prestadora')} AS prestadora",
        f"{sql.cleaned('indicador')} AS indicador",
        f"{sql.parse_result('resultado')} AS result",
        f"{sql.parse_count('numero_de_medidas')} AS medidas",
        f"{_has_report_key(rules)} AS keyed",
        *keep,
    )
    period_expr = "if(keyed, ano * 100 + mes, NULL) AS mesdatper"
    is_usable = f"keyed AND indicador IN ({sql.format_literals(INDICATORS)}) AND abs(result) < double('Infinity')"
    return typed_df.selectExpr(
        period_expr,
        *SERIES_KEY,
        f"if({is_usable}, result, NULL) AS valor",
        "medidas",
        *keep,
    )


def get_usable_indicators(
    raw_df: DataFrame, keep: Sequence[str] = (), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return only the usable rows from `parse_indicators`."""
    return parse_indicators(raw_df.filter(_has_report_key(rules)), keep, rules).filter(
        "valor IS NOT NULL"
    )


def reports(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pivot to one row per report: maximum usable results in `ind1` to `ind8`, sample counts in the `medidas` array.

    Analyses start from this wide format, which has an eighth of the rows to group and shuffle, and unpivot it
    into readings only when needed.
    """

    def max_for_indicator(measure: str, indicator: str) -> Column:
        return expr(
            f"max({measure}) FILTER (WHERE indicador = '{indicator}' AND valor IS NOT NULL)"
        )

    result_exprs = [
        max_for_indicator("valor", indicator).alias(indicator.lower())
        for indicator in INDICATORS
    ]
    sample_counts = array(
        *(max_for_indicator("medidas", indicator) for indicator in INDICATORS)
    )
    return (
        parse_indicators(raw_df.filter(_has_report_key(rules)), rules=rules)
        .groupBy(REPORT_KEY)
        .agg(*result_exprs, sample_counts.alias("medidas"))
        .filter(coalesce(*INDICATOR_COLUMNS).isNotNull())
    )


def unpivot_reports(reports_df: DataFrame) -> DataFrame:
    """Unpivot reports to long format: one row per reading, with its `valor` and `medidas`."""
    index = col("slot")
    return (
        reports_df.select(
            *REPORT_KEY,
            "medidas",
            posexplode(array(*INDICATOR_COLUMNS)).alias("slot", "valor"),
        )
        .filter("valor IS NOT NULL")
        .select(
            *REPORT_KEY,
            indicator_name_at(index).alias("indicador"),
            "valor",
            col("medidas")[index].alias("medidas"),
        )
    )


def build_time_series(reports_df: DataFrame) -> DataFrame:
    """Return readings with a `month` index, partitioned by network so grouping by series needs no further shuffle.

    A network has one report per month, so the number of months bounds the rows per partition key.
    """
    return unpivot_reports(reports_df.repartition(*NETWORK_KEY)).withColumn(
        "month", period_to_month_index(col("mesdatper"))
    )


def compute_network_means(reports_df: DataFrame) -> DataFrame:
    """Compute each network's unweighted means over all months, as `ind1` to `ind8`."""
    return reports_df.groupBy(NETWORK_KEY).agg(
        *(avg(name).alias(name) for name in INDICATOR_COLUMNS)
    )


def compute_series_means(reports_df: DataFrame) -> DataFrame:
    """Compute the unweighted mean of each series over all its months, as `quality`."""
    stacked_means = stack_columns(
        dict(zip(INDICATORS, INDICATOR_COLUMNS, strict=True)), "indicador", "quality"
    )
    return (
        compute_network_means(reports_df)
        .select(*NETWORK_KEY, stacked_means)
        .filter("quality IS NOT NULL")
    )


def indicator_name_at(index: Column) -> Column:
    """Return the name of the indicator at the given zero-based index in a report."""
    return lit(list(INDICATORS))[index]


def get_indicator_value(indicator_column: str) -> Column:
    """Look up the value of the indicator named in `indicator_column` from a report's `ind1` to `ind8`."""
    entries = [entry for name in INDICATORS for entry in (lit(name), name.lower())]
    return create_map(*entries)[col(indicator_column)]


def _has_report_key(rules: Rules) -> str:
    """Return the part of the usable-row predicate that needs no string parsing and so is pushed down to Parquet."""
    year = sql.strict_integer("ano")
    month = sql.strict_integer("mes")
    return f"""({is_mobile(rules)} AND codigo_ibge IS NOT NULL AND prestadora IS NOT NULL
        AND {year} >= 1000 AND {year} <= 9999 AND {month} >= 1 AND {month} <= 12)"""
