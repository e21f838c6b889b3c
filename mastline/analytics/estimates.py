"""Approximate analytics using sketches and samples of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    bool_or,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from mastline.operators.relational import join_null_safe, join_dimension, top_per_group
from mastline.plans.entities import STATION_KEY, aggregate_by_station, unpivot_reports
from mastline.rules import GENERATIONS
from mastline.sources.storage import materialize

# Sketches of 2^14 entries have a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def build_station_sketches(licences: DataFrame, cities: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of distinct stations per city and generation, and attach the city's state."""
    return (
        _filter_valid_licences(licences)
        .select("cod_ibge", "geracao", xxhash64(*STATION_KEY).alias("station"))
        .groupBy("cod_ibge", "geracao")
        .agg(hll_sketch_agg("station", HLL_LG_CONFIG_K).alias("sketch"))
        .join(cities.select("cod_ibge", "cod_uf"), "cod_ibge")
    )


def estimate_station_counts(sketches: DataFrame) -> DataFrame:
    """Merge city sketches to estimate distinct stations per state and nationally, by generation and for `ALL`."""
    level = when(grouping("cod_uf") == 0, "state").otherwise("nation")
    return (
        sketches.groupBy("cod_uf", "geracao")
        .agg(hll_union_agg("sketch").alias("sketch"))
        .cube("cod_uf", "geracao")
        .agg(
            level.alias("level"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("stations_estimate"),
        )
        .fillna({"geracao": "ALL"})
        .select("level", "cod_uf", "geracao", "stations_estimate")
    )


def estimate_indicator_quantiles(
    reports: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles per carrier and indicator across all months and municipalities."""
    quantiles = approx_percentile(
        "valor", list(_QUANTILES.values()), int(1 / rank_error)
    )
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return (
        unpivot_reports(reports)
        .groupBy("prestadora", "indicador")
        .agg(count("*").alias("readings"), *quantile_cols)
    )


def estimate_carrier_overlap(licences: DataFrame) -> DataFrame:
    """Estimate the union size and Jaccard similarity of the municipalities served, per carrier pair and generation.

    Carriers are aggregated to theta sketches before the self-join, so the join is no larger than the result.
    """
    sketches = (
        _filter_valid_licences(licences)
        .groupBy("geracao", "prestadora")
        .agg(theta_sketch_agg("cod_ibge", HLL_LG_CONFIG_K))
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", HLL_LG_CONFIG_K))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return (
        sketches.toDF("geracao", "prestadora_a", "a")
        .join(sketches.toDF("geracao", "prestadora_b", "b"), "geracao")
        .filter("prestadora_a < prestadora_b")
        .withColumns(
            {
                "union_estimate": union_size,
                "overlap_estimate": least(intersection_size / union_size, lit(1)),
            }
        )
        .drop("a", "b")
    )


def draw_stratified_sample(
    licences: DataFrame, cities: DataFrame, per_stratum: int = 30, seed: int = 0
) -> DataFrame:
    """Sample up to `per_stratum` stations per state and carrier, with weights that scale to the population.

    Stations are ordered by a seeded hash of their key, so the sample is deterministic on any cluster.
    """
    has_5g = bool_or(col("geracao").eqNullSafe("5G"))
    stations = aggregate_by_station(
        licences, F.min("codigo_ibge").alias("cod_ibge"), has_5g.alias("has_5g")
    )
    population = materialize(
        join_dimension(stations, cities.select("cod_ibge", "cod_uf"), "cod_ibge").drop(
            "cod_ibge"
        )
    )

    stratum_keys = ["cod_uf", "prestadora"]
    sample_order = [xxhash64(lit(seed), *STATION_KEY), "numero_estacao"]
    sample = top_per_group(population, stratum_keys, sample_order, per_stratum, "draw")
    stratum_size = count("*")
    weight = stratum_size / least(stratum_size, lit(per_stratum))
    strata = population.groupBy(stratum_keys).agg(
        stratum_size.alias("stratum_size"), weight.alias("weight")
    )
    return join_null_safe(
        sample.select(*stratum_keys, "draw", "numero_estacao", "has_5g"),
        strata,
        stratum_keys,
    )


def _filter_valid_licences(licences: DataFrame) -> DataFrame:
    complete_rows = licences.dropna(
        subset=["codigo_ibge", *STATION_KEY]
    ).withColumnRenamed("codigo_ibge", "cod_ibge")
    return complete_rows.filter(col("geracao").isin(*GENERATIONS))
