"""Monthly service quality reports across locations and carriers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    grouping,
    isnull,
    lit,
    rank,
    struct,
    try_divide,
    when,
)

from mastline.operators.quantiles import exact_quantiles
from mastline.operators.relational import stack_columns
from mastline.plans.entities import READING_KEY, unpivot_reports
from mastline.rules import DEFAULT_RULES, INDICATORS, Rules


def summarize_sample_validity(
    mart: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize valid sample counts and the measurement shortfall per month, state and carrier."""
    valid_rows = count_if(col("validade_estatistica") == 1)
    shortfall = greatest(
        rules.min_measurements - col("numero_medidas").cast("bigint"), lit(0)
    )
    return mart.groupBy("mesdatper", "cod_uf", "prestadora").agg(
        count("*").alias("mart_rows"),
        valid_rows.alias("valid_rows"),
        count_if(isnull("numero_medidas")).alias("unknown_rows"),
        (valid_rows / count("*")).alias("valid_share"),
        F.sum(shortfall).alias("shortfall"),
    )


def compute_validity_sensitivity(
    mart: DataFrame, thresholds: Sequence[int] = (30, 60, 109, 200, 400)
) -> DataFrame:
    """Count each carrier's mart rows and cities that would have a valid sample at each `min_measurements` threshold."""
    is_valid = col("numero_medidas") >= col("min_measurements")
    return (
        mart.withColumn("min_measurements", explode(lit(list(thresholds))))
        .groupBy("prestadora", "min_measurements", "cod_ibge")
        .agg(count("*").alias("rows"), count_if(is_valid).alias("valid"))
        .groupBy("prestadora", "min_measurements")
        .agg(
            F.sum("valid").alias("valid_rows"),
            (F.sum("valid") / F.sum("rows")).alias("valid_share"),
            count_if(col("valid") > 0).alias("cities_ever_valid"),
            count_if(col("valid") == col("rows")).alias("cities_always_valid"),
        )
    )


def compute_regional_means(mart: DataFrame) -> DataFrame:
    """Compute state and national means of the mart's valid results, both weighted by sample size and unweighted.

    Multiple rows for a city are pre-aggregated before unpivoting, so counting cities needs no distinct count.
    """
    city_keys = ["mesdatper", "prestadora", "cod_ibge"]
    level = when(grouping("cod_uf") == 0, "state").otherwise("nation")
    return (
        mart.filter("validade_estatistica = 1")
        .groupingSets([[*city_keys, "cod_uf"], city_keys], *city_keys, "cod_uf")
        .agg(
            level.alias("level"),
            *(
                _partial_mean_aggregates(col(name.lower())).alias(name)
                for name in INDICATORS
            ),
        )
        .select(
            "level",
            "cod_uf",
            *city_keys,
            stack_columns({name: name for name in INDICATORS}, "indicador", "sums"),
        )
        .filter("sums.observations > 0")
        .groupBy("level", "cod_uf", "mesdatper", "prestadora", "indicador")
        .agg(
            count("*").alias("cities"),
            F.sum("sums.weight").alias("total_weight"),
            (F.sum("sums.weighted") / F.sum("sums.weight")).alias("weighted_mean"),
            (F.sum("sums.plain") / F.sum("sums.observations")).alias("plain_mean"),
        )
    )


def compute_percentiles(reports: DataFrame) -> DataFrame:
    """Compute the exact 10th, 50th and 90th percentiles across municipalities, per month, carrier and indicator."""
    group_keys = ["mesdatper", "prestadora", "indicador"]
    percentiles = exact_quantiles(
        unpivot_reports(reports), group_keys, "valor", p10=0.1, p50=0.5, p90=0.9
    )
    return percentiles.withColumnRenamed("size", "cities")


def rank_carriers(reports: DataFrame) -> DataFrame:
    """Rank carriers by descending value within each municipality, month and indicator."""
    value = col("valor")
    rank_window = Window.partitionBy("mesdatper", "codigo_ibge", "indicador").orderBy(
        value.desc()
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carrier_count = count("*").over(full_window)
    # Sum the other rows directly: subtracting a very large current value from the total would lose precision.
    frames = rank_window.rowsBetween(
        Window.unboundedPreceding, -1
    ), rank_window.rowsBetween(1, Window.unboundedFollowing)
    preceding_sum, following_sum = (
        coalesce(F.sum(value).over(frame), lit(0.0)) for frame in frames
    )
    return unpivot_reports(reports.repartition("mesdatper", "codigo_ibge")).select(
        *READING_KEY,
        value,
        carrier_count.cast("int").alias("carriers"),
        rank().over(rank_window).alias("quality_rank"),
        (F.max(value).over(full_window) - value).alias("gap_to_best"),
        try_divide(preceding_sum + following_sum, carrier_count - 1).alias(
            "rivals_mean"
        ),
    )


def _partial_mean_aggregates(value: Column) -> Column:
    """Return partial aggregates of an indicator's finite values for computing weighted and unweighted means."""
    finite_value = when(F.abs(value) < float("inf"), value)
    weight = when(finite_value.isNotNull(), col("numero_medidas"))
    return struct(
        count(finite_value).alias("observations"),
        F.sum(finite_value).alias("plain"),
        F.sum(weight).alias("weight"),
        F.sum(value * weight).alias("weighted"),
    )
