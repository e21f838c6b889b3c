"""Reports relating station counts to service quality, and city-adjusted carrier comparisons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    desc,
    isnull,
    least,
    log,
    month,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
    year,
    zeroifnull,
)

from mastline.analytics.stations import network_sizes
from mastline.functions.periods import period_to_month_index
from mastline.operators.effects import compute_adjusted_means
from mastline.operators.relational import first_per_group
from mastline.plans.entities import (
    NETWORK_KEY,
    SERIES_KEY,
    parse_licence_date,
    unpivot_reports,
    build_time_series,
    compute_series_means,
)

# Value ranges and correlations below this tolerance are treated as floating-point error.
_EPSILON = 1e-9


def build_city_scorecard(licences: DataFrame, reports: DataFrame) -> DataFrame:
    """Return station counts and the lowest latest indicator per carrier and municipality, flagging missing data."""
    latest_quality = (
        unpivot_reports(first_per_group(reports, NETWORK_KEY, [desc("mesdatper")]))
        .groupBy(NETWORK_KEY)
        .agg(
            F.max("mesdatper").alias("latest_period"),
            count("*").cast("int").alias("indicators"),
            F.min(struct("valor", "indicador")).alias("weakest"),
        )
    )
    presence = (
        when(isnull("weakest"), "stations_only")
        .when(isnull("stations"), "quality_only")
        .otherwise("both")
    )
    return (
        network_sizes(licences)
        .join(latest_quality, NETWORK_KEY, "full")
        .select(
            *NETWORK_KEY,
            presence.alias("presence"),
            zeroifnull("stations").alias("stations"),
            zeroifnull("stations_5g").alias("stations_5g"),
            "latest_period",
            "indicators",
            col("weakest.indicador").alias("weakest_indicator"),
            col("weakest.valor").alias("weakest_value"),
        )
    )


def correlate_quality_with_stations(
    licences: DataFrame, reports: DataFrame
) -> DataFrame:
    """Correlate city-level quality with log station count and 5G share, per carrier and indicator."""
    quality = col("quality")
    stations = col("stations")
    return (
        compute_series_means(reports)
        .join(network_sizes(licences), NETWORK_KEY)
        .groupBy("prestadora", "indicador")
        .agg(
            count("*").alias("cities"),
            _safe_correlation(quality, log(stations)).alias("corr_size"),
            _safe_correlation(quality, col("stations_5g") / stations).alias("corr_5g"),
        )
    )


def compare_quality_around_launch(
    licences: DataFrame,
    reports: DataFrame,
    generation: str = "5G",
    window_months: int = 6,
    min_readings: int = 3,
) -> DataFrame:
    """Compare mean quality in the `window_months` before and after each city's launch, per carrier and indicator.

    The launch is the month of the carrier's first licence for the generation in that city, and is excluded from both
    windows. A city needs at least `min_readings` in each window. The comparison is descriptive, not causal.
    """
    launch_date = F.min(parse_licence_date())
    launches = (
        licences.filter(col("geracao") == generation)
        .groupBy(NETWORK_KEY)
        .agg(
            period_to_month_index(year(launch_date) * 100 + month(launch_date)).alias(
                "launch"
            )
        )
    )
    months_since_launch = col("month") - col("launch")
    before = when(months_since_launch.between(-window_months, -1), col("valor"))
    after = when(months_since_launch.between(1, window_months), col("valor"))
    has_min_readings = least(count(before), count(after)) >= min_readings
    change = col("after") - col("before")
    return (
        build_time_series(reports)
        .join(launches, NETWORK_KEY)
        .groupBy(SERIES_KEY)
        .agg(
            avg(before).alias("before"),
            avg(after).alias("after"),
            has_min_readings.alias("has_both_sides"),
        )
        .filter("has_both_sides")
        .groupBy("prestadora", "indicador")
        .agg(
            count("*").alias("cities"),
            avg("before").alias("mean_before"),
            avg("after").alias("mean_after"),
            (stddev_samp(change) / sqrt(count("*"))).alias("standard_error"),
        )
    )


def compute_adjusted_carrier_quality(reports: DataFrame) -> DataFrame:
    """Compute each carrier's mean per indicator, both raw and adjusted for city effects."""
    column_mapping = {
        "indicador": "problem",
        "prestadora": "subject",
        "codigo_ibge": "context",
        "quality": "value",
    }
    adjusted_means = compute_adjusted_means(
        compute_series_means(reports).withColumnsRenamed(column_mapping)
    )
    return adjusted_means.withColumnsRenamed(
        {"problem": "indicador", "subject": "prestadora", "contexts": "cities"}
    )


def _safe_correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null if there are fewer than three points or a variable is constant."""
    is_defined = (count("*") >= 3) & (
        least(F.max(x) - F.min(x), F.max(y) - F.min(y)) >= _EPSILON
    )
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(is_defined, when(F.abs(pearson) < _EPSILON, 0).otherwise(pearson))
