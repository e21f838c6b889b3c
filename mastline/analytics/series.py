"""Time series analysis of service quality, based on the `reports` from `mastline.plans.entities`.

A series has at most one reading per calendar month, so window partitions stay small regardless of raw duplicates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    lead,
    percentile,
    regr_slope,
    when,
)

from mastline.functions.periods import period_to_month_index, month_index_to_period
from mastline.plans.entities import (
    NETWORK_KEY,
    READING_KEY,
    SERIES_KEY,
    build_time_series,
)
from mastline.sources.storage import materialize

# The median absolute deviation of a standard normal distribution.
_MODIFIED_Z_SCORE_FACTOR = 0.6745


def compute_period_changes(reports: DataFrame) -> DataFrame:
    """Compute each reading's month-over-month change, year-over-year change and three-month rolling mean."""
    series_window = Window.partitionBy(SERIES_KEY).orderBy("month")
    rolling_window = series_window.rangeBetween(-2, 0)
    value = col("valor")
    return build_time_series(reports).select(
        *READING_KEY,
        value,
        (value - F.max(value).over(series_window.rangeBetween(-1, -1))).alias(
            "change_1m"
        ),
        (value - F.max(value).over(series_window.rangeBetween(-12, -12))).alias(
            "change_12m"
        ),
        avg(value).over(rolling_window).alias("mean_3m"),
        count("*").over(rolling_window).cast("int").alias("months_3m"),
    )


def fit_linear_trends(reports: DataFrame, min_readings: int = 6) -> DataFrame:
    """Fit a least-squares line to each series and return its annual slope and fitted value for the last month."""
    slope = regr_slope("valor", "month")
    return (
        build_time_series(reports)
        .groupBy(SERIES_KEY)
        .agg(
            count("*").alias("readings"),
            F.min("mesdatper").alias("first_period"),
            F.max("mesdatper").alias("last_period"),
            when(F.abs(12 * slope) < 1e-8, 0)
            .otherwise(12 * slope)
            .alias("slope_per_year"),
            (avg("valor") + slope * (F.max("month") - avg("month"))).alias(
                "fitted_last"
            ),
        )
        .filter(col("readings") >= min_readings)
    )


def find_decline_streaks(reports: DataFrame, min_declines: int = 3) -> DataFrame:
    """Find streaks of consecutive monthly declines per series. A missing month or unchanged value ends a streak."""
    series_window = Window.partitionBy(SERIES_KEY).orderBy("month")
    is_decline = (lag("month").over(series_window) == col("month") - 1) & (
        col("valor") < lag("valor").over(series_window)
    )
    return (
        build_time_series(reports)
        .withColumn(
            "possible_start", when(is_decline, None).otherwise(col("mesdatper"))
        )
        .withColumn("start_period", F.max("possible_start").over(series_window))
        .groupBy(*SERIES_KEY, "start_period")
        .agg(
            F.max("mesdatper").alias("end_period"),
            (count("*") - 1).cast("int").alias("falls"),
            F.max("valor").alias("start_value"),
            F.min("valor").alias("end_value"),
        )
        .filter(col("falls") >= min_declines)
    )


def detect_outliers(
    reports: DataFrame, min_readings: int = 12, threshold: float = 3.5
) -> DataFrame:
    """Detect outliers per series by modified z-score, which uses the outlier-robust median absolute deviation (MAD)."""
    series_window = Window.partitionBy(SERIES_KEY)
    deviation = col("valor") - col("series_median")
    mad = col("spread")
    return (
        build_time_series(reports)
        .withColumns(
            {
                "length": count("*").over(series_window),
                "series_median": percentile("valor", 0.5).over(series_window),
            }
        )
        .filter(col("length") >= min_readings)
        .withColumn("spread", percentile(F.abs(deviation), 0.5).over(series_window))
        .withColumn(
            "score", when(mad >= 1e-9, _MODIFIED_Z_SCORE_FACTOR * deviation / mad)
        )
        .filter(F.abs("score") > threshold)
        .select(*READING_KEY, "valor", "series_median", "score")
    )


def find_reporting_gaps(reports: DataFrame) -> DataFrame:
    """Find ranges of missing months per carrier and municipality, up to the latest month across all reports."""
    reported_months = materialize(
        reports.select(
            *NETWORK_KEY, period_to_month_index(col("mesdatper")).alias("month")
        )
    )
    month = col("month")
    next_reported_month = col("resumed")
    gap_end = col("silent_until")
    return (
        reported_months.withColumn(
            "resumed", lead(month).over(Window.partitionBy(NETWORK_KEY).orderBy(month))
        )
        .withColumn(
            "silent_until",
            coalesce(
                next_reported_month - 1, reported_months.agg(F.max(month)).scalar()
            ),
        )
        .filter(gap_end > month)
        .select(
            *NETWORK_KEY,
            month_index_to_period(month + 1).alias("gap_start"),
            month_index_to_period(gap_end).alias("gap_end"),
            (gap_end - month).alias("months"),
            next_reported_month.isNull().alias("still_open"),
        )
    )
