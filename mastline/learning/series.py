"""Forecast future indicator values and impute values missing from a report.

Both models work on standardised deviations from each series' own level, so one pooled regression serves all series.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from mastline.functions.periods import period_to_month_index
from mastline.learning.linear import clip, fit_linear
from mastline.operators.relational import stack_columns
from mastline.plans.entities import (
    NETWORK_KEY,
    READING_KEY,
    REPORT_KEY,
    SERIES_KEY,
    indicator_name_at,
)
from mastline.plans.staging import INDICATOR_COLUMNS
from mastline.rules import INDICATORS
from mastline.sources.storage import write_and_reload

_FORECAST_FEATURES = ["lag_1", "lag_2", "lag_3", "recent"]
_IMPUTE_FEATURES = ["neighbours", "report", "report_neighbours"]

# Avoids division by zero when standardising a constant series.
_MIN_SPREAD = 1e-6


def forecast(
    reports: DataFrame, min_history: int = 6, training_months: int = 6
) -> DataFrame:
    """Forecast the latest month of each series from earlier months, returned with its `actual` and `last_value`.

    The level is the median of the last twelve readings. The model is trained on the last `training_months` readings
    of each series and regresses the next value on three lags and the median of the last six readings.
    """
    known_count = col("known")
    history_length = F.size("past")
    targets = _hold_out_latest_month(reports).filter(history_length >= min_history)
    first_origin = greatest(history_length - training_months, lit(min_history))
    origins = targets.select(
        "past", explode(sequence(first_origin, history_length)).alias("known")
    ).filter(known_count < history_length)
    training_df = _with_forecast_features(origins).withColumn(
        "next", _clipped_z_score(get("past", known_count))
    )
    predicted_z_score = fit_linear(training_df, _FORECAST_FEATURES, "next")
    return _with_forecast_features(targets.withColumn("known", history_length)).select(
        *SERIES_KEY,
        "mesdatper",
        "actual",
        element_at("past", -1).alias("last_value"),
        (col("level") + col("spread") * predicted_z_score).alias("forecast"),
    )


def impute_readings(reports: DataFrame) -> DataFrame:
    """Impute indicators absent from a monthly report (`missing`) and a 10% holdout of the readings (`hidden`).

    The baseline is the series mean, or the indicator mean if the series has no observations. It is adjusted using
    the series' neighbouring months and the other indicators in the same report, which are hit by the same outages.
    """
    slots = _build_indicator_slots(write_and_reload(reports.drop("medidas"), "reports"))
    # Small enough to broadcast: one row for each of the eight indicators.
    indicator_stats = broadcast(
        write_and_reload(_compute_indicator_stats(slots), "scales")
    )
    features_df = _with_impute_features(
        slots.join(indicator_stats.select("indicador", "spread"), "indicador")
    )
    examples = write_and_reload(
        features_df.select(
            *READING_KEY, "kind", "actual", "level", "deviation", *_IMPUTE_FEATURES
        ),
        "slots",
    )

    predicted_deviation = fit_linear(
        examples.filter("deviation IS NOT NULL"), _IMPUTE_FEATURES, "deviation"
    )
    estimate = coalesce("level", "overall") + col("spread") * predicted_deviation
    return (
        examples.filter("kind IS NOT NULL")
        .join(indicator_stats, "indicador")
        .select(
            *READING_KEY,
            "kind",
            "actual",
            least(greatest(estimate, "lowest"), "highest").alias("estimate"),
        )
    )


def _hold_out_latest_month(reports: DataFrame) -> DataFrame:
    """Split each series into its `actual` value at the dataset's latest `mesdatper` and its earlier values, `past`."""
    history = sort_array(collect_list(struct("mesdatper", *INDICATOR_COLUMNS)))
    networks = write_and_reload(
        reports.groupBy(NETWORK_KEY).agg(history.alias("history")), "histories"
    )
    last_report = element_at("history", -1)
    is_current = last_report.mesdatper == col("mesdatper")
    current = col("current")
    earlier = col("earlier")
    indicator_structs = {
        indicator: struct(
            current[name].alias("actual"), array_compact(earlier[name]).alias("past")
        )
        for indicator, name in zip(INDICATORS, INDICATOR_COLUMNS, strict=True)
    }
    return (
        networks.withColumn(
            "mesdatper", networks.agg(F.max(last_report.mesdatper)).scalar()
        )
        .withColumn("current", when(is_current, last_report))
        .withColumn(
            "earlier", F.slice("history", 1, F.size("history") - is_current.cast("int"))
        )
        .select(*REPORT_KEY, stack_columns(indicator_structs, "indicador", "values"))
        .select(*READING_KEY, "values.*")
    )


def _with_forecast_features(origins: DataFrame) -> DataFrame:
    """Add the level, spread and forecast features, computed from only the first `known` readings of `past`."""
    known_count = col("known")

    def sorted_trailing_window(size: int) -> Column:
        start = greatest(known_count - (size - 1), lit(1))
        return sort_array(F.slice("past", start, least(known_count, lit(size))))

    raw_features = [
        *(coalesce(get("past", known_count - lag), "level") for lag in (1, 2, 3)),
        _quantile("half_year", 0.5),
    ]
    spread = _quantile("year", 0.75) - _quantile("year", 0.25) + _MIN_SPREAD
    return (
        origins.withColumns(
            {"year": sorted_trailing_window(12), "half_year": sorted_trailing_window(6)}
        )
        .withColumns({"level": _quantile("year", 0.5), "spread": spread})
        .withColumns(
            dict(
                zip(
                    _FORECAST_FEATURES, map(_clipped_z_score, raw_features), strict=True
                )
            )
        )
    )


def _quantile(sorted_col: str, probability: float) -> Column:
    position = (F.size(sorted_col) - 1) * probability
    return (
        get(sorted_col, floor(position).cast("int"))
        + get(sorted_col, ceil(position).cast("int"))
    ) / 2


def _clipped_z_score(value: Column) -> Column:
    return clip((value - col("level")) / col("spread"), -2, 2)


def _build_indicator_slots(reports: DataFrame) -> DataFrame:
    """Unpivot each report into eight indicator rows. `kind` flags those to impute; `seen` masks held-out values."""
    slot, actual = col("slot"), col("actual")
    is_held_out = (col("codigo_ibge") % 10 + col("mesdatper") + slot + 1) % 10 == 0
    return (
        reports.repartition(*NETWORK_KEY)
        .select(
            *REPORT_KEY, posexplode(array(*INDICATOR_COLUMNS)).alias("slot", "actual")
        )
        .select(
            *REPORT_KEY,
            indicator_name_at(slot).alias("indicador"),
            period_to_month_index(col("mesdatper")).alias("month"),
            actual,
            when(actual.isNull(), "missing").when(is_held_out, "hidden").alias("kind"),
            when(~is_held_out, actual).alias("seen"),
        )
    )


def _compute_indicator_stats(slots: DataFrame) -> DataFrame:
    """Compute each indicator's `overall` mean, range and average within-series standard deviation (`spread`)."""
    return (
        slots.groupBy(SERIES_KEY)
        .agg(
            avg("seen").alias("level"),
            F.min("seen").alias("lowest"),
            F.max("seen").alias("highest"),
            stddev_pop("seen").alias("spread"),
        )
        .groupBy("indicador")
        .agg(
            avg("level").alias("overall"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            (avg("spread") + _MIN_SPREAD).alias("spread"),
        )
    )


def _with_impute_features(slots: DataFrame) -> DataFrame:
    """Add the series `level`, the row's `deviation` from it, and mean deviations for nearby months and its report."""
    series_window = Window.partitionBy(SERIES_KEY).orderBy("month")
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    nearby_window = series_window.rangeBetween(-2, 2)
    report_window = Window.partitionBy(*NETWORK_KEY, "mesdatper")
    observed = col("seen")
    level = col("level")
    spread = col("spread")
    return (
        slots.withColumns(
            {
                "level": _leave_one_out_mean(observed, full_window),
                "nearby": _leave_one_out_mean(observed, nearby_window),
            }
        )
        .withColumns(
            {
                "deviation": (observed - level) / spread,
                "neighbours": (col("nearby") - level) / spread,
            }
        )
        .withColumns(
            {
                "report": _leave_one_out_mean(col("deviation"), report_window),
                "report_neighbours": _leave_one_out_mean(
                    col("neighbours"), report_window
                ),
            }
        )
        .fillna(0, _IMPUTE_FEATURES)
    )


def _leave_one_out_mean(value: Column, window: WindowSpec) -> Column:
    """Return the window mean excluding the current row, so features are comparable for training and imputed rows."""
    other_count = count(value).over(window) - value.isNotNull().cast("int")
    return try_divide(F.sum(value).over(window) - zeroifnull(value), other_count)
