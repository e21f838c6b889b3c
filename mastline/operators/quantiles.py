"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    floor,
    isnotnull,
    when,
)

from mastline.operators.ordering import with_range_buckets
from mastline.operators.relational import join_null_safe


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, /, **quantiles: float
) -> DataFrame:
    """Compute each named quantile per group with linear interpolation, plus the non-null count as `size`.

    Spark's `percentile` collects a whole group in one task. This range-partitions the distinct values instead,
    splitting a large group into buckets. The bucket sizes determine which buckets contain a quantile position,
    and only those are sorted.
    """
    value_counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("copies"))
    )
    bucketed = with_range_buckets(value_counts, [*keys, value_col])

    window = Window.partitionBy(*keys)
    buckets = (
        bucketed.groupBy(*keys, "piece")
        .agg(F.sum("copies").alias("length"))
        .withColumns(
            {
                "end": F.sum("length").over(window.orderBy("piece")),
                "size": F.sum("length").over(window),
            }
        )
    )
    start = col("end") - col("length")
    end = col("end")
    positions = {
        name: (col("size") - 1) * float(quantile)
        for name, quantile in quantiles.items()
    }
    has_quantile = exists(
        array(*positions.values()),
        lambda pos: (ceil(pos) >= start) & (floor(pos) < end),
    )

    cumulative_count = start + F.sum("copies").over(
        Window.partitionBy(*keys, "piece").orderBy(value_col)
    )
    return (
        join_null_safe(bucketed, buckets.filter(has_quantile), [*keys, "piece"])
        .withColumn("values_so_far", cumulative_count)
        .groupBy(*keys, "size")
        .agg(
            *(
                _interpolate_at(col(value_col), position).alias(name)
                for name, position in positions.items()
            )
        )
    )


def _interpolate_at(value: Column, position: Column) -> Column:
    """Build an aggregate expression that linearly interpolates the value at a zero-based fractional position."""
    low, high = floor(position), ceil(position)
    below, above = (
        F.min(when(col("values_so_far") > index, value)) for index in (low, high)
    )
    return when(below == above, below).otherwise(
        (high - position) * below + (position - low) * above
    )
