"""Operators over ordered rows: running totals, row numbers, previous-row lookups and as-of joins."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lit, spark_partition_id, struct

from mastline.operators.relational import join_null_safe, union_all
from mastline.sources.storage import materialize


def with_range_buckets(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by `order` and add the bucket id as `piece`, so a window can run on part of a large group."""
    return materialize(
        rows.repartitionByRange(*order).withColumn("piece", spark_partition_id())
    )


def with_running_totals(
    rows: DataFrame, order: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add a running total of each integer amount, including the current row.

    This avoids an unpartitioned window, which would run in a single task.
    """
    bucketed = with_range_buckets(rows, order)
    sums = (F.sum(amount).alias(name) for name, amount in amounts.items())
    subtotals = {
        row.piece: row for row in bucketed.groupBy("piece").agg(*sums).collect()
    }
    running_window = (
        Window.partitionBy("piece")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_running_total(name: str) -> Column:
        totals = (
            subtotals[bucket][name] if bucket in subtotals else 0
            for bucket in range(max(subtotals, default=0))
        )
        offsets = lit(list(itertools.accumulate(totals, initial=0))).cast(
            "array<bigint>"
        )
        return offsets[col("piece")] + F.sum(amounts[name]).over(running_window)

    return bucketed.withColumns(
        {name: build_running_total(name) for name in amounts}
    ).drop("piece")


def with_row_number(
    rows: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1."""
    return with_running_totals(rows, order, **{output_col: lit(1)})


def with_previous_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the group's preceding row as the struct `previous`, for groups of any size. `order` must have no ties.

    A plain `lag` would sort each group in one task, so this uses a self-join on consecutive row numbers instead.
    """
    numbered = with_row_number(rows, [*keys, *order], "place")
    lagged = numbered.select(
        *keys,
        (col("place") + 1).alias("place"),
        struct(*rows.columns).alias("previous")
    )
    return join_null_safe(numbered, lagged, [*keys, "place"], "left").drop("place")


def join_as_of(
    facts: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add to each fact the `value_col` of its key's latest change at or before its `time_col`, or null if none exists.

    Both sides are sorted into one timeline per key, which avoids joining each fact to every change. Reduce both
    inputs to one row per key and time first, so that the number of time periods bounds each timeline.
    """
    changes = changes.select(*keys, time_col, value_col, lit(False).alias("is_fact"))
    timeline = union_all([facts.withColumn("is_fact", lit(True)), changes])
    latest = last(value_col, ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy(time_col, "is_fact")
    )
    return timeline.withColumn(value_col, latest).filter("is_fact").drop("is_fact")
