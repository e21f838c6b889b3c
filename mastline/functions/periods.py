"""Monthly periods, encoded as yyyyMM integers."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, make_date

from mastline.functions import sql

PERIOD_COLUMN = "mesdatper"

# Up to this many partitions, Spark writes shuffle output directly to disk instead of buffering it in memory.
_PERIOD_PARTITIONS = 200


def with_period(raw: DataFrame) -> DataFrame:
    """Derive `PERIOD_COLUMN` from `ano` and `mes`, which may be strings, and cluster the rows by period.

    Each written row group then covers few months, so period filters can skip row groups. Rows are rebalanced
    rather than sorted, so no task buffers its rows in memory and a large month is split across many tasks.
    """
    typed_df = raw.selectExpr(
        "*", f"{sql.parse_count('ano')} AS _year", f"{sql.parse_count('mes')} AS _month"
    )
    period_df = typed_df.withColumn(
        PERIOD_COLUMN, expr(sql.period_key("_year", "_month"))
    )
    return period_df.drop("_year", "_month").hint(
        "rebalance", _PERIOD_PARTITIONS, PERIOD_COLUMN
    )


def period_pushdown_filter(
    year: Column, month: Column, periods: Collection[int]
) -> Column:
    """Build a predicate matching a superset of the rows whose `sql.period_key` is in `periods` (six or more digits).

    Unlike a filter on the derived key, it compares plain columns and can be pushed down to skip Parquet row groups.
    The key truncates months to two digits and omits null months, so the predicate also matches those edge cases.
    """
    years = sorted({period // 100 for period in periods})
    months = sorted({period % 100 for period in periods})
    return (year.isin(years) & (month.isin(months) | (month > 99))) | year.isin(
        *periods
    )


def period_to_month_index(period: Column) -> Column:
    """Convert a period to months since year 0, so that months are consecutive across year boundaries."""
    return (period / 100).cast("int") * 12 + period % 100 - 1


def month_index_to_period(month_index: Column) -> Column:
    """Convert a month index back to a period. Inverse of `period_to_month_index`."""
    return (month_index / 12).cast("int") * 100 + month_index % 12 + 1


def period_start_date(period: Column) -> Column:
    """Return the first day of the period."""
    return make_date((period / 100).cast("int"), period % 100, lit(1))
