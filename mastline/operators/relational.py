"""Union, join and ranking helpers shared across jobs."""

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, equal_null, lit, row_number, stack


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, adding each one's label as a new first column."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def stack_columns(
    columns: Mapping[str, Column | str], label_col: str, value_col: str
) -> Column:
    """Build a generator that unpivots each entry into a row, with its key in `label_col` and its value in `value_col`.

    Unlike `DataFrame.unpivot`, this lets Spark preserve the input partitioning for downstream steps.
    """
    stack_args = [
        arg for label, column in columns.items() for arg in (lit(label), column)
    ]
    return stack(lit(len(columns)), *stack_args).alias(label_col, value_col)


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts with a potentially skewed join key to a dimension of any size.

    No broadcast hint is used. Rebalancing puts the dimension in its own stage, so adaptive query execution
    measures it and broadcasts it only if it is small. Otherwise both join inputs are plain shuffles, the only
    plan shape in which Spark splits a skewed key across tasks. Without the rebalance, a dimension just grouped by
    the join key would keep that partitioning and prevent the split. Grouping the result by the join key also
    prevents it, so aggregate the facts before the join instead.
    """
    return facts.join(
        dimension.hint("rebalance"), [on] if isinstance(on, str) else list(on), how
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    right_keys = {key: f"other_{key}" for key in on}
    conditions = [equal_null(key, right_key) for key, right_key in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark plans this as a group limit before the shuffle, so a task emits at most `limit` rows per group.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= limit
    )


def first_per_group(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order, 1, "rank_in_group").drop("rank_in_group")
