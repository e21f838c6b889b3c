"""Column-level data profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnull,
    length,
    lit,
    stack,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StringType

from mastline.functions import sql
from mastline.sources.storage import create_literal_df

# All columns are unpivoted into one value column per type so that they can share a single aggregation.
_VALUE_COLUMN_TYPES = {"text": "string", "whole": "bigint", "fraction": "double"}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus padded count and maximum length for strings.

    All statistics are derived from value counts computed in one scan. Numbers are not cast to strings, so Spark
    treats all NaNs as one value, and 0.0 and -0.0 as equal.
    """
    frequency = col("count")
    is_null = isnull("text") & isnull("whole") & isnull("fraction")
    is_padded = col("text") != expr(sql.trimmed("text"))
    stats = (
        _value_counts(df)
        .groupBy("place")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(is_null, frequency)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.sum(when(is_padded, frequency)).alias("padded_count"),
            F.max(length("text")).alias("max_length"),
        )
    )
    column_metadata = create_literal_df(
        df.sparkSession,
        [
            (index, field.name, isinstance(field.dataType, StringType))
            for index, field in enumerate(df.schema)
        ],
        "place int, column_name string, is_text boolean",
    )
    return column_metadata.join(stats, "place", "left").select(
        "column_name",
        *(
            zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        when(col("is_text"), zeroifnull("padded_count")).alias("padded_count"),
        when(col("is_text"), col("max_length")).alias("max_length"),
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Return the `count` of each distinct value per column index (`place`)."""
    typed_nulls = {
        value_col: lit(None).cast(data_type)
        for value_col, data_type in _VALUE_COLUMN_TYPES.items()
    }
    stack_args = []
    for index, field in enumerate(df.schema):
        value_col = _get_value_column(field.dataType)
        stack_args += [
            lit(index),
            *(
                typed_nulls
                | {value_col: df[index].cast(_VALUE_COLUMN_TYPES[value_col])}
            ).values(),
        ]
    unpivoted = df.select(
        stack(lit(len(df.columns)), *stack_args).alias("place", *_VALUE_COLUMN_TYPES)
    )
    return unpivoted.groupBy("place", *_VALUE_COLUMN_TYPES).count()


def _get_value_column(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "whole"
    return "fraction" if isinstance(data_type, FloatType | DoubleType) else "text"
