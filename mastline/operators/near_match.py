"""Fuzzy string matching within edit distance 1, without a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    xxhash64,
)


def match_within_one_edit(
    left: DataFrame, right: DataFrame, text_col: str, on: Sequence[str] = ()
) -> DataFrame:
    """Return distinct pairs of a left `text_col` and a right `match` with equal `on` keys and edit `distance` 0 or 1.

    Such strings become equal after deleting at most one character from each (symmetric delete), so an equi-join on
    the deletion variants finds every match. The number of distinct strings sharing a variant is bounded by alphabet
    size and string length, regardless of row count. Null and empty strings never match.
    """

    def generate_deletion_variants(df: DataFrame) -> DataFrame:
        texts = df.filter(col(text_col) != "").select(*on, text_col).distinct()
        exploded = texts.withColumn("kept", explode(sequence(lit(0), length(text_col))))
        variant = concat(F.left(text_col, "kept"), substr(text_col, col("kept") + 2))
        return exploded.select(*on, text_col, xxhash64(variant).alias("rest"))

    return (
        generate_deletion_variants(left)
        .join(
            generate_deletion_variants(right).withColumnRenamed(text_col, "match"),
            [*on, "rest"],
        )
        .select(
            *on,
            text_col,
            "match",
            levenshtein(text_col, "match", threshold=1).alias("distance")
        )
        .filter("distance >= 0")
        .distinct()
    )
