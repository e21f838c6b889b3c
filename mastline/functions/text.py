"""Null token handling, type inference and name normalization for raw strings."""

from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, when

from mastline.functions.sql import DECIMAL_PATTERN

INFERRED_TYPES = ("bigint", "double", "string")


def nullify_tokens(columns: Iterable[str], tokens: Iterable[str]) -> dict[str, Column]:
    """Return an expression per string column that replaces exact matches of the tokens with null."""
    null_tokens = list(tokens)
    columns_by_name = {name: col(name) for name in columns}
    return {
        name: when(~column.isin(null_tokens), column)
        for name, column in columns_by_name.items()
    }


def type_rank(text: Column) -> Column:
    """Return the index in `INFERRED_TYPES` of the narrowest type that can represent the untrimmed string."""
    return (
        when(text.rlike(r"^-?\d++\z") & text.try_cast("bigint").isNotNull(), 0)
        .when(text.rlike(rf"^{DECIMAL_PATTERN}\z"), 1)
        .when(text.isNotNull(), 2)
    )


def normalize_name(column: str | Column) -> Column:
    """Normalize a name to lowercase ASCII letters and digits so that spelling variants compare equal.

    Uses an Arrow UDF because Spark has no built-in Unicode decomposition.
    """

    def normalize_batch(names: pa.Array) -> pa.Array:
        decomposed = pc.utf8_normalize(names, form="NFKD")
        return pc.ascii_lower(
            pc.replace_substring_regex(decomposed, "[^A-Za-z0-9]+", "")
        )

    return arrow_udf(normalize_batch, "string")(column)
