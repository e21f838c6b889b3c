"""Sets of technology generations, encoded as a bitmask.

`bit_or` merges masks in a fixed-width hash aggregate, so one shuffled row per station covers all its
generations. A distinct count per generation would shuffle one row for each.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    coalesce,
    concat_ws,
    expr,
    lit,
    when,
)

from mastline.functions import sql
from mastline.rules import GENERATIONS


def generation_mask(label_column: str = "geracao") -> Column:
    """Aggregate a group's cleaned labels into a bitmask of known generations, or 0 if there are none."""
    return coalesce(bit_or(expr(sql.generation_bit(label_column))), lit(0))


def has_generation(mask: Column, generation: str) -> Column:
    """Check whether the generation's bit is set in the mask."""
    return mask.bitwiseAND(sql.GENERATION_BITS[generation]) > 0


def generation_list(mask: Column) -> Column:
    """Decode a mask into an array of generations in ascending order."""
    return array_compact(array(*_decode_mask(mask)))


def generation_label(mask: Column) -> Column:
    """Format a mask as a label such as `2G+4G`, or an empty string if no generation is set."""
    return concat_ws("+", *_decode_mask(mask))


def count_column(generation: str) -> str:
    """Return the name of a generation's count column in the station marts."""
    return f"tcn_{generation.lower()}"


def _decode_mask(mask: Column) -> list[Column]:
    return [
        when(has_generation(mask, generation), generation) for generation in GENERATIONS
    ]
