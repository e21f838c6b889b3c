"""Spark SQL expression builders for cleaning and parsing raw columns.

The models are catalog views, which only SQL can define, so these functions take and return SQL expressions.
DataFrame code shares the same definitions through `F.expr`. None of them depends on ANSI mode.

Each parser first validates the whole string against its format. This rejects malformed values that Java would
accept, such as `97d`, and avoids the cost of an exception for most invalid values.
"""

import unicodedata
from collections.abc import Iterable

from mastline.rules import GENERATIONS

# Unicode space separators (category Zs). Excludes tabs and line breaks.
UNICODE_SPACES = "".join(
    char for char in map(chr, range(0x3001)) if unicodedata.category(char) == "Zs"
)

DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
GENERATION_BITS = {
    generation: 1 << index for index, generation in enumerate(GENERATIONS)
}

_NON_FINITE_PATTERN = "(?i:nan|[+-]?inf(?:inity)?)"
_DATE_PATTERN = r"\d\d?/\d\d?/(?=0*[1-9])\d\d?\d?\d?"
_ALWAYS_VALID_DATE_PATTERN = r"(?:0[1-9]|1\d|2[0-8])/(?:0[1-9]|1[0-2])/[1-9]\d\d\d"


def literal(value: str | int | None) -> str:
    """Format a Python value as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "NULL" if value is None else str(value)


def format_literals(values: Iterable[str | int]) -> str:
    """Format values as a comma-separated list of SQL literals for `IN (...)`."""
    return ", ".join(map(literal, values)) or "NULL"


def trimmed(text: str) -> str:
    """Strip leading and trailing Unicode space separators. Spark's built-in `trim` keeps non-breaking spaces.

    Most labels start and end with a visible ASCII character. A two-byte check gives them a fast path that skips
    the search through all space characters, which costs more than reading the column.
    """
    is_trimmed = f"{text} BETWEEN '!' AND '~' AND substring(binary({text}), -1) BETWEEN X'21' AND X'7E'"
    return f"if({is_trimmed}, {text}, btrim({text}, '{UNICODE_SPACES}'))"


def cleaned(text: str) -> str:
    """Trim and uppercase a label, preserving accents."""
    return f"upper({trimmed(text)})"


def parse_result(value: str) -> str:
    """Parse a decimal-comma number as a double: `98,5` becomes 98.5, while `1.234,5` and `98,5%` become null."""
    raw_text = f"CAST({value} AS STRING)"
    text = f"replace({raw_text}, ',', '.')"
    is_number = f"{_contains_only(raw_text, '0123456789,')} OR {_matches_pattern(text, f'{DECIMAL_PATTERN}|{_NON_FINITE_PATTERN}')}"
    return f"CASE WHEN {is_number} THEN try_cast({text} AS DOUBLE) END"


def parse_count(value: str, sql_type: str = "INT") -> str:
    """Parse a value as an integer, returning null on invalid input or overflow.

    Strings are rounded half away from zero, so `108.5` becomes 109. Floating-point columns are rounded half to even.
    Catalyst constant-folds `typeof`, so only the branch for the column's type remains in the plan.
    """
    text = f"CAST({value} AS STRING)"
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    return f"""CASE
        WHEN typeof({value}) IN ('tinyint', 'smallint', 'int', 'bigint') THEN try_cast({value} AS {sql_type})
        WHEN typeof({value}) IN ('float', 'double') THEN try_cast(rint(try_cast({value} AS DOUBLE)) AS {sql_type})
        WHEN {_contains_only(text, "0123456789")} THEN try_cast({text} AS {sql_type})
        WHEN {_matches_pattern(text, DECIMAL_PATTERN)} THEN CASE
            WHEN {magnitude} < 0.1 THEN 0
            WHEN {magnitude} < 1e19 THEN try_cast(try_cast({text} AS DECIMAL(38, 0)) AS {sql_type})
        END
    END"""


def strict_integer(column: str, sql_type: str = "INT") -> str:
    """Parse a key column as an integer. An invalid value fails the query instead of silently dropping the row."""
    error_expr = f"raise_error(concat({literal(f'{column} is not a valid {sql_type}: ')}, CAST({column} AS STRING)))"
    return f"""CASE
        WHEN typeof({column}) IN ('int', '{sql_type.lower()}') THEN CAST({column} AS {sql_type})
        WHEN {column} IS NOT NULL THEN coalesce({parse_count(column, sql_type)}, {error_expr})
    END"""


def municipality_code(column: str) -> str:
    """Parse a municipality code from a numeric or string column."""
    return strict_integer(column, "BIGINT")


def parse_date(text: str) -> str:
    """Parse a day/month/year date with optional leading zeros, returning null for invalid dates or other formats.

    Most dates are zero-padded with a day of 28 or less. They take a fast path that skips the much slower formatter.
    """
    return rf"""CASE
        WHEN {text} RLIKE r'^{_ALWAYS_VALID_DATE_PATTERN}\z'
            THEN make_date(int(substring({text}, 7, 4)), int(substring({text}, 4, 2)), int(substring({text}, 1, 2)))
        ELSE try_to_date(nullif(regexp_extract({text}, r'^\s*+({_DATE_PATTERN})\s*+\z', 1), ''), 'd/M/y')
    END"""


def period_key(year: str, month: str) -> str:
    """Concatenate the year and two-digit month into an integer key. A null part is skipped, not propagated."""
    digits = (
        f"concat_ws('', CAST({year} AS STRING), lpad(CAST({month} AS STRING), 2, '0'))"
    )
    is_in_range = f"{year} >= 0 AND {year} <= 9999 AND {month} >= 0 AND {month} <= 99"
    return f"if({is_in_range}, {year} * 100 + {month}, try_cast({digits} AS INT))"


def generation_bit(label: str) -> str:
    """Map a cleaned generation label to its bit, returning 0 for an unknown generation and null for a null label."""
    when_clauses = " ".join(
        f"WHEN {label} = '{generation}' THEN {bit}"
        for generation, bit in GENERATION_BITS.items()
    )
    return f"CASE {when_clauses} WHEN {label} IS NOT NULL THEN 0 END"


def _contains_only(text: str, allowed_chars: str) -> str:
    """Check that the text contains only `allowed_chars`. This fast path is several times cheaper than a regex."""
    return f"trim(LEADING '{allowed_chars}' FROM {text}) = ''"


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^\s*+(?:{pattern})\s*+\z'"
