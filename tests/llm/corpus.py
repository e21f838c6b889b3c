"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from mastline.sources.storage import create_literal_df

SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka ti ro mu sen la vo pi",
    "bb": "sch ber ung ö lich zu ach keit",
    "cc": "eau oi é ment ç que ier ux",
}

# Column names that the operators use internally or that need quoting.
CLASHING_COLUMNS = "key row shard slot place part rank origin content size host fold fit block first a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One TWO",
    "ÉCOLE école İstanbul ΟΔΟΣ",
    "no\xa0break em\N{EM SPACE} space \x85 \x1f next\N{LINE SEPARATOR} line",
    "it's 12345 o'clock...  isn't it?!\r\n\r\n  yes ",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x \N{GRINNING FACE} 漢字かな\0",
    "before<|endoftext|>after <|endoftext|> <|ENDOFTEXT|>",
    "x" * 5000,
]


def make_random_text(rng: random.Random, length: int, lang: str = "aa") -> str:
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 4, 5, 6])))
        for _ in range(length)
    )


def reference_split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) tuples, with optional lang and source."""
    return create_literal_df(
        spark, [(*row, None, None)[:4] for row in rows], SCHEMA
    ).repartition(3)


def make_edge_case_rows(seed: int = 1) -> list[tuple]:
    """Return typical rows plus edge cases: unusual and very long texts, nulls in each column, duplicate IDs and rows."""
    rng = random.Random(seed)
    languages = enumerate([*SYLLABLES] * 30)
    rows = [
        (i, make_random_text(rng, rng.randint(20, 120), lang), lang, f"s{i % 4}")
        for i, lang in languages
    ]
    rows += [(100 + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (-5, make_random_text(rng, 60_000), "aa", "s0"),
        (2**62, make_random_text(rng, 50), "aa", ""),
    ]
    rows += [
        (doc_id, make_random_text(rng, 40), "aa", "s1") for doc_id in (None, None, 7)
    ]
    return [*rows, rows[3], rows[3], (200, *rows[4][1:])]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(lit(name).alias(name) for name in CLASHING_COLUMNS),
        expr("map(1, 2) AS tags"),
    )
