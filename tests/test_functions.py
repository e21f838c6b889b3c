"""Tests for cleaning and parsing functions, focusing on edge cases where they differ from Spark built-ins."""

import math
import sys
import unicodedata
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from mastline.functions.generations import generation_label
from mastline.functions.geo import distance_m
from mastline.functions.headers import column_names
from mastline.functions.periods import (
    period_pushdown_filter,
    period_to_month_index,
    month_index_to_period,
)
from mastline.functions.sql import (
    UNICODE_SPACES,
    cleaned,
    generation_bit,
    literal,
    parse_count,
    parse_date,
    parse_result,
    period_key,
    strict_integer,
    trimmed,
)
from mastline.functions.text import normalize_name, nullify_tokens
from tests.compare import assert_same_rows

CASES = {
    trimmed: {
        " a b ": "a b",
        f"{UNICODE_SPACES}a{UNICODE_SPACES}": "a",
        "a\xa0": "a",
        "\ta\n": "\ta\n",
        " \t ": "\t",
        "   ": "",
        "": "",
        "à": "à",
        "~a ": "~a",
        "\N{ZERO WIDTH SPACE}a": "\N{ZERO WIDTH SPACE}a",
    },
    cleaned: {
        " kairuçá\xa0": "KAIRUÇÁ",
        "4g": "4G",
        "e\N{COMBINING ACUTE ACCENT}": "E\N{COMBINING ACUTE ACCENT}",
    },
    parse_result: {
        "98,5": 98.5,
        "98.5": 98.5,
        " 9,85e1\t": 98.5,
        "-,5": -0.5,
        "+5,": 5.0,
        "NaN": math.nan,
        "-Infinity": -math.inf,
        "1.234,5": None,
        "98,5%": None,
        "97d": None,
        "1f": None,
        "0x1p3": None,
        "": None,
        ",": None,
        "1e": None,
        "\xa01": None,
        "\N{ARABIC-INDIC DIGIT ONE}": None,
        "1 2": None,
        "1,2,3": None,
    },
    parse_count: {
        "108.5": 109,
        "108.4": 108,
        "-0.5": -1,
        "1e2": 100,
        " 120\n": 120,
        "+007": 7,
        "2147483647.4": 2**31 - 1,
        "108.49999999999999999999": 108,
        "1e-999999999": 0,
        "0e99": 0,
        "2147483647.5": None,
        "99999999999": None,
        "1e999999999": None,
        "108,5": None,
        "NaN": None,
        "": None,
        "1d": None,
    },
    parse_date: {
        "01/02/2020": date(2020, 2, 1),
        " 1/2/2020\t": date(2020, 2, 1),
        "29/2/2024": date(2024, 2, 29),
        "29/02/2000": date(2000, 2, 29),
        "31/12/9999": date(9999, 12, 31),
        "1/2/20": date(20, 2, 1),
        "29/02/1900": None,
        "31/02/2021": None,
        "31/4/2021": None,
        "2020-03-15": None,
        "00/00/0000": None,
        "1/1/0000": None,
        "1/13/2020": None,
        "0/1/2020": None,
        "1/1/20200": None,
        "1/1/2020 10:00": None,
        "": None,
        "01/02/0000": None,
        "10/10/1582": date(1582, 10, 10),
        "01/02/2020\n": date(2020, 2, 1),
    },
    generation_bit: {"2G": 1, "5G": 8, "6G": 0, "": 0},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_functions(spark, configure, function, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = CASES[function] | {None: None}
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert_same_rows(df.selectExpr("text", function("text")), cases.items())


def test_unicode_spaces_matches_space_separator_category():
    assert set(UNICODE_SPACES) == {
        char
        for char in map(chr, range(sys.maxunicode))
        if unicodedata.category(char) == "Zs"
    }


def test_parse_count_and_parse_result_accept_numeric_input(spark):
    df = spark.createDataFrame(
        [(108.5,), (108.6,), (109.5,), (1e12,), (math.nan,)], "value double"
    )
    assert [row[0] for row in df.selectExpr(parse_count("value")).collect()] == [
        108,
        109,
        110,
        None,
        None,
    ]
    assert_same_rows(df.selectExpr(parse_result("value")), df)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_integer_casts_numeric_strings_and_rejects_invalid_values(
    spark, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})

    def cast_codes(*texts):
        df = spark.createDataFrame([(text,) for text in texts], "code string")
        return [
            row[0] for row in df.selectExpr(strict_integer("code", "BIGINT")).collect()
        ]

    assert cast_codes("3550308", " 12 ", "12.0", "9007199254740993", None) == [
        3550308,
        12,
        12,
        9007199254740993,
        None,
    ]
    for invalid_code in ("abc", "", "1" * 20):
        with pytest.raises(PySparkException, match="code is not a valid BIGINT"):
            cast_codes(invalid_code)


def test_period_key_skips_nulls_and_pushdown_filter_keeps_matching_rows(spark):
    cases = [
        (2024, 7, 202407),
        (2024, 13, 202413),
        (2024, 123, 202412),
        (2024, None, 2024),
        (None, 7, 7),
        (None, None, None),
        (202407, None, 202407),
        (2024, -1, None),
        (2_000_000_000, 1, None),
        (2025, 1, 202501),
    ]
    dates_df = spark.createDataFrame([case[:2] for case in cases], "y int, m int")
    df = dates_df.withColumn("p", expr(period_key("y", "m")))
    assert_same_rows(df, cases)
    periods = [202407, 202412]
    assert_same_rows(
        df.filter(period_pushdown_filter(df.y, df.m, periods)),
        df.filter(df.p.isin(periods)),
    )


def test_month_index_handles_year_rollover(spark):
    assert spark.range(1).select(
        month_index_to_period(period_to_month_index(lit(202412)) + 1)
    ).first() == (202501,)


def test_literal_escaping_null_tokens_and_generation_labels(spark):
    special_chars = "it's \\ {a} \n"
    nullified_columns = nullify_tokens(["comma", "number"], [","]).values()
    labels = [generation_label(lit(mask)) for mask in (0, 5)]
    df = spark.createDataFrame([(",", "1,5")], "comma string, number string")
    actual = df.select(
        expr(literal(special_chars)), *nullified_columns, *labels
    ).first()
    assert actual == (special_chars, None, "1,5", "", "2G+4G")


def test_distances(spark):
    cases = [(-23.5, -46.6, -23.5, -46.6), (0, 179.5, 0, -179.5), (90, 0, -90, 0)]
    distances = (
        spark.range(1).select(*(distance_m(*map(lit, case)) for case in cases)).first()
    )
    assert distances == (
        0,
        pytest.approx(111_194.93, abs=0.01),
        pytest.approx(math.pi * 6_371_000),
    )


def test_normalize_name_returns_lowercase_ascii_alphanumerics(spark):
    cases = {
        "São João d'Aliança 2": "saojoaodalianca2",
        "\N{LATIN SMALL LIGATURE FI}m Nº": "fimno",
        "ß-": "",
        None: None,
    }
    df = spark.createDataFrame([(name,) for name in cases], "name string")
    assert_same_rows(df.withColumn("folded", normalize_name("name")), cases.items())


def test_column_names_normalizes_headers():
    headers = ["Código Município", "Nº Obs.", " Freq. (MHz) ", "A–B"]
    assert column_names(headers) == ["codigo_municipio", "no_obs", "freq_mhz", "ab"]
    assert column_names(["UF", "uf", "uf_2", "%", "#"]) == [
        "uf",
        "uf_2",
        "uf_2_2",
        "col",
        "col_2",
    ]


@settings(database=None)
@given(st.lists(st.text(alphabet="aÁ_2 º%ç", max_size=4)))
def test_column_names_is_idempotent_and_returns_unique_names(headers):
    names = column_names(headers)
    assert len(set(names)) == len(headers)
    assert column_names(names) == names
