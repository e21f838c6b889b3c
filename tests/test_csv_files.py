"""Tests for loading directories of extracted CSV files. The malformed files are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from mastline import cli
from mastline.sources import specs
from mastline.sources.csv_files import read_csv
from tests.compare import assert_same_rows
from tests.made_up import make_csv_text


def write_csv_files(path, *texts: str) -> str:
    path.mkdir(exist_ok=True)
    for index, text in enumerate(texts):
        (path / f"{index}.csv").write_bytes(text.encode())
    return str(path)


def test_read_csv_preserves_field_values(spark, tmp_path):
    values = [
        " a ",
        "a;b",
        'diz "oi"',
        '"',
        '""',
        "um\ndois",
        "um\r\ndois",
        "c:\\",
        "#N/A",
        "98,5",
        "x" * 50_000,
    ]
    rows = [["Mês", "Valor"], *enumerate(values), [98, ""], [specs.NOT_IDENTIFIED] * 2]
    df = read_csv(
        spark,
        write_csv_files(tmp_path, make_csv_text(rows, "\n")),
        "mes int",
        specs.INDICATORS.null_tokens,
    )
    assert df.dtypes == [("mes", "int"), ("valor", "string")]
    assert_same_rows(df, [*enumerate(values), (98, None), (None, None)])


@pytest.mark.parametrize("task_bytes", [3, 1000])
def test_read_csv_infers_types_and_disambiguates_duplicate_headers(
    spark, tmp_path, task_bytes
):
    text = "\N{ZERO WIDTH NO-BREAK SPACE}UF;uf;%;Vazio\r\n007;1.5;1,5;\r\n-2;3;4;\r\n"
    df = read_csv(spark, write_csv_files(tmp_path, text), task_bytes=task_bytes)
    assert df.dtypes == [
        ("uf", "bigint"),
        ("uf_2", "double"),
        ("col", "string"),
        ("vazio", "string"),
    ]
    assert_same_rows(df, [(7, 1.5, "1,5", None), (-2, 3.0, "4", None)])


@pytest.mark.parametrize(
    "texts, complaint",
    [
        (["a;b\n1;2;3\n"], "0.csv: a record has 3 fields"),
        (["a;b\n1\n"], "0.csv: a record has 1 fields"),
        (["a;b\nx;2\n"], "a is not a valid int"),
        (["a;b\n1;2\n", "b;a\n1;2\n"], "header does not conform"),
        (["a;b;\n1;2;\n", "b;a;\n1;2;\n"], "header does not conform"),
        (["a;A\n1;2\n", "A;a\n1;2\n"], "header does not conform"),
        (["b;c\n1;2\n"], "missing columns: a"),
    ],
)
def test_read_csv_fails_on_malformed_files(spark, tmp_path, texts, complaint):
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, write_csv_files(tmp_path, *texts), "a int").collect()


def test_read_csv_fails_on_type_mismatch_after_inference_sample(spark, tmp_path):
    with pytest.raises(Exception, match="a is not a valid bigint"):
        read_csv(
            spark, write_csv_files(tmp_path, "a\n1\n2\nx\n"), inference_sample=2
        ).collect()


@pytest.mark.parametrize("task_bytes", [500, 5000])
def test_read_csv_splits_file_with_multiline_fields_across_tasks(
    spark, tmp_path, task_bytes
):
    rng = random.Random(task_bytes)
    values = [
        "".join(
            rng.choices(['"', ";", "\n", "\r\n", "1;a\n", "é"], k=rng.randint(1, 20))
        )
        for _ in range(600)
    ]
    rows = list(
        enumerate([*values, "1;looks like a record\n" * 200, "x" * 3000, *values[:9]])
    )
    csv_dir = write_csv_files(
        tmp_path, make_csv_text([["n", "value"], *rows], "\n").rstrip("\n"), ""
    )
    df = read_csv(spark, csv_dir, "n int", task_bytes=task_bytes)
    assert_same_rows(df, rows)
    assert df.selectExpr("spark_partition_id()").distinct().count() >= 4


def test_cli_loads_csv_with_custom_separator_and_null_tokens(spark, tmp_path):
    csv_dir = write_csv_files(
        tmp_path / "files", 'Nº,Nota,Obs.\n007,1,"a,b"\n', "Nº,Nota,Obs.\n?,2.5,c;d\n"
    )
    options = [
        "--folder",
        csv_dir,
        "--table",
        "notas",
        "--separator",
        ",",
        "--null-token",
        "?",
    ]
    assert (
        cli.main(["load-csv", "--warehouse", str(tmp_path / "warehouse"), *options])
        == 0
    )
    assert spark.table("raw.notas").dtypes == [
        ("no", "bigint"),
        ("nota", "double"),
        ("obs", "string"),
    ]
    assert_same_rows(spark.table("raw.notas"), [(7, 1.0, "a,b"), (None, 2.5, "c;d")])
