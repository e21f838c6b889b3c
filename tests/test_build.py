"""Tests for ingestion and builds: reuse, refresh, restarts, quality gates and the CLI."""

import shutil
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from mastline import cli
from mastline.history.queries import refresh_impact
from mastline.plans import queries
from mastline.plans.build import build
from mastline.plans.models import MODELS
from mastline.sources import archives, specs
from mastline.sources.warehouse import Warehouse
from tests import made_up
from tests.compare import assert_same_rows, rows_of
from tests.made_up import (
    archive,
    make_valid_archives,
    make_indicators_archive,
    make_stations_archive,
)
from tests.plain_archives import get_accepted_archives

STATEMENTS = dict(
    zip(
        MODELS,
        "staged_municipalities staged_area_codes staged_stations staged_indicators national_mart state_mart city_mart "
        "indicator_mart".split(),
    )
)


@pytest.fixture
def landed(spark):
    return lambda *rows: spark.createDataFrame(made_up.table("source_archives", rows))


@pytest.fixture
def reopened(spark, tmp_path):
    """Return a factory that reopens the same warehouse to simulate a subsequent job."""
    return lambda: Warehouse(spark, str(tmp_path / "warehouse"))


def get_station_numbers(spark) -> list[str]:
    return sorted(
        row.numero_estacao for row in spark.table("raw.estacoes_smp").collect()
    )


def get_converted_parquet_mtimes(tmp_path: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in tmp_path.glob("warehouse/converted/*/estacoes_smp*/*.parquet")
    }


def write_decoded_tables(data_dir: str, output_dir: Path) -> str:
    """Write the records from accepted archives as typed Parquet tables without using Spark."""
    tables = {
        source.name: [
            {
                name: made_up.cast_field(name, value)
                for name, value in zip(source.columns, row[1:])
            }
            for file in get_accepted_archives(data_dir, [source])
            for row in file.table_rows()
        ]
        for source in specs.SOURCES
    }
    return made_up.write_tables(output_dir, tables)


def test_gated_build_preserves_previous_mart_when_checks_fail(spark, landed, reopened):
    assert build(reopened(), landed(*make_valid_archives()), gated=True).passed
    result = build(
        reopened(),
        landed(*make_valid_archives(), make_indicators_archive(5, 8, carrier="")),
        gated=True,
    )
    assert not result.passed
    assert result.blocked == {"vw_indicadores": ["stg_indicadores_rqual"]}
    assert [
        row.mesdatper for row in reopened().table("analytics.vw_indicadores").collect()
    ] == [202407]


def test_refresh_impact_reports_groups_changed_by_revised_files(spark, tmp_path):
    unchanged = make_indicators_archive(20, 9) | {"file_name": "same"}
    versions = [
        make_stations_archive(10, "c", file_name="more"),
        make_stations_archive(12, "c", "d", file_name="more"),
        make_stations_archive(14, file_name="more") | {"content": b"damaged"},
        make_indicators_archive(16, 8) | {"file_name": "renamed"},
        make_indicators_archive(18, 8, carrier="Beta") | {"file_name": "renamed"},
        unchanged,
        unchanged | {"archive_id": 21},
    ]
    data_dir = made_up.write_tables(
        tmp_path, {"source_archives": [*make_valid_archives(), *versions]}
    )
    assert_same_rows(
        refresh_impact(spark, data_dir),
        [
            ("vw_erbs_br", None, None, "ALFA", None, 1, 1, 1, 1),
            ("vw_erbs_uf", 35, None, "ALFA", None, 1, 1, 1, 1),
            ("vw_erbs_cid", 35, 3550308, "ALFA", None, 1, 1, 1, 1),
            ("vw_indicadores", 35, 3550308, "ALFA", 202408, 1, 0, 1, 0),
            ("vw_indicadores", 35, 3550308, "BETA", 202408, 0, 1, 0, 1),
        ],
    )
    assert get_station_numbers(spark) == list("abcd")
    assert spark.table("analytics.vw_erbs_br").first().tcn_4g == 4


def test_build_fails_on_non_numeric_municipality_code(landed, reopened):
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="codigo_ibge is not a valid"
    ):
        build(
            reopened(),
            landed(*make_valid_archives(), make_stations_archive(5, "c", code="abc")),
        )


def reset_catalog(spark) -> None:
    """Drop the raw and analytics tables and views to simulate a new session without a metastore."""
    for schema in filter(spark.catalog.databaseExists, ("raw", "analytics")):
        for table in (
            spark.sql(f"SHOW TABLES IN {schema}").filter("NOT isTemporary").collect()
        ):
            name = f"{schema}.{table.tableName}"
            object_type = (
                "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
            )
            spark.sql(f"DROP {object_type} {name}")


def test_cli_builds_from_zip_files_and_runs_sql_in_new_session(spark, tmp_path, capsys):
    def write_to_landing_zone(row: dict) -> None:
        source_dir = tmp_path / "zona de pouso" / row["source_name"]
        source_dir.mkdir(parents=True, exist_ok=True)
        (source_dir / f"versão {row['file_name']}").write_bytes(row["content"])

    def run(*args: str) -> int:
        reset_catalog(spark)
        return cli.main([*args, "--warehouse", str(tmp_path / "armazém 1")])

    landing_args = ["--landing", str(tmp_path / "zona de pouso")]
    for row in make_valid_archives():
        write_to_landing_zone(row)
    assert run("build", *landing_args) == 0
    assert (
        run(
            "sql",
            "SELECT prestadora, tcn_4g FROM analytics.vw_erbs_br",
            "--output",
            str(tmp_path / "answer"),
        )
        == 0
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "answer"))) == [("ALFA", 2)]

    write_to_landing_zone(make_indicators_archive(5, 8))
    assert run("collect", *landing_args) == 0
    assert run("test") == 1
    assert run("run") == 0
    assert run("test") == 0
    assert "latest_period_matches_source" in capsys.readouterr().out

    september = made_up.records(
        "ano mes codigo_ibge prestadora",
        [(2024, 9, 3550308, "Alfa")],
        **made_up.MOBILE_FIELDS,
    )
    updates_path = (
        made_up.write_tables(tmp_path / "late", {"indicator_updates": september})
        + "/indicator_updates.parquet"
    )
    assert run("update", "--updates", updates_path, "--load-id", "september") == 0
    assert spark.sql(
        "SELECT max(mesdatper), count(*) FROM analytics.vw_indicadores"
    ).first() == (202409, 3)
    assert run("docs") == 0
    assert "Stations per carrier and generation" in capsys.readouterr().out
    assert run("unused") == 0
    assert "analytics/vw_indicadores/" in capsys.readouterr().out


def test_cli_lists_and_runs_queries(spark, sample_dir, capsys):
    assert cli.main(["list"]) == 0
    assert "coverage_gaps" in capsys.readouterr().out
    assert cli.main(["query", "coverage_gaps", "--data", sample_dir]) == 0
    assert "no_5g" in capsys.readouterr().out
