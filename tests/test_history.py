"""Tests that merges are idempotent, independent of input batching and order, and rewrite only affected partitions."""

import re
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from mastline.dataset import Dataset
from mastline.functions.periods import PERIOD_COLUMN, with_period
from mastline.history import editions, indicators, queries
from mastline.plans import models
from mastline.plans.build import build
from mastline.plans.staging import INDICATOR_COLUMNS
from mastline.sources import specs, storage
from mastline.sources.storage import write_parquet
from mastline.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import (
    MOBILE_FIELDS,
    START_TIME,
    make_valid_archives,
    records,
    table,
    write_tables,
)


def get_data_files(warehouse: Warehouse, table_name: str, condition: str) -> set[str]:
    return {
        row[0]
        for row in warehouse.table(table_name)
        .filter(condition)
        .selectExpr("input_file_name()")
        .collect()
    }


def test_initial_load_shuffles_before_unpivot_and_upsert_shuffles_once(
    spark, awkward_dir, monkeypatch, capsys
):
    def explain_and_write(df, *args):
        df.explain()
        write_parquet(df, *args)

    monkeypatch.setattr(storage, "write_parquet", explain_and_write)
    data = Dataset(spark, awkward_dir)
    warehouse = Warehouse(spark)
    indicators.initialize_current_readings(warehouse, data.reports)
    after_unpivot, _, before_unpivot = capsys.readouterr().out.partition(
        "Generate posexplode"
    )
    assert "Exchange" not in after_unpivot and "REBALANCE" in before_unpivot

    indicators.upsert_readings(warehouse, data.updates)
    assert re.findall(r"Exchange (\w+)", capsys.readouterr().out) == [
        "rangepartitioning"
    ]


def test_writes_split_skewed_month_and_limit_file_count_for_small_months(
    spark, configure, as_on_a_cluster
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    reports_df = spark.range(0, 96_000, numPartitions=16).selectExpr(
        "int(if(id % 2 = 0, 202512, 202501 + id % 11)) AS mesdatper",
        "id AS codigo_ibge",
        "'A' AS prestadora",
        "array_repeat(1, 8) AS medidas",
        *(f"1D AS {name}" for name in INDICATOR_COLUMNS),
    )
    fields = {
        "ano": 2025,
        "codigo_ibge": 1,
        "prestadora": "B",
        "indicador": "IND1",
        "resultado": "2",
        **MOBILE_FIELDS,
    }
    updates = records(
        "update_id mes",
        [(month, month) for month in range(1, 13)],
        published_at=START_TIME,
        **fields,
    )
    warehouse = Warehouse(spark)
    table_name = indicators.CURRENT_READINGS

    indicators.initialize_current_readings(warehouse, reports_df)
    assert len(get_data_files(warehouse, table_name, "mesdatper = 202512")) >= 3
    assert len(get_data_files(warehouse, table_name, "mesdatper < 202512")) <= 2 * 11

    indicators.upsert_readings(
        warehouse, spark.createDataFrame(table("indicator_updates", updates))
    )
    assert len(get_data_files(warehouse, table_name, "mesdatper = 202512")) >= 3
    assert len(get_data_files(warehouse, table_name, "mesdatper < 202512")) <= 2 * 11
    assert warehouse.table(table_name).count() == 8 * 96_000 + 12


def test_upsert_ignores_null_keys_duplicate_updates_and_empty_batches(spark, tmp_path):
    report = {
        "ano": 2025,
        "mes": 1,
        "codigo_ibge": 1,
        "prestadora": "A",
        **MOBILE_FIELDS,
    }
    base_rows = records(
        "indicador resultado numero_de_medidas",
        [("IND1", "50", "7"), ("IND2", "60", "8")],
        **report,
    )
    updates = records(
        "update_id published_at indicador resultado",
        [
            (1, START_TIME, "IND2", "40"),
            (2, START_TIME, "IND3", "30"),
            (3, START_TIME + timedelta(1), "IND3", "20"),
        ],
        **report,
    )
    merge_keys = ("ano", "mes", "codigo_ibge", "prestadora", "indicador")
    null_key_rows = [
        updates[0] | {"update_id": update_id, key: None}
        for update_id, key in enumerate(merge_keys, 4)
    ]
    tables = {
        "indicadores_rqual": 2 * base_rows + null_key_rows,
        "indicator_updates": 2 * updates + null_key_rows,
    }
    data = Dataset(spark, write_tables(tmp_path, tables))
    warehouse = Warehouse(spark)

    indicators.initialize_current_readings(warehouse, data.reports)
    for batch_filter in ("false", "update_id < 3", "update_id > 3", "true"):
        indicators.upsert_readings(warehouse, data.updates.filter(batch_filter))
    assert_same_rows(
        warehouse.table(indicators.CURRENT_READINGS).drop("published_at"),
        [
            (202501, 1, "A", "IND1", 50.0, 7, None, "base"),
            (202501, 1, "A", "IND2", 40.0, None, 1, "updated"),
            (202501, 1, "A", "IND3", 20.0, None, 3, "inserted"),
        ],
    )


def test_refresh_mart_on_string_columns_is_idempotent_and_skips_unaffected_months(
    spark, awkward_dir
):
    data = Dataset(spark, awkward_dir)
    warehouse = data.warehouse([specs.MUNICIPALITIES, specs.AREA_CODES])
    mart = models.INDICATOR_MART
    raw_df = data[specs.INDICATORS].selectExpr(
        "1L AS archive_id",
        *(f"string({name}) AS {name}" for name in specs.INDICATORS.columns),
    )
    warehouse.append(specs.INDICATORS.table, raw_df, "initial")
    models.publish(warehouse, models.resolve_build_order(mart))
    original_files = get_data_files(warehouse, mart.table, "mesdatper = 202408")

    for _ in range(2):
        periods = indicators.refresh_mart(warehouse, data.updates, "updates")
    assert 202412 in periods and 202408 not in periods and 202401 not in periods
    assert_matches_sql(
        warehouse.table(mart.table), "indicator_mart_incremental", awkward_dir
    )
    assert (
        original_files
        and get_data_files(warehouse, mart.table, "mesdatper = 202408")
        == original_files
    )
    assert (
        warehouse.table(specs.INDICATORS.table).count()
        == raw_df.count() + data.updates.count()
    )


@pytest.fixture
def collected(spark) -> Warehouse:
    """Return a warehouse built from archives, with July 2024 in its indicator mart."""
    warehouse = Warehouse(spark)
    build(
        warehouse,
        spark.createDataFrame(table("source_archives", make_valid_archives())),
    )
    return warehouse


def create_indicator_updates_df(spark, *months: int):
    rows = records(
        "mes",
        [(month,) for month in months],
        ano=2024,
        codigo_ibge=3550308,
        prestadora="Beta",
        **MOBILE_FIELDS,
    )
    return spark.createDataFrame(table("indicator_updates", rows))


def test_corrected_load_removes_stale_months_when_retried_after_failure(
    spark, collected, monkeypatch
):
    mart = models.INDICATOR_MART
    indicators.refresh_mart(
        collected, create_indicator_updates_df(spark, 7, 8, 9), "late"
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(collected, "replace_partitions", None)
        indicators.refresh_mart(
            collected, create_indicator_updates_df(spark, 9), "late"
        )
    assert indicators.refresh_mart(
        collected, create_indicator_updates_df(spark, 9), "late"
    ) == [202407, 202408, 202409]

    refreshed_df = collected.table(mart.table)
    assert_same_rows(
        refreshed_df.select("mesdatper", "prestadora"),
        [(202407, "ALFA"), (202409, "BETA")],
    )
    models.publish(collected, [mart])
    assert_same_rows(refreshed_df, collected.table(mart.table))


def test_stage_periods_pushes_period_filter_down_to_raw_scan(
    spark, collected, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    indicators.refresh_mart(collected, create_indicator_updates_df(spark, 8, 9), "late")
    staged_df = indicators.stage_periods(collected, [202407, 202409])
    staged_df.explain()
    assert re.search(
        r"PushedFilters: .*In\(mesdatper, \[202407,202409]\)", capsys.readouterr().out
    )
    assert sorted(row.mesdatper for row in staged_df.collect()) == [202407, 202409]


def test_row_groups_are_clustered_by_period_without_sort(spark, tmp_path, capsys):
    df = with_period(
        spark.range(1_200_000, numPartitions=1).selectExpr(
            "id", "2025 AS ano", "id % 12 + 1 AS mes"
        )
    )
    df.explain()
    assert "Sort" not in capsys.readouterr().out

    write_parquet(df, str(tmp_path / "raw"))
    files = map(pq.ParquetFile, tmp_path.glob("raw/*.parquet"))
    row_groups = [
        file.read_row_group(i)[PERIOD_COLUMN]
        for file in files
        for i in range(file.num_row_groups)
    ]
    assert sum(map(len, row_groups)) == 1_200_000
    assert max(len(row_group.unique()) for row_group in row_groups) <= 2


def test_incremental_edition_merge_is_idempotent(spark, awkward_dir, tmp_path):
    editions_df = Dataset(spark, awkward_dir).editions
    for edition_date in editions.get_edition_dates(editions_df):
        for _ in range(2):
            warehouse = Warehouse(spark, str(tmp_path))
            editions.merge_editions(
                warehouse, editions_df.filter(editions_df.edition_date == edition_date)
            )
    assert_matches_sql(
        warehouse.table(editions.STATION_HISTORY).drop("closed"),
        "station_history",
        awkward_dir,
    )


def test_edition_queries_handle_min_and_max_dates(spark, tmp_path):
    rows = records("edition_date numero_estacao", [(date.min, "1"), (date.max, "2")])
    data_dir = write_tables(tmp_path, {"station_editions": rows})
    for query in (queries.station_edition_diff, queries.station_history):
        assert_matches_sql(query(spark, data_dir), query.__name__, data_dir)
