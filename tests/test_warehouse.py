"""Test warehouse table storage and the shared scratch directory."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from mastline.sources import storage
from mastline.sources.warehouse import Warehouse
from tests.compare import assert_same_rows

TABLE = "analytics.example"


@pytest.fixture
def rows(spark):
    return lambda *values: storage.create_literal_df(
        spark, values, "period int, value string"
    )


def test_partitions_are_overwritten_cleared_or_preserved(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace_table(TABLE, rows((1, "a"), (2, "b"), (3, "c")), "period")
    original_files = (
        warehouse.table(TABLE)
        .filter("period = 1")
        .selectExpr("input_file_name()")
        .collect()
    )

    warehouse.replace_partitions(TABLE, rows((2, "B"), (4, "D")), "period", also=[3])
    for reader in (warehouse, Warehouse(spark, str(tmp_path))):
        assert_same_rows(reader.table(TABLE), [(1, "a"), (2, "B"), (4, "D")])
        assert (
            reader.table(TABLE)
            .filter("period = 1")
            .selectExpr("input_file_name()")
            .collect()
            == original_files
        )

    warehouse.replace_table(TABLE, rows(), "period")
    assert warehouse.table(TABLE).collect() == []


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    Warehouse(spark, str(tmp_path)).replace_table(TABLE, rows((1, "a")))
    with pytest.raises(Exception, match="stopped"):
        failing_df = rows((2, "b")).selectExpr(
            "string(raise_error('stopped')) AS value"
        )
        Warehouse(spark, str(tmp_path)).replace_table(TABLE, failing_df)
    assert_same_rows(Warehouse(spark, str(tmp_path)).table(TABLE), [(1, "a")])


def test_append_is_idempotent_per_load_id(spark, rows):
    warehouse = Warehouse(spark)
    for load_id, period in [("first", 1), ("it's second", 2), ("it's second", 2)]:
        warehouse.append(TABLE, rows((period, "a")), load_id)
    assert_same_rows(
        warehouse.table(TABLE), [(1, "a", "first"), (2, "a", "it's second")]
    )
    with pytest.raises(ValueError, match="other types in value"):
        warehouse.append(
            TABLE, rows((3, "a")).selectExpr("period", "1 AS value"), "third"
        )


def test_deleting_unused_folders_leaves_tables_intact(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace_table(TABLE, rows((1, "a"), (2, "b")), "period")
    for value in "BC":
        warehouse.replace_partitions(TABLE, rows((2, value)), "period")
        warehouse.replace_table("raw.example", rows((3, value)))

    unused_folders = warehouse.unused_folders()
    assert len(unused_folders) == 3
    for folder in unused_folders:
        shutil.rmtree(folder.removeprefix("file:"))
    assert_same_rows(warehouse.table(TABLE), [(1, "a"), (2, "C")])
    assert_same_rows(warehouse.table("raw.example"), [(3, "C")])
    assert len(list(tmp_path.rglob("*.parquet"))) == 3


def test_warehouses_in_same_session_are_isolated(spark, rows):
    first_warehouse = Warehouse(spark)
    second_warehouse = Warehouse(spark)
    first_warehouse.replace_table(TABLE, rows((1, "first")), "period")
    second_warehouse.replace_table(TABLE, rows((2, "second")), "period")
    assert_same_rows(first_warehouse.table(TABLE), [(1, "first")])
    second_warehouse.replace_table(TABLE, rows((3, "second")), "period")
    assert_same_rows(second_warehouse.table(TABLE), [(3, "second")])


def test_table_snapshot_is_unaffected_by_later_writes(spark, rows):
    first_warehouse = Warehouse(spark)
    second_warehouse = Warehouse(spark)
    first_warehouse.replace_table(
        TABLE, rows((1, "first"), (None, "undated")), "period"
    )
    snapshot_df = first_warehouse.table(TABLE)
    first_warehouse.replace_partitions(TABLE, rows((1, "revised")), "period")
    second_warehouse.replace_table(TABLE, rows((2, "second")), "period")
    assert_same_rows(snapshot_df, [(1, "first"), (None, "undated")])


def test_reading_and_reattaching_do_not_modify_catalog(
    spark, tmp_path, rows, monkeypatch
):
    Warehouse(spark, str(tmp_path / "other")).replace_table(
        TABLE, rows((1, "other")), "period"
    )
    Warehouse(spark, str(tmp_path / "last")).replace_table(
        TABLE, rows((2, "last")), "period"
    )
    with monkeypatch.context() as patch:
        patch.setattr(spark, "sql", lambda statement: pytest.fail(statement))
        assert_same_rows(
            Warehouse(spark, str(tmp_path / "other")).table(TABLE), [(1, "other")]
        )
        Warehouse(spark, str(tmp_path / "last")).attach(TABLE)
    assert_same_rows(spark.table(TABLE), [("last", 2)])


def test_load_ids_round_trip_and_empty_loads_have_no_partition(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path))
    load_ids = ["007", "a/b=c", "100% [março] *", "_x"]
    for load_id in [*load_ids, "emptied"]:
        warehouse.append(TABLE, rows((1, "a")), load_id)
    for load_id in ("emptied", "empty"):
        warehouse.append(TABLE, rows(), load_id)
    assert list(warehouse.layout(TABLE).partitions) == load_ids
    for stored_df in (Warehouse(spark, str(tmp_path)).table(TABLE), spark.table(TABLE)):
        assert_same_rows(stored_df, [(1, "a", load_id) for load_id in load_ids])


def test_conflicting_write_is_rejected(spark, tmp_path, rows):
    first_writer = Warehouse(spark, str(tmp_path))
    second_writer = Warehouse(spark, str(tmp_path))
    first_writer.replace_table(TABLE, rows((1, "a")))
    second_writer.replace_table(TABLE, rows((2, "b")))
    with pytest.raises(FileExistsError):
        first_writer.replace_table(TABLE, rows((3, "c")))


def test_existing_managed_table_is_not_dropped(spark, rows):
    rows((1, "theirs")).write.saveAsTable("default.theirs")
    with pytest.raises(RuntimeError, match="no external table"):
        Warehouse(spark).replace_table("default.theirs", rows((2, "ours")))
    assert_same_rows(spark.table("default.theirs"), [(1, "theirs")])


def test_scratch_folder_cleanup_deletes_only_its_own_directory(spark):
    with storage.scratch_folder(spark, "outer") as outer_dir:
        with storage.scratch_folder(spark, "inner") as inner_dir:
            assert Path(inner_dir).parent == Path(
                spark.conf.get("spark.checkpoint.dir")
            )
        assert Path(outer_dir).exists() and not Path(inner_dir).exists()


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://example.invalid", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_a_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
