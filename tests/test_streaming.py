"""Test that streaming jobs produce the same tables as the batch jobs across micro-batches and restarts."""

import shutil
from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from mastline.sources import specs
from mastline.sources.storage import create_literal_df
from mastline.streaming import dimensions, feed, marts, queries, runtime
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows, run_reference_sql
from tests.plain_archives import get_accepted_archives, decode_archives

SOURCE_TABLE_BY_QUERY = {
    queries.stream_station_counts: "estacoes_smp",
    queries.stream_indicator_mart: "indicadores_rqual",
    queries.stream_latest_readings: "indicator_updates",
    queries.stream_feed_monitor: "indicator_updates",
    queries.stream_publication_bursts: "indicator_updates",
    queries.stream_quality_alerts: "indicator_updates",
}


def simulate_file_arrivals(
    source_dir: str, table_names: Sequence[str], target_dir: Path
) -> Iterator[None]:
    """Copy the tables, leaving `table_names` empty, then write each of those as three files, one per iteration."""
    shutil.copytree(
        source_dir,
        target_dir,
        ignore=shutil.ignore_patterns(*(f"{name}.parquet" for name in table_names)),
    )
    for name in table_names:
        (target_dir / f"{name}.parquet").mkdir()
    yield
    for part in range(3):
        for name in table_names:
            table = pq.read_table(f"{source_dir}/{name}.parquet")
            pq.write_table(
                table.take(list(range(part, len(table), 3))),
                target_dir / f"{name}.parquet" / f"{part}.parquet",
            )
        yield


@pytest.fixture
def run_with_a_crash(spark, awkward_dir, tmp_path, monkeypatch):
    """Run a job on empty input and after each file arrives, crashing once between batch write and checkpoint commit."""

    def start_and_crash(changes, warehouse, name, store, every):
        def write_batch_and_crash(batch_df, batch_id):
            store(batch_df, batch_id)
            raise InterruptedError("made-up crash")

        return runtime.start(changes, warehouse, name, write_batch_and_crash, every)

    def run(query, *table_names: str):
        query_args = spark, str(tmp_path / "tables"), str(tmp_path / "warehouse")
        arrivals = simulate_file_arrivals(awkward_dir, table_names, tmp_path / "tables")
        next(arrivals)
        assert query(*query_args).isEmpty()
        next(arrivals)
        query(*query_args)
        next(arrivals)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            for module in (dimensions, feed, marts):
                patch.setattr(module, "start", start_and_crash)
            query(*query_args)
        next(arrivals)
        return query(*query_args)

    return run


def assert_archives_are_loaded(spark, report_df, data_dir: str) -> None:
    archives = [
        archive
        for archive in decode_archives(data_dir)
        if archive.source in specs.FACT_SOURCES
    ]
    assert_same_rows(
        report_df,
        [
            (archive.id, archive.source.name, archive.status, len(archive.records))
            for archive in archives
        ],
    )
    for source in specs.FACT_SOURCES:
        loaded_df = spark.table(source.table).select("archive_id", *source.columns)
        assert_same_rows(
            loaded_df,
            [
                row
                for archive in get_accepted_archives(data_dir, [source])
                for row in archive.table_rows()
            ],
        )
    rejected_df = spark.table("raw.rejected_archives").select("archive_id")
    assert_same_rows(
        rejected_df,
        [(archive.id,) for archive in archives if archive.status != "accepted"],
    )


def test_join_is_salted_when_dimension_exceeds_broadcast_threshold(
    spark, as_on_a_cluster
):
    facts_df = spark.range(3000).selectExpr("if(id % 2 = 0, 1, id % 5) AS key", "id")
    dimension_df = create_literal_df(
        spark, [(1, "a"), (1, "b"), (2, "c")], "key bigint, name string"
    )
    joined_df = runtime.join_static(facts_df, dimension_df, "key", broadcast_rows=2)
    assert_same_rows(joined_df, facts_df.join(dimension_df, "key"))
    assert (
        joined_df.selectExpr("key", "spark_partition_id()")
        .filter("key = 1")
        .distinct()
        .count()
        >= 4
    )


def test_salted_join_spreads_duplicate_rows_across_partitions(
    spark, as_on_a_cluster, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    facts_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "if(id % 3 = 0, NULL, id) AS number"
    )
    joined_df = runtime.join_static(
        facts_df, spark.range(1000).toDF("key"), "key", broadcast_rows=2
    )
    partition_sizes = Counter(
        joined_df.selectExpr("spark_partition_id()").collect()
    ).values()
    assert max(partition_sizes) < 0.15 * sum(partition_sizes)
    assert joined_df.distinct().count() == facts_df.distinct().count()


def write_expected_tables(data_dir: str, output_dir: Path) -> str:
    """Write the fact and dimension tables, applying dimension changes in plain Python in publication order."""
    table_names = ("dimension_changes", *(source.name for source in specs.SOURCES))
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in table_names
    }
    key_columns = {
        "ibge_municipios": "codigo_municipio_completo",
        "areas_locais": "co_municipio_ibge",
    }
    for change in sorted(
        tables["dimension_changes"],
        key=lambda change: (change["published_at"], change["change_id"]),
    ):
        name, city_code = change["source_name"], change["codigo_ibge"]
        if name in key_columns and city_code is not None:
            new_rows = (
                []
                if change["removed"]
                else [change | {key_columns[name]: city_code, "vigente": "Sim"}]
            )
            tables[name] = [
                row for row in tables[name] if row[key_columns[name]] != city_code
            ] + new_rows
    return made_up.write_tables(output_dir, tables)


def assert_both_marts_match(result_df, data_dir: str) -> None:
    for model, query_name in {
        "vw_erbs_uf": "state_mart",
        "vw_indicadores": "indicator_mart",
    }.items():
        columns = [column for column, _ in run_reference_sql(query_name, data_dir)[0]]
        assert_matches_sql(
            result_df.filter(result_df.model == model).select(columns),
            query_name,
            data_dir,
        )


def test_streaming_leaves_session_config_unchanged(spark, empty_dir):
    original_conf = spark.conf.getAll
    queries.stream_feed_monitor(spark, empty_dir)
    assert spark.conf.getAll == original_conf
