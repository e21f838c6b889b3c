"""Inspect query plans and partition sizes to verify that the jobs scale to a large cluster."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from mastline.analytics import queries as analytics
from mastline.analytics.stations import build_station_directory
from mastline.audits import queries as audits
from mastline.audits.values import find_indicator_conflicts
from mastline.dataset import Dataset
from mastline.history import queries as history
from mastline.operators import kernels
from mastline.operators.grid import find_neighbour_candidates
from mastline.operators.relational import join_dimension
from mastline.plans import entities, models, quality
from mastline.sources import batching, unzip
from tests.made_up import MOBILE_FIELDS

REPORTS = [
    analytics.carrier_market_share,
    analytics.city_scorecard,
    analytics.regional_indicator_means,
    analytics.rollout_timeline,
    analytics.station_rollup,
    analytics.top_cities_by_stations,
    audits.station_mart_reconciliation,
    audits.unmatched_codes,
    history.area_code_as_of,
    history.generation_churn,
]


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def small_skew_limits(configure, as_on_a_cluster):
    """Use Spark's default AQE skew join handling, with size thresholds scaled down for test data."""
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


def create_skewed_stations_df(spark, num_stations: int) -> DataFrame:
    city_code_expr = "if(id % 2 = 0, 3550308L, id) AS codigo_ibge"
    station_number_expr = "string(id) AS numero_estacao"
    return spark.range(num_stations).selectExpr(
        city_code_expr, station_number_expr, "'A' AS prestadora", "'4G' AS geracao"
    )


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        row["count"]
        for row in df.select(spark_partition_id().alias("id"))
        .groupBy("id")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def assert_is_distributed(plan: str) -> None:
    assert not re.findall(
        "Broadcast|CartesianProduct|SinglePartition|Python|Arrow|Pandas", plan
    )


@pytest.mark.parametrize("model", models.MODELS, ids=lambda model: model.name)
def test_models_avoid_broadcasts_single_partitions_and_python_udfs(
    spark, sample_dir, plan_of, as_on_a_cluster, model
):
    assert_is_distributed(plan_of(Dataset(spark, sample_dir)[model]))


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_reports_avoid_broadcasts_single_partitions_and_python_udfs(
    spark, sample_dir, plan_of, as_on_a_cluster, report
):
    assert_is_distributed(plan_of(report(spark, sample_dir)))


def test_station_marts_scan_four_columns_once(spark, sample_dir, plan_of):
    for mart in (models.NATIONAL_MART, models.STATE_MART, models.CITY_MART):
        read_schemas = re.findall(
            "ReadSchema: struct<(codigo_ibge.*)>",
            plan_of(Dataset(spark, sample_dir)[mart]),
        )
        assert read_schemas == [
            "codigo_ibge:bigint,empresa_estacao:string,numero_estacao:string,geracao:string"
        ]


def test_station_directory_excludes_coordinates_from_frequency_shuffle(
    spark, sample_dir, plan_of, as_on_a_cluster
):
    plan = plan_of(build_station_directory(Dataset(spark, sample_dir).licences))
    frequency_shuffles = re.findall(r"Exchange hashpartitioning\(.*freq_tx_mhz.*", plan)
    assert len(frequency_shuffles) == 1 and "latitude" not in frequency_shuffles[0]
    assert "ObjectHashAggregate" not in plan
    assert_is_distributed(plan)


def test_indicator_pivot_pushes_down_filters_and_shuffles_once(
    spark, sample_dir, plan_of
):
    dataset = Dataset(spark, sample_dir)
    for plan in map(
        plan_of, (dataset[models.INDICATORS], entities.unpivot_reports(dataset.reports))
    ):
        assert (
            "EqualTo(servico,Telefonia Móvel)" in plan
            and "EqualTo(tipo,Indicador IQS)" in plan
        )
        assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "report",
    [
        analytics.indicator_changes,
        analytics.decline_streaks,
        analytics.indicator_outliers,
        analytics.carrier_ranking,
    ],
    ids=lambda report: report.__name__,
)
def test_series_reports_shuffle_only_before_unpivot_and_prune_count_columns(
    spark, sample_dir, plan_of, report
):
    after_unpivot, _, before_unpivot = plan_of(report(spark, sample_dir)).partition(
        "Generate posexplode"
    )
    assert (after_unpivot.count("Exchange"), before_unpivot.count("Exchange")) == (0, 2)
    assert "numero_de_medidas" not in before_unpivot


def test_period_filter_prunes_stored_mart_partitions(spark, sample_dir, plan_of):
    warehouse = Dataset(spark, sample_dir).warehouse()
    models.publish(warehouse, models.resolve_build_order(models.INDICATOR_MART))
    for mart_df in (
        spark.table("analytics.vw_indicadores"),
        warehouse.table("analytics.vw_indicadores"),
    ):
        assert re.search(
            r"PartitionFilters: \[[^\]]*= 202501",
            plan_of(mart_df.where("mesdatper = 202501")),
        )


def test_quality_checks_do_not_rescan_fact_tables(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    summaries = quality.outlines({model: dataset[model] for model in models.STAGING})
    assert not any(
        sample_dir in file for df in summaries.values() for file in df.inputFiles()
    )
    assert (
        summaries[models.STATIONS.name].count() < dataset[models.STATIONS].count() / 5
    )
    assert quality.run_checks(summaries) == quality.run_checks(
        {model.name: dataset[model] for model in models.MODELS}
    )


def test_skewed_network_is_balanced_across_partitions(spark, as_on_a_cluster):
    assert (
        get_max_partition_share(
            entities.get_city_stations(create_skewed_stations_df(spark, 50_000))
        )
        < 0.15
    )


def test_join_splits_hot_key_when_dimension_is_too_large_to_broadcast(
    spark, small_skew_limits
):
    facts_df = spark.range(0, 200_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS key", "id"
    )
    dimension_df = spark.range(5000).groupBy((col("id") % 1000).alias("key")).count()
    assert (
        get_max_partition_share(
            join_dimension(facts_df, dimension_df, "key").where("id >= count")
        )
        < 0.2
    )


def test_state_mart_uses_skew_join_for_hot_city_key(
    spark, sample_dir, plan_of, small_skew_limits
):
    dataset = Dataset(spark, sample_dir)
    licences_df = create_skewed_stations_df(spark, 200_000)
    mart_df = models.STATE_MART.apply(
        licences_df, dataset[models.MUNICIPALITIES], dataset[models.AREA_CODES]
    )
    assert {row.tcn_4g for row in mart_df.collect()} == {100_000}
    assert "skew=true" in plan_of(mart_df)


def test_conflict_detection_uses_skew_join_for_hot_reading_key(
    spark, plan_of, small_skew_limits
):
    raw_df = spark.range(0, 100_000, numPartitions=16).selectExpr(
        "2025 AS ano",
        "1 AS mes",
        "if(id % 2 = 0, 0, id % 100) AS codigo_ibge",
        "string(id) AS resultado",
    )
    constants = {
        "prestadora": "A",
        "indicador": "IND1",
        "numero_de_medidas": "1",
        **MOBILE_FIELDS,
    }
    conflicts_df = find_indicator_conflicts(
        raw_df.withColumns({name: lit(value) for name, value in constants.items()})
    )
    assert max(row.distinct_values for row in conflicts_df.collect()) == 50_000
    assert "skew=true" in plan_of(conflicts_df)


def test_neighbourhood_size_is_bounded_in_dense_areas(spark):
    points_df = spark.range(5000).selectExpr(
        "10 + id % 70 / 1e4 AS latitude",
        "10 + id DIV 70 / 1e4 AS longitude",
        "string(id % 3) AS owner",
        "1 AS weight",
    )
    candidates = find_neighbour_candidates(
        points_df, 1000.0, 8000.0, 200, lambda df: df.withColumn("settled", lit(False))
    )
    assert candidates.neighbourhoods.count().agg(F.max("count")).first()[0] <= 10 * 200


def test_executor_helpers_unpickle_without_package_installed(tmp_path):
    pickled_helpers = cloudpickle.dumps(
        [unzip.text_blocks, batching.from_rows, kernels.nearest_neighbours]
    )
    script = "import pickle, sys; sys.modules['mastline'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_helpers, cwd=tmp_path, check=True
    )
