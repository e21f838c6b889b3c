"""Tests that shards are evenly sized and rows are shuffled uniformly across them."""

import zlib

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from mastline.llm import queries, sharding
from mastline.llm.sharding import assign_shards, write_shards
from tests.compare import assert_same_rows


def assert_balanced_and_contiguous(assignments: pd.DataFrame, shards: int) -> None:
    slots_by_shard = [
        sorted(assignments.slot[assignments.shard == shard]) for shard in range(shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert (
        sum(map(len, slots_by_shard)) == len(assignments)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )


@pytest.mark.parametrize("shards", [1, 7, 200])
def test_assigns_each_row_a_unique_shard_and_slot(docs, shards):
    sharded_df = assign_shards(docs, shards)
    assert_same_rows(sharded_df.drop("shard", "slot"), docs.drop("shard", "slot"))
    assert_balanced_and_contiguous(
        sharded_df.select("shard", "slot").toPandas(), shards
    )


def test_shuffle_is_uniform_with_duplicates_and_runs_in_jvm(
    spark, assert_runs_in_the_jvm
):
    assert_runs_in_the_jvm()
    assignments = pd.DataFrame(
        assign_shards(spark.range(32_000).selectExpr("id div 2"), 16).collect()
    )
    assignments.columns = ["value", "shard", "slot"]
    assert_balanced_and_contiguous(assignments, 16)
    observed = pd.crosstab(
        assignments.value // 800, [assignments.shard, assignments.slot // 500]
    ).to_numpy()
    assert abs(((observed - 25) ** 2 / 25).sum() - 19 * 63) < 4 * np.sqrt(2 * 19 * 63)
    assert (assignments.groupby("value").shard.nunique() == 1).mean() == pytest.approx(
        1 / 16, abs=0.01
    )


def test_skewed_value_is_spread_across_sender_partitions(spark, monkeypatch):
    original_communication_matrix = sharding.communication_matrix
    partition_sizes = []

    def record_partition_sizes(senders_df, *args):
        partition_sizes.extend(
            row[1] for row in senders_df.groupBy("part").sum("rows").collect()
        )
        return original_communication_matrix(senders_df, *args)

    monkeypatch.setattr(sharding, "communication_matrix", record_partition_sizes)
    skewed_df = spark.range(9000).selectExpr("if(id % 3 = 0, NULL, id) AS value")
    sharded_df = assign_shards(skewed_df, 16)
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 90
    assert_same_rows(sharded_df.select("value"), skewed_df)
    assert_balanced_and_contiguous(sharded_df.toPandas(), 16)
    assert_same_rows(assign_shards(skewed_df.repartition(5), 16), sharded_df)


def test_assignments_depend_on_seed_but_not_partitioning(spark, configure):
    df = spark.range(500)
    assignments = assign_shards(df, 4).collect()
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert_same_rows(assign_shards(df.repartition(7), 4), assignments)
    assert len(set(assignments) & set(assign_shards(df, 4, seed=1).collect())) < 10


def test_written_shards_are_in_slot_order(spark, tmp_path, as_on_a_cluster):
    write_shards(assign_shards(spark.range(1000), 2), str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(500))


def test_document_shards_on_sample_data(spark, sample_dir):
    result_df = queries.document_shards(spark, sample_dir)
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    texts = {row["doc_id"]: row["text"].encode() for row in rows}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(result_df.drop("shard", "slot"), expected)
    assert_balanced_and_contiguous(result_df.toPandas(), 16)
