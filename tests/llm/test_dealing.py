"""Test random sampling and shuffling against their expected distributions."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, spark_partition_id

from mastline.llm.dealing import (
    hypergeometric_sql,
    with_shuffled_offset,
    build_splitting_tree,
)


def get_leaf_kind_counts(
    spark, kinds: list[int], sizes: list[int], seed: int = 0
) -> np.ndarray:
    bounds = (
        lit(np.cumsum([0, *counts]).tolist()).cast("array<bigint>")
        for counts in (kinds, sizes)
    )
    leaves = sorted(
        build_splitting_tree(
            spark.range(1).select(*bounds).toDF("kinds", "sizes"), len(sizes), seed
        ).collect()
    )
    assert [leaf.part for leaf in leaves] == list(range(len(sizes)))
    return np.diff([leaf.kinds for leaf in leaves])


@pytest.mark.parametrize(
    "good, total, draws",
    [(7, 20, 9), (1, 1000, 500), (995, 1000, 990), (3, 3, 2), (0, 0, 0)],
)
def test_samples_follow_hypergeometric_distribution(spark, good, total, draws):
    samples_df = spark.range(20_000).selectExpr(
        hypergeometric_sql(f"{good}L", f"{total}L", f"{draws}L", "id")
    )
    observed = Counter(row[0] for row in samples_df.collect())
    assert set(observed) <= set(range(draws + 1))
    for k in range(draws + 1):
        prob = (
            math.comb(good, k)
            * math.comb(total - good, draws - k)
            / math.comb(total, draws)
        )
        assert abs(observed[k] - 20_000 * prob) <= 4.5 * math.sqrt(
            20_000 * prob * (1 - prob)
        ) + (prob > 0)


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    sample_sql = hypergeometric_sql("1000000L", "40000000000L", "20000000000L", "id")
    mean, stddev = (
        spark.range(500)
        .selectExpr(f"{sample_sql} AS k")
        .agg(avg("k"), F.stddev("k"))
        .first()
    )
    assert abs(mean - 500_000) < 100 and abs(stddev - 500) < 70


@pytest.mark.parametrize(
    "kinds, sizes",
    [([5], [5]), ([], [0, 0]), ([0, 9, 0, 1, 30], [13, 0, 27]), ([3, 4], [1] * 7)],
)
def test_splitting_tree_preserves_marginal_totals(spark, kinds, sizes):
    matrix = get_leaf_kind_counts(spark, kinds, sizes)
    assert (
        matrix.sum(axis=0).tolist() == kinds
        and matrix.sum(axis=1).tolist() == sizes
        and (matrix >= 0).all()
    )


def test_splitting_tree_variance_matches_uniform_shuffle(spark):
    matrix = get_leaf_kind_counts(spark, [7000] * 11, [1100] * 70)
    degrees_of_freedom = 10 * 69
    assert abs(((matrix - 100) ** 2 / 100).sum() - degrees_of_freedom) < 4 * math.sqrt(
        2 * degrees_of_freedom
    )


def test_shuffled_order_is_distributed_and_independent_of_partition_count(
    spark, as_on_a_cluster, configure
):
    def collect_shuffled(num_partitions: int) -> list:
        configure({"spark.sql.shuffle.partitions": str(num_partitions)})
        shuffled_df = with_shuffled_offset(
            spark.range(4000).withColumn("all", lit(0)), "place", "all", ["id"], seed=1
        )
        return sorted(shuffled_df.select("place", "id", spark_partition_id()).collect())

    rows_2_partitions = collect_shuffled(2)
    rows_32_partitions = collect_shuffled(32)
    assert [row[:2] for row in rows_2_partitions] == [
        row[:2] for row in rows_32_partitions
    ]
    assert [row.place for row in rows_32_partitions] == list(range(4000))
    assert max(Counter(row[2] for row in rows_32_partitions).values()) < 600
