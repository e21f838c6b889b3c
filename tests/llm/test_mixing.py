"""Test source mixing against per-source targets computed by iterative reallocation."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from mastline.llm import queries
from mastline.llm.mixing import weights_by_name, round_robin_weights, mix_sources
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_random_text, reference_split_words


def expected_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: [5, 2, 1][i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        remaining, uncapped = sum(sizes.values()) - sum(capped.values()), set(
            names
        ) - set(capped)
        allocations = {
            name: remaining * weights[name] / sum(weights[other] for other in uncapped)
            for name in uncapped
        }
        newly_capped = {
            name: 3.0 * sizes[name]
            for name in uncapped
            if allocations[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def assert_meets_targets(usage: list, rows: list[tuple]) -> None:
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(reference_split_words(text))
    targets = expected_targets(sizes)
    expected = [
        (doc_id, len(reference_split_words(text)), sizes[source], targets[source])
        for doc_id, text, _, source, *_ in rows
    ]
    assert_same_rows([row[:4] for row in usage], expected)
    for row in usage:
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_mix_keeps_edge_case_documents_intact(docs, rows):
    mix = mix_sources(docs, round_robin_weights([5, 2, 1]), shards=3, block_words=200)
    assert_meets_targets(mix.usage().collect(), rows)
    mixed = mix.documents(docs, place=None)
    assert mixed.dtypes == docs.dtypes
    row_counts = Counter(map(tuple, mixed.select(docs.columns[:4]).collect()))
    assert all(
        count <= 3 * rows.count(row) and reference_split_words(row[1])
        for row, count in row_counts.items()
    )
    assert {row[3] for row in row_counts} == {row[3] for row in rows}


def test_excess_budget_is_iteratively_reallocated_in_jvm(spark, assert_runs_in_the_jvm):
    lengths = {"B": 1, "a": 60, "b": 1000, "é": 0, "z": 150, None: 130}
    rows = [
        (i, "word " * length, None, source)
        for i, (source, length) in enumerate(lengths.items())
    ]
    docs = documents(spark, rows)
    assert_runs_in_the_jvm()
    assert_meets_targets(
        mix_sources(docs, round_robin_weights([5, 2, 1])).usage().collect(), rows
    )


def test_source_of_duplicate_rows_is_downsampled_and_spread_across_shards(
    spark, assert_runs_in_the_jvm
):
    rows = [
        (1, "same old words", lang, source)
        for lang, source in [("aa", "a"), ("bb", "a")] * 300 + [("aa", "b")]
    ]
    rows += [(i, f"word number {i}", "aa", "b") for i in range(2, 601)]
    docs = documents(spark, rows)
    assert_runs_in_the_jvm()
    mix = mix_sources(docs, weights_by_name({"a": 1, "b": 5}), shards=4, block_words=6)
    assert_same_rows(
        mix.usage().select("doc_id", "size"), [(row[0], 3) for row in rows]
    )
    mixed = mix.documents(docs).collect()
    assert Counter(row.source for row in mixed) == {"a": 200, "b": 1000}
    assert {row.place.shard for row in mixed if row.source == "a"} == {0, 1, 2, 3}
    assert len({row.place for row in mixed}) == len(mixed)
    assert sorted(mix.documents(docs.repartition(7)).collect()) == sorted(mixed)


def test_shards_are_disjoint_deterministic_and_match_source_weights(spark, configure):
    rng = random.Random(1)
    docs = documents(
        spark, [(i, make_random_text(rng, 10), None, "abc"[i % 3]) for i in range(6000)]
    )

    def mix_documents(df):
        return mix_sources(
            df, weights_by_name({"a": 3, "b": 1}), shards=7, block_words=20
        ).documents(df)

    result = mix_documents(docs).select("doc_id", "source", "place.*")
    pdf = result.toPandas()
    assert pdf.source.value_counts().to_dict() == {"a": 4500, "b": 1500}
    assert (
        not pdf.duplicated(["doc_id", "epoch"]).any()
        and not pdf.duplicated(["shard", "slot", "offset"]).any()
    )
    for _, shard in pdf.groupby("shard"):
        assert sorted(set(shard.slot)) in (list(range(428)), list(range(429)))
        assert (shard.source == "a").mean() == pytest.approx(0.75, abs=0.08)
        assert (shard.source[shard.slot < 200] == "a").mean() == pytest.approx(
            0.75, abs=0.12
        )

    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert_same_rows(
        mix_documents(docs.repartition(5)).select("doc_id", "source", "place.*"), result
    )


def test_sample_data_mix_meets_targets(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    assert_meets_targets(queries.source_mix(spark, sample_dir).collect(), rows)
