"""Test the grid order join against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from mastline.llm import embeddings, queries
from mastline.llm.embeddings import find_near_duplicate_vectors
from mastline.sources.storage import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpus import with_clashing_columns
from tests.llm.graphs import min_ids_per_component

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def compute_expected_groups(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    nodes = zip(
        ids.tolist(),
        adjacency.sum(axis=1).tolist(),
        min_ids_per_component(ids.tolist(), adjacency),
    )
    return [
        (vec_id, degree, min_id, vec_id == min_id) for vec_id, degree, min_id in nodes
    ]


def make_clustered_embeddings(count: int, dimensions: int) -> list[tuple]:
    """Generate chains and clusters near the similarity threshold, one dense cluster, and exact duplicates."""
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(40, dimensions))
    vectors = centres[rng.integers(40, size=count)] + 0.14 * rng.normal(
        size=(count, dimensions)
    )
    vectors[: count // 3] = centres[0] + 0.001 * rng.normal(
        size=(count // 3, dimensions)
    )
    vectors[-100:] = vectors[-101]
    labels = rng.choice([1, 1, 1, 1, 2, 3], count)
    return list(zip(rng.permutation(count).tolist(), vectors.tolist(), labels.tolist()))


@pytest.mark.parametrize("dimensions, block_rows", [(3, 40), (24, 700), (24, 4096)])
def test_link_counts_and_components_match_brute_force(spark, dimensions, block_rows):
    rows = make_clustered_embeddings(2400, dimensions)
    vectors = create_literal_df(spark, rows, SCHEMA).repartition(4)
    assert_same_rows(
        find_near_duplicate_vectors(vectors, block_rows=block_rows),
        compute_expected_groups(rows),
    )


def test_prunes_distant_block_pairs(spark, monkeypatch):
    rows = [(i, [np.cos(i / 500), np.sin(i / 500)], 1) for i in range(3000)]
    join_blocks = embeddings._join_blocks
    pair_counts = []

    def join_blocks_spy(sorted_vectors, candidate_pairs, *args):
        pair_counts.append(candidate_pairs.count())
        return join_blocks(sorted_vectors, candidate_pairs, *args)

    monkeypatch.setattr(embeddings, "_join_blocks", join_blocks_spy)
    assert_same_rows(
        find_near_duplicate_vectors(
            create_literal_df(spark, rows, SCHEMA), block_rows=10
        ),
        compute_expected_groups(rows),
    )
    assert pair_counts[0] < 0.15 * 300 * 301 / 2


@pytest.mark.parametrize("dimensions", [16, 64])
def test_pairs_near_threshold_are_compared_in_double_precision(spark, dimensions):
    planes = np.linalg.qr(np.random.default_rng(5).normal(size=(300, dimensions, 2))).Q
    cosines = 0.98 + np.resize([1e-11, -1e-11], (300, 1))
    rotated = cosines * planes[..., 0] + np.sqrt(1 - cosines**2) * planes[..., 1]
    rows = [
        (i, vector, 1)
        for i, vector in enumerate(np.vstack([planes[..., 0], rotated]).tolist())
    ]
    result = find_near_duplicate_vectors(
        create_literal_df(spark, rows, SCHEMA), block_rows=40
    )
    assert_same_rows(
        result.select("vec_id", "n_links"), [(i, 1 - i % 2) for i in range(600)]
    )


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    unmatched = [
        *((vector, 1) for vector in invalid * 2),
        ([1.0, 1.0], None),
        ([1.0, 1.0], None),
        ([1.0, 1.0, 0.0], 1),
    ]
    duplicates = [
        (50, [1.0, 1.0], 1),
        (50, [1.0, 1.0], 1),
        (None, [1e300, 1e300], 1),
        (51, [1e-300, 1.1e-300], 1),
    ]
    vectors = create_literal_df(
        spark, [*((i, *row) for i, row in enumerate(unmatched)), *duplicates], SCHEMA
    )
    assert_same_rows(
        find_near_duplicate_vectors(with_clashing_columns(vectors)),
        [
            *((i, 0, i, True) for i in range(len(unmatched))),
            *((row[0], 3, 50, row[0] == 50) for row in duplicates),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(create_literal_df(spark, [], SCHEMA)).collect()
        == []
    )


def test_sample_data_duplicates_match_brute_force(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    ]
    result = queries.embedding_duplicates(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert_same_rows(result, compute_expected_groups(rows))
