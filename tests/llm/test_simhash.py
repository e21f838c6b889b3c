"""Tests for SimHash grouping against brute-force pairwise Hamming distances."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from mastline.llm import queries, simhash
from mastline.sources.storage import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpus import reference_split_words
from tests.llm.graphs import label_components, min_ids_per_component


def fingerprint(text: str | None) -> int:
    words = reference_split_words(text)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within_hamming_distance(fingerprints: list[int], distance: int) -> np.ndarray:
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= distance


def expected_groups(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [fingerprint(row[1]) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            min_ids_per_component(ids, within_hamming_distance(fingerprints, 3)),
        )
    )


def test_groups_match_reference_on_edge_case_documents(docs, rows):
    groups = simhash.find_near_duplicate_groups(docs).collect()
    actual = [
        (row.key.doc_id, row.fingerprint % 2**64, row.first.doc_id) for row in groups
    ]
    assert_same_rows(actual, expected_groups(rows))


def test_deduplication_keeps_one_full_row_per_group(docs, rows):
    deduplicated_df = simhash.drop_near_duplicates(docs)
    labels = label_components(
        within_hamming_distance([fingerprint(row[1]) for row in rows], 3)
    )
    first_rows = {
        label: row
        for label, row in sorted(
            zip(labels, rows), key=lambda pair: pair[1][0] or 0, reverse=True
        )
    }
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(deduplicated_df.select(docs.columns[:4]), first_rows.values())


def test_groups_match_reference_on_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    expected = [
        (doc_id, f"{value:016x}", min_id)
        for doc_id, value, min_id in expected_groups(rows)
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "distance, route_rows", [(3, 50_000), (3, 40), (4, 50_000), (1, 3), (0, 50_000)]
)
def test_components_match_brute_force_across_bit_positions_and_route_sizes(
    spark, distance, route_rows
):
    rng = random.Random(distance)
    fingerprints = {0, 2**63, 2**64 - 1}
    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(3):
            fingerprints.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
    fingerprints = sorted(
        fingerprints
        | {rng.getrandbits(18) << shift for shift in (0, 46) for _ in range(150)}
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()

    fingerprints_df = create_literal_df(
        spark, [(value,) for value in signed], "fingerprint bigint"
    )
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    for a, b in (
        simhash.link_similar_fingerprints(fingerprints_df, distance, route_rows)
        .distinct()
        .collect()
    ):
        adjacency[signed.index(a), signed.index(b)] = True
    assert (
        label_components(adjacency | adjacency.T)
        == label_components(within_hamming_distance(fingerprints, distance))
    ).all()
