"""Test benchmark contamination detection against injected items and brute-force alignment."""

import random
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mastline.llm import queries
from mastline.llm.algebra import right_singular_vectors
from mastline.llm.decontamination import (
    flag_contaminated,
    drop_contaminated,
    find_benchmark_matches,
    longest_common_subsequence,
)
from mastline.llm.latent_space import fit_latent_space, hash_terms
from mastline.sources.storage import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpus import make_edge_case_rows, documents, make_random_text

ITEM_SCHEMA = "item_id bigint, text string"


def perturb_text(rng: random.Random, text: str, fraction: float) -> str:
    """Replace the given fraction of words with zero, one or two random words each."""
    words = text.split()
    for i in rng.sample(range(len(words)), int(fraction * len(words))):
        words[i] = make_random_text(rng, rng.randrange(3))
    return " ".join(words)


def collect_match_pairs(matches) -> set[tuple]:
    return set(map(tuple, matches.select("key.doc_id", "item_id").collect()))


def test_lcs_matches_dynamic_programming_reference():
    rng = random.Random(1)
    for _ in range(300):
        left, right = (rng.choices("abcd", k=rng.randrange(90)) for _ in range(2))
        table = np.zeros((len(left) + 1, len(right) + 1), int)
        for i, j in np.ndindex(len(left), len(right)):
            table[i + 1, j + 1] = max(
                table[i, j] + (left[i] == right[j]), table[i, j + 1], table[i + 1, j]
            )
        assert longest_common_subsequence(left, right) == table[-1, -1]


def test_randomised_svd_finds_top_singular_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(300, 4)) * [9, 6, 4, 2] @ rng.normal(
        size=(4, 60)
    ) + 0.1 * rng.normal(size=(300, 60))
    matrix_df = create_literal_df(
        spark,
        [(range(60), row) for row in matrix],
        "columns array<int>, values array<double>",
    )
    actual = right_singular_vectors(matrix_df.repartition(5), width=60, rank=4)
    assert np.abs(np.linalg.svd(matrix).Vh[:4] @ actual) == pytest.approx(
        np.eye(4), abs=1e-3
    )


def test_latent_space_matches_exact_svd_over_all_passages(spark):
    rng = np.random.default_rng(2)
    words = np.array([f"w{i}" for i in range(14)])
    # Each synthetic text is a single passage. The last two vocabulary words do not occur in the benchmark.
    items = rng.integers(12, size=(9, 8))
    texts = rng.zipf(1.5, size=(50_000, 6)) % 14
    docs = documents(spark, enumerate(map(" ".join, words[texts])))
    space = fit_latent_space(
        docs,
        create_literal_df(spark, enumerate(map(" ".join, words[items])), ITEM_SCHEMA),
        rank=4,
    )

    counts = np.vstack(
        [np.eye(14)[word_ids].sum(axis=1) for word_ids in (items, texts)]
    )
    idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    matrix = counts * idf / np.linalg.norm(counts * idf, axis=1, keepdims=True)
    matrix[len(items) :] *= (0.25 * len(items) / len(texts)) ** 0.5
    expected = (
        idf[:12, None] * np.linalg.svd(matrix[:, :12], full_matrices=False).Vh[:4].T
    )
    actual = space.vectors[space.rows_of(hash_terms(pa.array(words[:12]))[0])]
    assert actual @ actual.T == pytest.approx(expected @ expected.T, abs=1e-4)


@pytest.mark.parametrize("item_count, block_bytes", [(150, 20_000), (3000, 2**23)])
def test_recall_of_perturbed_items_against_brute_force(spark, item_count, block_bytes):
    rng = random.Random(item_count)
    items = [
        make_random_text(rng, rng.choice([8, 15, 30, 60, 150]))
        for _ in range(item_count)
    ]
    injected = [
        perturb_text(rng, item, rng.choice([0, 0.1, 0.25])) for item in items[:150]
    ] + [""] * 150
    texts = [
        f"{make_random_text(rng, rng.randrange(200))} {snippet} {make_random_text(rng, rng.randrange(200))}"
        for snippet in injected
    ]

    def contains_item(text: list[str], item: list[str]) -> bool:
        windows = (text[start : start + 2 * len(item)] for start in range(len(text)))
        meets_threshold = (
            longest_common_subsequence(item, span) >= 0.7 * len(item)
            for span in chain([text], windows)
        )
        return next(meets_threshold) and any(meets_threshold)

    split_texts, split_items = (
        list(enumerate(map(str.split, strings))) for strings in (texts, items[:150])
    )
    expected = {
        (doc_id, item_id)
        for doc_id, text in split_texts
        for item_id, item in split_items
        if contains_item(text, item)
    }
    benchmark = create_literal_df(spark, enumerate(items), ITEM_SCHEMA)
    actual = collect_match_pairs(
        find_benchmark_matches(
            documents(spark, enumerate(texts)), benchmark, block_bytes=block_bytes
        )
    )
    assert len(expected) >= 150 and len(actual & expected) >= 0.97 * len(expected)
    assert actual <= expected


def test_finds_all_injected_items_of_any_length_with_large_benchmark(spark):
    rng = random.Random(5)
    items = [
        make_random_text(rng, rng.choice([5, 6, 7, 9, 12, 18, 59]))
        for _ in range(12_000)
    ]

    def replace_alternate_words(text: str) -> str:
        words = text.split()
        return " ".join(
            [
                make_random_text(rng, 1) if i % 2 else word
                for i, word in enumerate(words[:-4])
            ]
            + words[-4:]
        )

    def interleave_random_words(text: str) -> str:
        return " ".join(f"{word} {make_random_text(rng, 1)}" for word in text.split())

    # Inject synthetic contamination: exact and modified copies of benchmark items.
    transforms = [
        str,
        lambda text: perturb_text(rng, text, 0.25),
        replace_alternate_words,
        interleave_random_words,
    ]
    injected = [transforms[i % 4](item) for i, item in enumerate(items[:800])]
    texts = [
        f"{make_random_text(rng, rng.randrange(80))} {snippet} {make_random_text(rng, rng.randrange(80))}"
        for snippet in injected
    ]
    matches = find_benchmark_matches(
        documents(spark, enumerate(texts)),
        create_literal_df(spark, enumerate(items), ITEM_SCHEMA),
    )
    assert {(i, i) for i in range(800)} - collect_match_pairs(matches) == set()
    for match in matches.collect():
        item, span = (
            items[match.item_id].split(),
            texts[match.key.doc_id].split()[match.first_term : match.end_term],
        )
        assert len(span) <= 2 * len(item) and -1 <= match.cosine <= 1
        assert match.lcs_ratio == longest_common_subsequence(item, span) / len(item)
        assert match.lcs_ratio >= (0.5 if match.answer_found else 0.7)


def test_long_excerpt_matches_regardless_of_offset_and_item_length(spark):
    rng = random.Random(6)
    items = [make_random_text(rng, length).split() for length in (59, 200, 1000)]
    # Inject synthetic contamination: exact and modified excerpts of benchmark items.
    excerpts = [(0, items[0][:41]), (1, items[1][20:159]), (2, items[2][-24:])]
    excerpts += [(2, items[2][start : start + 24]) for start in range(40)]
    excerpts += [
        (2, [word if i % 5 else "other" for i, word in enumerate(items[2][500:560])])
    ]
    below_threshold = [items[1][50:73], items[1][::3], items[1][100:20:-1]]
    injected = [words for _, words in excerpts] + below_threshold
    texts = [
        f"{make_random_text(rng, rng.randrange(200), 'bb')} {' '.join(words)} {make_random_text(rng, 50, 'bb')}"
        for words in injected
    ]
    matches = find_benchmark_matches(
        documents(spark, enumerate(texts)),
        create_literal_df(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA),
    )
    lcs_ratios = [
        sum(word != "other" for word in words) / len(items[item_id])
        for item_id, words in excerpts
    ]
    expected = [
        (doc_id, item_id, lcs_ratios[doc_id])
        for doc_id, (item_id, _) in enumerate(excerpts)
    ]
    assert_same_rows(matches.select("key.doc_id", "item_id", "lcs_ratio"), expected)


def test_loose_paraphrase_matches_only_when_answer_is_present(spark):
    rng = random.Random(3)
    question = make_random_text(rng, 30)
    paraphrase = " ".join(
        word if i % 5 < 3 else "other" for i, word in enumerate(question.split())
    )
    texts = [
        f"{paraphrase} It is FORTY-two.",
        f"{paraphrase} two forty",
        "forty two",
        *(make_random_text(rng, 200) for _ in range(100)),
    ]
    docs = documents(spark, enumerate(texts, 1))
    benchmark = create_literal_df(
        spark, [(9, question, "forty two")], f"{ITEM_SCHEMA}, solution string"
    )
    assert collect_match_pairs(
        find_benchmark_matches(docs, benchmark, answer="solution")
    ) == {(1, 9)}


def test_finds_item_whose_terms_have_high_document_frequency(spark):
    rng = random.Random(4)
    items = [make_random_text(rng, 40) for _ in range(50)]
    leak = perturb_text(rng, items[0], 0.2)
    texts = [
        f"{make_random_text(rng, rng.randrange(99))} {leak if i % 3 == 0 else ''} {make_random_text(rng, 50)}"
        for i in range(900)
    ]
    matches = find_benchmark_matches(
        documents(spark, enumerate(texts)),
        create_literal_df(spark, enumerate(items), ITEM_SCHEMA),
    )
    assert collect_match_pairs(matches) == {(doc_id, 0) for doc_id in range(0, 900, 3)}


def test_flags_and_drops_only_contaminated_rows(spark, docs, rows):
    texts = [row[1] for row in make_edge_case_rows()]
    leaked = [
        texts[3],
        texts[-4],
        texts[-5],
        max(texts, key=lambda text: len(text or "")),
    ]
    items = [
        (i, "\n| ".join(text.upper().split()[-25:])) for i, text in enumerate(leaked)
    ]
    edge_case_items = [(None, items[0][1]), (7, None), (8, ""), (9, "one"), items[1]]
    matches = find_benchmark_matches(
        docs, create_literal_df(spark, items + edge_case_items, ITEM_SCHEMA)
    )

    flagged_df = flag_contaminated(docs, matches).select("doc_id", "contaminated")
    assert_same_rows(flagged_df, [(row[0], row[1] in leaked) for row in rows])
    clean_df = drop_contaminated(docs, matches)
    assert clean_df.dtypes == docs.dtypes
    assert_same_rows(
        clean_df.select(docs.columns[:4]), [row for row in rows if row[1] not in leaked]
    )


def test_empty_benchmark_returns_no_matches(spark):
    assert find_benchmark_matches(
        documents(spark, make_edge_case_rows()),
        create_literal_df(spark, [], ITEM_SCHEMA),
    ).isEmpty()


def test_sample_data_contamination_matches_substring_search(spark, sample_dir):
    def read_normalised_texts(name: str, key: str) -> dict[int, str]:
        rows = pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        return {
            row[key]: f" {' '.join(re.findall(r'[^\W_]+', row['text'].lower()))} "
            for row in rows
        }

    items = read_normalised_texts("benchmark", "item_id").values()
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in read_normalised_texts("documents", "doc_id").items()
    ]
    assert sum(is_leaked for _, is_leaked in expected) > 10
    assert_same_rows(
        queries.benchmark_contamination(spark, sample_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
