"""Test the generic operators against brute force on skewed synthetic data (one key has at least a third of the rows)."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from mastline.operators.components import connected_components
from mastline.operators.effects import compute_adjusted_means
from mastline.operators.near_match import match_within_one_edit
from mastline.operators.ordering import (
    join_as_of,
    with_range_buckets,
    with_row_number,
    with_previous_row,
)
from mastline.operators.quantiles import exact_quantiles
from mastline.sources.storage import create_literal_df
from tests.brute_force import edit_distance, label_components, ridge_means
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_exact_quantiles(spark):
    rng = random.Random(1)
    groups = {
        "hot": [rng.gauss(0, 1) for _ in range(3000)],
        None: [1.0, 2.0],
        "single": [4.0],
        "tied": [5.0] * 900 + [1.0, 9.0],
    }
    groups |= {
        f"small {size}": [float(rng.randrange(5)) for _ in range(size)]
        for size in range(1, 30)
    }
    df = create_literal_df(
        spark,
        [(key, value) for key, values in groups.items() for value in [None, *values]],
        "key string, value double",
    )
    assert_same_rows(
        exact_quantiles(df, ["key"], "value", least=0, low=0.1, median=0.5, greatest=1),
        [
            (key, len(values), *map(float, np.quantile(values, [0, 0.1, 0.5, 1])))
            for key, values in groups.items()
        ],
    )
    assert (
        with_range_buckets(df, ["key", "value"])
        .filter("key = 'hot'")
        .select("piece")
        .distinct()
        .count()
        >= 4
    )


def test_row_number_and_lag_work_across_range_buckets(spark):
    rows = [
        (key, index)
        for key, size in (("hot", 500), ("cold", 3), (None, 40))
        for index in range(size)
    ]
    df = create_literal_df(spark, rows, "key string, at int").repartition(5)
    lagged_df = with_previous_row(df, ["key"], ["at"]).select(
        "key", "at", "previous.at"
    )
    assert_same_rows(
        lagged_df.toDF("key", "at", "before"),
        [(key, index, index - 1 if index else None) for key, index in rows],
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] or "", row[1]))
    assert_same_rows(
        with_row_number(df, ["key", "at"], "place"),
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)],
    )


def test_as_of_join_applies_changes_on_and_after_effective_date(spark):
    facts_df = create_literal_df(
        spark, [(1, 4), (1, 5), (1, 9), (2, 9)], "key int, day int"
    )
    changes_df = create_literal_df(
        spark,
        [(1, 5, "a"), (1, 7, "b"), (1, 10, "c"), (3, 1, "d")],
        "key int, day int, value string",
    )
    assert_same_rows(
        join_as_of(facts_df, changes_df, ["key"], "day", "value"),
        [(1, 4, None), (1, 5, "a"), (1, 9, "b"), (2, 9, None)],
    )


def test_connected_components(spark):
    rng = random.Random(2)
    chain_edges = list(itertools.pairwise(range(3000)))
    star_edges = [(9999, leaf) for leaf in range(4000, 6000)]
    random_edges = [
        (rng.randrange(7000, 7400), rng.randrange(7000, 7400)) for _ in range(300)
    ]
    edges = chain_edges + star_edges + random_edges + [(8000, 8000)]
    result_df = connected_components(
        create_literal_df(spark, edges, "a int, b int"), edges_per_chunk=200
    )
    assert_same_rows(result_df, label_components(edges).items())


def test_fuzzy_match_finds_all_pairs_within_one_edit(spark):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in itertools.product("abç", repeat=length)
    ]
    df = create_literal_df(
        spark,
        [("x", word) for word in words * 2] + [("y", "a"), (None, "a"), ("x", None)],
        "state string, name string",
    )
    expected_matches = [
        ("x", a, b, edit_distance(a, b))
        for a in words[1:]
        for b in words[1:]
        if edit_distance(a, b) <= 1
    ]
    assert_same_rows(
        match_within_one_edit(df, df, "name", ["state"]),
        [*expected_matches, ("y", "a", "a", 0)],
    )


@pytest.mark.parametrize("direct_up_to", [64, 0], ids=["direct", "conjugate gradients"])
def test_adjusted_means_match_ridge_regression_solution(spark, direct_up_to):
    rng = random.Random(3)
    problems = defaultdict(dict)
    for context, subject in itertools.product(range(60), "abcd"):
        if subject == "a" or rng.random() < context / 90:
            problems["first"][subject, context] = (
                context / 3 + ord(subject) + rng.random()
            )
    problems["lonely"]["a", 1] = 5.0

    rows = [
        (problem, *key, value)
        for problem, values in problems.items()
        for key, value in values.items()
    ]
    result_df = compute_adjusted_means(
        create_literal_df(
            spark, rows, "problem string, subject string, context int, value double"
        ),
        direct_up_to,
    )
    assert_same_rows(
        result_df,
        [
            (problem, *row)
            for problem, values in problems.items()
            for row in ridge_means(values)
        ],
    )
