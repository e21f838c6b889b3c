"""Tests for URL classification: hand-computed rule matches and tree model holdout accuracy. All URLs are synthetic."""

import random
import string

import pyarrow.parquet as pq

from mastline.llm import queries
from mastline.llm.urls import classify_urls
from mastline.sources.storage import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpus import make_random_text, with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string"

# Expected host, path and matching rule for each URL.
URL_PARSE_CASES = {
    "https://WWW.Example.NET/en/1?x=/#y": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/"),
    "x://net/": ("net", "/", "net/"),
    "http://example.net": ("example.net", "", None),
    "http://example.net?/en/": ("example.net", "", None),
    "http://example.net:80/en/": ("example.net:80", "/en/", None),
    "http://planet/": ("planet", "/", None),
    "http://a.example.com/de/x://b.org/fr/": (
        "a.example.com",
        "/de/x://b.org/fr/",
        "example.com/de/",
    ),
    "://É.example.org/fr/\n": ("É.example.org", "/fr/\n", "org/fr/"),
    "http://example.org/fr": ("example.org", "/fr", None),
    "http://example.org/fr/"
    + "a1" * 100_000: ("example.org", "/fr/" + "a1" * 100_000, "org/fr/"),
    "example.net/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}
VERDICTS = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def make_labelled_urls(rng: random.Random, count: int) -> list[tuple[str, str]]:
    """Generate (url, verdict) pairs where each blocked URL differs from allowed URLs in one feature."""

    def make_example() -> tuple[str, str]:
        site, page = make_random_text(rng, 2).split()
        random_site = "".join(rng.choices(string.ascii_lowercase + string.digits, k=24))
        base_url = f"{site}.example/{page}"
        blocked = [
            f"{random_site}.example/{page}",
            f"{site}.invalid/{page}",
            f"{base_url}?a&b&c",
            f"{base_url}.exe",
        ]
        allowed = [base_url, f"{base_url}?page=2", f"{base_url}.htm"]
        verdict, choices = rng.choice([("block", blocked), ("allow", allowed)])
        return f"https://{rng.choice(choices)}", verdict

    return [make_example() for _ in range(count)]


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = with_clashing_columns(
        create_literal_df(
            spark, [(None, url) for url in URL_PARSE_CASES] * 2, PAGE_SCHEMA
        )
    )
    classified_df = classify_urls(pages_df, queries.URL_RULES)
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule"),
        [(url, *parts) for url, parts in URL_PARSE_CASES.items()] * 2,
    )
    for row in classified_df.collect():
        assert row.verdict == VERDICTS.get(
            row.rule, "block" if row.block_probability > 0.5 else "allow"
        )
        assert (row.fold, row.fit, row.row) == ("fold", "fit", "row")


def test_trees_trained_on_bounded_sample_classify_holdout_urls(spark, as_on_a_cluster):
    rng = random.Random(1)
    schema = "url string, verdict string"
    train_df = create_literal_df(spark, make_labelled_urls(rng, 6000), schema)
    holdout_df = create_literal_df(
        spark, make_labelled_urls(rng, 1000), schema
    ).withColumnRenamed("verdict", "truth")
    classified_df = classify_urls(holdout_df, [], train_df, max_examples=2000)
    assert classified_df.filter("verdict = truth").count() > 970
    assert_same_rows(
        classify_urls(
            holdout_df.repartition(3), [], train_df.repartition(5), max_examples=2000
        ),
        classified_df,
    )


def test_allows_all_urls_without_labels(spark):
    pages_df = create_literal_df(
        spark, [(1, "http://a.example/"), (2, None)], PAGE_SCHEMA
    )
    assert [
        row.verdict for row in classify_urls(pages_df, queries.URL_RULES).collect()
    ] == ["allow"] * 2
    assert classify_urls(pages_df.limit(0), queries.URL_RULES).collect() == []


def test_url_verdicts_on_sample_data(spark, sample_dir):
    actual = queries.url_verdicts(spark, sample_dir).collect()
    assert sorted(row.page_id for row in actual) == sorted(
        pq.read_table(f"{sample_dir}/pages.parquet")[0].to_pylist()
    )
    assert {(row.rule, row.verdict) for row in actual} == {
        *VERDICTS.items(),
        (None, "allow"),
        (None, "block"),
    }
