"""Classify URLs as allowed or blocked by rule, falling back to gradient-boosted trees on lexical features.

Only training runs in Python, on a bounded sample. Feature extraction, statistics and inference run in Spark SQL.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    pmod,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from mastline.llm.boosting import fit_boosted_trees
from mastline.llm.documents import uniform
from mastline.operators.relational import union_all
from mastline.sources.storage import write_and_reload

ALLOW, BLOCK = "allow", "block"
_NUM_FOLDS = 5
_LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "length(host) - length(replace(host, '.'))",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "length(host) - length(replace(host, '-'))",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)', 1), '[^&;]+')",
    "entropy": """aggregate(
        transform(array_distinct(split(url, '')), c -> 1 - length(replace(url, c)) / greatest(length(url), 1)),
        0D,
        (bits, share) -> bits - coalesce(share * log2(share), 0))""",
}
_SUFFIX_EXPRS = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": "regexp_extract(path, '[.]([^./]*)$', 1)",
}


@dataclass(frozen=True)
class Rule:
    """An allow or block rule matching a host and all its subdomains, for paths with the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}.")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    labelled_urls: DataFrame | None = None,
    max_examples: int = 50_000,
    num_trees: int = 30,
    max_depth: int = 4,
) -> DataFrame:
    """Classify each page's `url`, adding the `host`, `path`, `rule`, `verdict` and `block_probability` columns.

    The longest matching rule takes precedence, with ties broken by input order. Unmatched URLs are blocked if their
    predicted probability exceeds 0.5. The model is trained on at most `max_examples` rows of `labelled_urls` (`url`,
    `verdict`), or of the rule-matched pages if it is omitted. Suffix statistics cover all URLs. If there are no
    labels, all URLs are allowed.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased; the path follows, up to `?`
    or `#`. Null URLs and URLs without `://` get an empty host and path and are classified by the model. Long URLs are
    not truncated, duplicate rows get the same verdict, and empty input produces empty output. Existing columns with
    the output names are overwritten.
    """
    output_columns = ["host", "path", "rule", "verdict", "block_probability"]
    urls = _parse_urls(
        pages.drop(*output_columns).select(struct("*").alias("row"), "url")
    ).withColumn("fit", _match_longest_rule(rules))
    if labelled_urls is None:
        url_labels = urls.select("url", "fit.verdict")
    else:
        url_labels = union_all(
            [labelled_urls.select("url", "verdict"), pages.select("url")]
        )
    url_labels = _parse_urls(
        url_labels.select("url", (col("verdict") == BLOCK).alias("is_blocked"))
    )

    suffix_stats = write_and_reload(
        _compute_suffix_statistics(url_labels), "suffix-statistics"
    )
    feature_names = [
        *_LEXICAL_FEATURES,
        *(
            f"{kind}_{metric}"
            for kind in _SUFFIX_EXPRS
            for metric in ("urls", "block_rate")
        ),
    ]
    num_labelled = (
        suffix_stats.filter("kind = 'top_level'").agg(F.sum("labelled")).first()[0] or 1
    )
    sample = url_labels.dropna(subset="is_blocked").withColumn(
        "lot", uniform(lit("sample"), "url")
    )
    sample = sample.filter(col("lot") < max_examples / num_labelled).distinct()
    sample = (
        _with_features(sample, suffix_stats)
        .orderBy("lot", "is_blocked")
        .limit(max_examples)
    )
    labels, *features = (
        column.to_numpy()
        for column in sample.select("is_blocked", *feature_names).toArrow().columns
    )
    probability = fit_boosted_trees(
        feature_names, np.stack(features, axis=1), labels, num_trees, max_depth
    )

    scored_urls = _with_features(urls, suffix_stats).withColumn(
        "block_probability", probability
    )
    verdict = coalesce(
        "fit.verdict", when(col("block_probability") > 0.5, BLOCK), lit(ALLOW)
    )
    return scored_urls.withColumns(
        {"rule": col("fit.rule"), "verdict": verdict}
    ).select("row.*", *output_columns)


def _parse_urls(df: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract("url", "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    df = df.withColumn("url", coalesce("url", lit("")))
    return df.withColumns(
        {"host": host, "path": path, "fold": pmod(xxhash64("url"), lit(_NUM_FOLDS))}
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    matches = (
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _compute_suffix_statistics(urls: DataFrame) -> DataFrame:
    """Compute the suffix's total URL count (`urls`) and smoothed `block_rate` per `kind`, `suffix` and `fold`.

    The rate is computed out-of-fold to prevent target leakage.
    """
    stack_args = ", ".join(
        f"'{kind}', xxhash64({suffix_expr})"
        for kind, suffix_expr in _SUFFIX_EXPRS.items()
    )
    counts = (
        urls.selectExpr(
            f"stack({len(_SUFFIX_EXPRS)}, {stack_args}) AS (kind, suffix)",
            "fold",
            "is_blocked",
        )
        .groupBy("kind", "suffix", "fold")
        .agg(
            *map(
                expr,
                [
                    "count(*) AS urls",
                    "count(is_blocked) AS labelled",
                    "count_if(is_blocked) AS blocked",
                ],
            )
        )
    )
    suffix_window = Window.partitionBy("kind", "suffix")
    num_blocked, num_labelled = (
        F.sum(name).over(suffix_window) - col(name) for name in ("blocked", "labelled")
    )
    return counts.withColumns(
        {
            "urls": F.sum("urls").over(suffix_window),
            "block_rate": (num_blocked + 0.5) / (num_labelled + 2),
        }
    )


def _with_features(urls: DataFrame, suffix_stats: DataFrame) -> DataFrame:
    """Add suffix statistics and lexical features to `urls`.

    `suffix_stats` is materialized, so Spark knows whether it can broadcast it, and can split skewed partitions if not.
    """
    for kind, suffix_expr in _SUFFIX_EXPRS.items():
        kind_stats = suffix_stats.filter(col("kind") == kind)
        kind_stats = kind_stats.selectExpr(
            "suffix", "fold", f"urls AS {kind}_urls", f"block_rate AS {kind}_block_rate"
        )
        urls = urls.withColumn("suffix", expr(f"xxhash64({suffix_expr})")).join(
            kind_stats, ["suffix", "fold"], "left"
        )
    return urls.withColumns(
        {
            name: expr(feature_expr).cast("double")
            for name, feature_expr in _LEXICAL_FEATURES.items()
        }
    )
