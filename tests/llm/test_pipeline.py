"""End-to-end tests for the corpus pipeline."""

import random
import subprocess
import sys
from collections import Counter

from pyspark import cloudpickle

import corpus_pipeline
from mastline.llm import (
    count_filter,
    decontamination,
    encoding,
    language,
    latent_space,
    token_counts,
    wavelet,
)
from mastline.llm.algebra import sum_over_batches
from mastline.sources.storage import create_literal_df, write_and_reload
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    make_random_text,
    with_clashing_columns,
)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(9)
    item = make_random_text(rng, 30)
    long_text = make_random_text(rng, 5000)
    injected = {
        300: "совсем другой выдуманный язык",
        301: long_text,
        302: f"{long_text.upper()} kati",
        303: f"{make_random_text(rng, 300)} {item} {make_random_text(rng, 300)}",
    }
    rows = [row for row in make_edge_case_rows() if row[2] or not row[1]] + [
        (*row, None, None) for row in injected.items()
    ]
    create_literal_df(spark, [(1, item)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    docs, id_counts = with_clashing_columns(documents(spark, rows)), [
        Counter(row[0] for row in rows)
    ]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == with_clashing_columns(documents(spark, [])).dtypes
        docs = write_and_reload(stage(spark, docs, str(tmp_path)), name)
        id_counts.append(Counter(row.doc_id for row in docs.collect()))

    raw, language_filtered, deduplicated, decontaminated, mixed, sharded = id_counts
    assert raw - language_filtered == {100: 1, 101: 1, 300: 1}
    assert language_filtered - deduplicated == {3: 2, 200: 1, 302: 1}
    assert deduplicated - decontaminated == {303: 1}
    assert set(mixed) <= set(decontaminated) and mixed[1] == 3
    assert (
        sharded == mixed
        and docs.select("shard", "slot").distinct().count() == mixed.total()
    )


def test_decontamination_fits_latent_space_on_all_passages(
    spark, tmp_path, monkeypatch
):
    original_svd = latent_space.right_singular_vectors
    row_counts = []

    def svd_spy(matrix, width, rank, **kwargs):
        sparse_rows = kwargs.get("sparse_rows", lambda batch: [batch])
        row_counts.append(
            sum_over_batches(
                matrix, lambda batch: sum(map(len, sparse_rows(batch))), (1,)
            )[0]
        )
        return original_svd(matrix, width, rank, **kwargs)

    monkeypatch.setattr(latent_space, "right_singular_vectors", svd_spy)
    item = make_random_text(random.Random(10), 30)
    create_literal_df(spark, [(1, item)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs = documents(spark, enumerate([item, *item.split() * 1000]))
    assert corpus_pipeline.decontaminate(spark, docs, str(tmp_path)).count() == 30_000
    assert row_counts == [30_002]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    create_literal_df(spark, [], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    result = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
        and result.isEmpty()
    )


def test_executor_code_unpickles_without_package_installed(tmp_path):
    executor_objects = [
        count_filter.CountFilter,
        decontamination.longest_common_subsequence,
        encoding.PieceEncoder,
        language.LanguageIdModel,
        token_counts.SegmentTree,
        wavelet.WaveletMatrix,
    ]
    script = "import pickle, sys; sys.modules['mastline'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(executor_objects),
        cwd=tmp_path,
        check=True,
    )
