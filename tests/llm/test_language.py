"""Test language identification on held-out documents."""

import random
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from mastline.llm import queries
from mastline.llm.documents import is_in_fold
from mastline.llm.language import drop_rejected, predict_language, train_language_model
from tests.compare import assert_same_rows
from tests.llm.corpus import SYLLABLES, make_edge_case_rows, documents, make_random_text


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, make_edge_case_rows()))


def collect_predictions(spark, model, texts: list[str | None]) -> list:
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", predict_language("text", model)
    )
    return [row[1] for row in sorted(predictions_df.collect())]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    result = queries.document_languages(spark, sample_dir)
    result_pdf = result.toPandas().merge(
        pq.read_table(f"{sample_dir}/documents.parquet").to_pandas()
    )
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result_pdf.doc_id
    ]
    held_out = result_pdf[result_pdf.held_out]
    accuracy = (held_out.lang_pred == held_out.lang).mean()
    assert (
        accuracy > 0.98
        and abs(held_out.score.mean() - accuracy) < 0.03
        and held_out.rejected.mean() < 0.02
    )

    docs = queries.read_table(spark, sample_dir, "documents")
    relabelled = docs.withColumn(
        "lang", when(is_in_fold(4, 2), "xx").otherwise(col("lang"))
    )
    relabelled.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(queries.document_languages(spark, str(tmp_path)), result)


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(5)
    texts = [make_random_text(rng, 30, lang) for lang in SYLLABLES] + [
        f"{make_random_text(rng, 5000, 'aa')} {make_random_text(rng, 200_000, 'bb')}"
    ]
    predictions = collect_predictions(spark, model, texts)
    assert [(pred.lang_pred, pred.rejected) for pred in predictions] == [
        (lang, False) for lang in (*SYLLABLES, "bb")
    ]


def test_texts_without_letters_are_undetermined_and_unknown_scripts_rejected(
    spark, model
):
    predictions = collect_predictions(
        spark, model, [None, "", " 12 ?! ½", "привет мир это выдуманный текст", "漢字"]
    )
    assert [tuple(pred) for pred in predictions[:3]] == [("und", 0.0, True)] * 3
    assert all(
        pred.rejected and pred.lang_pred in SYLLABLES and 0 < pred.score <= 1
        for pred in predictions[3:]
    )


def test_scores_are_calibrated_for_indistinguishable_languages(spark):
    rng = random.Random(6)
    labelled = documents(
        spark,
        [
            (i, make_random_text(rng, 30), rng.choice(["aa", "twin"]))
            for i in range(1500)
        ],
    )
    predictions = collect_predictions(
        spark,
        train_language_model(labelled),
        [make_random_text(rng, 30) for _ in range(200)],
    )
    assert (
        sum(pred.score for pred in predictions) / 200 < 0.58
        and sum(pred.rejected for pred in predictions) > 150
    )


def test_training_sample_includes_rare_language(spark):
    rng = random.Random(7)
    rows = [
        (i, make_random_text(rng, 30, lang), lang)
        for i, lang in enumerate(["aa"] * 2000 + ["cc"] * 2)
    ]
    assert train_language_model(documents(spark, rows), max_documents=40).languages == [
        "aa",
        "cc",
    ]


@pytest.mark.parametrize(
    "lang, answer", [("aa", ("aa", 1.0, False)), (None, ("und", 0.0, False))]
)
def test_trains_with_zero_or_one_usable_label(spark, lang, answer):
    model = train_language_model(
        documents(spark, [(1, "kati", lang), (2, None, "bb"), (3, "42", "cc")])
    )
    assert [
        tuple(pred) for pred in collect_predictions(spark, model, ["kati", None])
    ] == [answer, ("und", 0.0, True)]


def test_drop_rejected_preserves_schema_and_duplicates(docs, rows):
    accepted_df = drop_rejected(docs, train_language_model(docs))
    assert accepted_df.dtypes == docs.dtypes
    assert_same_rows(
        accepted_df.select(docs.columns[:4]).where("lang IS NOT NULL"),
        [row for row in rows if row[2]],
    )
    assert accepted_df.where("text IS NULL OR text = ''").isEmpty()
