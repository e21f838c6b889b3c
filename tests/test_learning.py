"""Test the ML models for accuracy on held-out data and for data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from mastline.dataset import Dataset
from mastline.learning import licences, networks, queries, series
from mastline.rules import GENERATIONS, INDICATORS
from mastline.sources.storage import create_literal_df
from tests.compare import assert_same_rows, rows_of, run_reference_sql

SERIES_KEYS = ["codigo_ibge", "prestadora", "indicador"]
REPORTS_SCHEMA = "mesdatper int, codigo_ibge bigint, prestadora string, " + ", ".join(
    f"ind{n} double" for n in range(1, 9)
)


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    columns, rows = run_reference_sql(name, data_dir)
    return pd.DataFrame(rows, columns=[column for column, _ in columns])


def to_row_lists(pdf: pd.DataFrame) -> list[list]:
    return pdf.astype(object).where(pdf.notna(), None).values.tolist()


def zero_out_values(reports_df, condition: str):
    """Set indicator values to 0 where `condition` holds, substituting the indicator number for `{digit}`."""
    zeroed_columns = {
        f"ind{n}": expr(f"ind{n} * if({condition.format(digit=n)}, 0, 1)")
        for n in range(1, 9)
    }
    return reports_df.withColumns(zeroed_columns)


def rmse(errors: pd.Series) -> float:
    return float(np.sqrt((errors**2).mean()))


def test_predicts_generations(spark, data_dir):
    result_df = queries.predict_generation(spark, data_dir)
    assert result_df.count() == result_df.drop("split", "predicted").distinct().count()
    pdf = result_df.toPandas()
    assert pdf.predicted.isin(GENERATIONS).all()
    assert ((pdf.split == "unlabelled") == pdf.geracao.isna()).all()
    test_pdf = pdf[pdf.split == "test"]
    assert all(number.endswith(("0", "5")) for number in test_pdf.numero_estacao)
    if len(test_pdf) > 1000:
        assert (test_pdf.predicted == test_pdf.geracao).mean() > 0.9


def test_generation_predictions_are_independent_of_test_labels_and_partitioning(
    spark, sample_dir
):
    licences_df = Dataset(spark, sample_dir).licences
    relabelled_df = licences_df.withColumn(
        "geracao", expr("if(right(numero_estacao, 1) IN ('0', '5'), '2G', geracao)")
    )
    results = map(
        licences.predict_generation, (licences_df, relabelled_df.repartition(5))
    )
    assert_same_rows(*(df.drop("geracao", "split").distinct() for df in results))


def test_generation_prediction_handles_one_or_no_training_classes(spark, awkward_dir):
    licences_df = Dataset(spark, awkward_dir).licences
    single_class_df = licences_df.where("geracao IN ('5G', '6G')")
    assert {
        row.predicted for row in licences.predict_generation(single_class_df).collect()
    } == {"5G"}
    assert {
        row.predicted
        for row in licences.predict_generation(
            licences_df.where("geracao = '6G'")
        ).collect()
    } == {None}


def test_injected_anomalies_rank_high_in_review_queue(spark, sample_dir):
    licences_df = Dataset(spark, sample_dir).licences
    normal_df = licences_df.where(
        "codigo_ibge = 3550308 AND geracao = '2G' AND latitude BETWEEN -40 AND -1"
    )
    base_record = normal_df.dropna().first().asDict()
    # Each synthetic anomaly overrides one field of a normal record.
    anomalies = {
        "frequency": {"freq_tx_mhz": 3500.0},
        "bandwidth": {"largura_mhz": 100.0},
        "power": {"potencia_w": 9000.0},
        "date": {"data_licenciamento": "01/01/1985"},
        "location": {"latitude": 48.0},
    }
    injected_rows = [
        tuple((base_record | anomaly | {"numero_estacao": reason}).values())
        for reason, anomaly in anomalies.items()
    ]
    queue_pdf = licences.rank_anomalous_records(
        licences_df.union(create_literal_df(spark, injected_rows, licences_df.schema))
    ).toPandas()
    top_pdf = queue_pdf.sort_values("place").groupby("reason").head(20)
    assert set(top_pdf.reason[top_pdf.numero_estacao == top_pdf.reason]) == set(
        anomalies
    )


def test_review_queue_keeps_all_anomalies_with_the_same_reason(spark, sample_dir):
    licences_df = Dataset(spark, sample_dir).licences
    base_df = create_literal_df(
        spark,
        [licences_df.where("geracao = '4G'").dropna().first()],
        licences_df.schema,
    )
    # Inject 5,000 synthetic records with a range of implausible power values.
    injected_df = base_df.withColumn(
        "n", explode(sequence(lit(1), lit(5000)))
    ).withColumns(
        {
            "numero_estacao": expr("concat('planted ', n)"),
            "potencia_w": expr("1000 * pow(1.26, n % 20)"),
        }
    )
    queue_df = licences.rank_anomalous_records(licences_df.union(injected_df.drop("n")))
    assert (
        queue_df.where("numero_estacao LIKE 'planted %' AND reason = 'power'").count()
        == 5000
    )


def test_review_queue_is_ranked_by_descending_score(spark, data_dir, as_on_a_cluster):
    queue_pdf = (
        queries.suspect_station_records(spark, data_dir).toPandas().sort_values("place")
    )
    assert queue_pdf.place.tolist() == list(range(1, len(queue_pdf) + 1))
    assert (
        queue_pdf.score.is_monotonic_decreasing and np.isfinite(queue_pdf.score).all()
    )


def test_predicts_quality_from_station_features(spark, data_dir):
    pdf = queries.predict_quality(spark, data_dir).toPandas()
    readings_pdf = run_reference_query("indicator_readings", data_dir).query(
        "indicador == 'IND4'"
    )
    actuals_pdf = readings_pdf.groupby(SERIES_KEYS[:2]).valor.mean().reset_index()
    expected_pdf = (
        run_reference_query("network_sizes", data_dir)
        .drop(columns="stations_5g")
        .merge(actuals_pdf, how="left")
    )
    assert_same_rows(to_row_lists(pdf.iloc[:, :4]), to_row_lists(expected_pdf))
    assert np.isfinite(pdf.predicted).all()

    train_pdf = pdf[pdf.split == "train"]
    test_pdf = pdf[pdf.split == "test"]
    if len(train_pdf) >= 100:
        assert rmse(test_pdf.predicted - test_pdf.actual) < 0.6 * rmse(
            train_pdf.actual.mean() - test_pdf.actual
        )


def test_held_out_quality_does_not_leak_into_predictions(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    input_dfs = dataset.reports, zero_out_values(dataset.reports, "codigo_ibge % 5 = 0")
    assert_same_rows(
        *(
            networks.predict_quality(dataset.licences, df).drop("actual")
            for df in input_dfs
        )
    )
    untrained_df = networks.predict_quality(
        dataset.licences, dataset.reports.where("codigo_ibge % 5 = 0")
    )
    assert untrained_df.where("predicted IS NOT NULL").isEmpty()


def test_forecasts_outperform_last_value_baseline(spark, data_dir):
    readings_pdf = run_reference_query("indicator_readings", data_dir).sort_values(
        "mesdatper"
    )
    target_period = readings_pdf.mesdatper.max()
    expected = [
        (
            *key,
            int(target_period),
            next(iter(group.valor[group.mesdatper == target_period]), None),
            history[-1],
        )
        for key, group in readings_pdf.astype({"codigo_ibge": object}).groupby(
            SERIES_KEYS
        )
        if len(history := group.valor[group.mesdatper < target_period].tolist()) >= 6
    ]
    result_df = queries.forecast_indicators(spark, data_dir)
    assert_same_rows(
        result_df.drop("forecast"), [(int(code), *rest) for code, *rest in expected]
    )

    pdf = result_df.toPandas()
    assert np.isfinite(pdf.forecast).all()
    if pdf.actual.count() >= 500:
        assert (pdf.forecast - pdf.actual).abs().mean() < 0.9 * (
            pdf.last_value - pdf.actual
        ).abs().mean()


def test_target_month_does_not_leak_into_forecasts(spark, sample_dir):
    reports_df = Dataset(spark, sample_dir).reports
    target_period = reports_df.selectExpr("max(mesdatper)").first()[0]
    input_dfs = reports_df, zero_out_values(reports_df, f"mesdatper = {target_period}")
    assert_same_rows(*(series.forecast(df).drop("actual") for df in input_dfs))


def test_imputation_outperforms_indicator_mean_baseline(spark, data_dir):
    observed = {
        row[:4]: row[4] for row in run_reference_sql("indicator_readings", data_dir)[1]
    }
    all_keys = {(*key[:3], indicator) for key in observed for indicator in INDICATORS}
    masked_keys = {
        key for key in observed if (key[0] + key[1] + int(key[3][-1])) % 10 == 0
    }
    result_df = queries.impute_indicators(spark, data_dir)
    assert_same_rows(
        result_df.drop("estimate"),
        [(*key, "hidden", observed[key]) for key in masked_keys]
        + [(*key, "missing", None) for key in all_keys - set(observed)],
    )

    pdf = result_df.toPandas()
    assert np.isfinite(pdf.estimate).all()
    if len(masked_keys) >= 1000:
        baseline = pdf.groupby("indicador").actual.transform("mean")
        assert rmse(pdf.estimate - pdf.actual) < 0.5 * rmse(baseline - pdf.actual)


def test_masked_values_do_not_leak_into_imputation(spark, sample_dir):
    reports_df = Dataset(spark, sample_dir).reports
    input_dfs = reports_df, zero_out_values(
        reports_df, "(codigo_ibge + mesdatper + {digit}) % 10 = 0"
    )
    assert_same_rows(*(series.impute_readings(df).drop("actual") for df in input_dfs))


def test_clusters_are_compact_with_correct_centroid_distances(spark, data_dir):
    pdf = queries.quality_segments(spark, data_dir).toPandas()
    readings_pdf = run_reference_query("indicator_readings", data_dir)
    if readings_pdf.empty:
        assert pdf.empty
        return
    expected_pdf = (
        readings_pdf.groupby(SERIES_KEYS).valor.mean().unstack().dropna().reset_index()
    )
    assert_same_rows(to_row_lists(pdf.iloc[:, :10]), to_row_lists(expected_pdf))

    means = pdf.iloc[:, 2:10]
    scaled_features = (means - means.mean()) / means.std(ddof=0)
    centroids = scaled_features.groupby(pdf.segment).mean()
    centroid_distances = np.linalg.norm(
        scaled_features.values[:, None] - centroids.values, axis=2
    )
    assert centroids.index.tolist() == [0, 1, 2, 3]
    assert pdf.distance.tolist() == pytest.approx(
        centroid_distances[range(len(pdf)), pdf.segment], abs=1e-9
    )
    assert (centroid_distances.argmin(axis=1) == pdf.segment).mean() >= 0.98
    if len(pdf) >= 100:
        assert (pdf.distance**2).sum() <= 0.6 * (scaled_features.values**2).sum()


def test_clustering_is_independent_of_partitioning(spark, sample_dir):
    reports_df = Dataset(spark, sample_dir).reports
    assert_same_rows(
        networks.cluster_networks_by_quality(reports_df),
        networks.cluster_networks_by_quality(reports_df.repartition(7)),
    )


@pytest.mark.parametrize(
    "levels, used",
    [
        ([5.0] * 3, 1),
        ([1.0, 2.0] * 9, 2),
        ([1.0, 2.0, 4.0], 3),
        ([1.0] * 300 + [1.001, 50.0, 99.0], 4),
    ],
)
def test_clustering_populates_as_many_clusters_as_possible(spark, levels, used):
    rows = [(202401, code, "A", *[level] * 8) for code, level in enumerate(levels)]
    segments_df = (
        networks.cluster_networks_by_quality(
            create_literal_df(spark, rows, REPORTS_SCHEMA)
        )
        .select("segment")
        .distinct()
    )
    assert sorted(rows_of(segments_df)) == [(segment,) for segment in range(used)]
