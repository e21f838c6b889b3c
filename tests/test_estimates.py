"""Tests for sketches, sampling, fuzzy name matching and adjusted means, validated against exact results."""

import bisect
import itertools
import re
import statistics
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from mastline.analytics import estimates, queries
from mastline.audits.queries import recover_municipality_codes
from mastline.dataset import Dataset
from mastline.functions.sql import UNICODE_SPACES
from tests.brute_force import edit_distance, ridge_means
from tests.compare import assert_same_rows, rows_of, run_reference_sql
from tests.made_up import MOBILE_FIELDS


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_station_estimates(spark, data_dir):
    exact = {
        (level, state, category): count
        for level, state, _, category, count, _ in run_reference_sql(
            "station_rollup", data_dir
        )[1]
        if level != "city"
    }
    estimated = rows_of(queries.approx_station_rollup(spark, data_dir))
    assert Counter(row[:3] for row in estimated) == Counter(exact.keys())
    assert all(is_within_tolerance(row[3], exact[row[:3]]) for row in estimated)


def test_carrier_overlap(spark, data_dir):
    coverage = defaultdict(set)
    for code, carrier, _, generation, *_ in run_reference_sql(
        "countable_licences", data_dir
    )[1]:
        if code is not None:
            coverage[generation, carrier].add(code)
    pairs = [
        (a[0], a[1], b[1])
        for a, b in itertools.combinations(sorted(coverage), 2)
        if a[0] == b[0]
    ]

    estimated = rows_of(queries.approx_carrier_overlap(spark, data_dir))
    assert sorted(row[:3] for row in estimated) == pairs
    for generation, carrier_a, carrier_b, union_size, overlap in estimated:
        a, b = coverage[generation, carrier_a], coverage[generation, carrier_b]
        assert is_within_tolerance(union_size, len(a | b)) and overlap == pytest.approx(
            len(a & b) / len(a | b), abs=0.05
        )


def test_sketches_remain_compact_and_accurate_at_high_cardinality(spark):
    licences_df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, 0, id DIV 3 + id % 3 * 50000) AS codigo_ibge",
        "string(id % 3) AS prestadora",
        "string(id) AS numero_estacao",
        "'4G' AS geracao",
    )
    sketches_df = estimates.build_station_sketches(
        licences_df, spark.range(400_000).selectExpr("id AS cod_ibge", "1 AS cod_uf")
    )
    assert sketches_df.selectExpr("max(length(sketch))").first()[0] < 20_000
    assert all(
        is_within_tolerance(row.stations_estimate, 600_000)
        for row in estimates.estimate_station_counts(sketches_df).collect()
    )
    pair = (
        estimates.estimate_carrier_overlap(licences_df)
        .filter("prestadora_a = '1'")
        .first()
    )
    assert is_within_tolerance(
        pair.union_estimate, 250_000
    ) and pair.overlap_estimate == pytest.approx(0.6, abs=0.05)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values = defaultdict(list)
    for _, _, carrier, indicator, value, _ in run_reference_sql(
        "indicator_readings", data_dir
    )[1]:
        bisect.insort(values[carrier, indicator], value)

    estimated = rows_of(queries.approx_indicator_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in estimated) == sorted(
        (*key, len(group)) for key, group in values.items()
    )
    for carrier, indicator, size, *quantiles in estimated:
        group = values[carrier, indicator]
        for probability, quantile in zip((0.05, 0.5, 0.95), quantiles):
            lower = bisect.bisect_left(group, quantile)
            upper = bisect.bisect_right(group, quantile)
            assert (
                lower < upper
                and lower <= (probability + 0.01) * size + 1
                and upper >= (probability - 0.01) * size - 1
            )


def test_audit_sample_is_stratified_weighted_and_deterministic(spark, data_dir):
    state_by_code = {
        code: state
        for code, _, state in run_reference_sql("distinct_cities", data_dir)[1]
    }
    strata = defaultdict(dict)
    for carrier, station_number, code, generations, *_ in run_reference_sql(
        "station_directory", data_dir
    )[1]:
        if code in state_by_code:
            strata[state_by_code[code], carrier][station_number] = "5G" in generations

    sample = rows_of(queries.station_audit_sample(spark, data_dir))
    assert_same_rows(
        [(*row[:3], *row[5:]) for row in sample],
        [
            (*key, draw + 1, len(stratum), len(stratum) / min(30, len(stratum)))
            for key, stratum in strata.items()
            for draw in range(min(30, len(stratum)))
        ],
    )
    assert len({(row[1], row[3]) for row in sample}) == len(sample)
    assert all(strata[row[:2]][row[3]] == row[4] for row in sample)
    if len(sample) >= 1000:
        exact = statistics.mean(
            has_5g for stratum in strata.values() for has_5g in stratum.values()
        )
        assert sum(row[6] for row in sample if row[4]) / sum(
            row[6] for row in sample
        ) == pytest.approx(exact, abs=0.06)

    data = Dataset(spark, data_dir)
    assert_same_rows(
        estimates.draw_stratified_sample(
            data.licences.union(data.licences).repartition(5), data.cities
        ),
        sample,
    )


def test_carrier_adjusted_quality(spark, data_dir):
    series = defaultdict(lambda: defaultdict(list))
    for _, code, carrier, indicator, value, _ in run_reference_sql(
        "indicator_readings", data_dir
    )[1]:
        series[indicator][carrier, code].append(value)
    expected = [
        (indicator, *row)
        for indicator, values in series.items()
        for row in ridge_means(
            {
                key: statistics.fmean(monthly_values)
                for key, monthly_values in values.items()
            }
        )
    ]
    assert_same_rows(queries.carrier_adjusted_quality(spark, data_dir), expected)


def test_recover_municipality_codes(spark, data_dir):
    def trim(text):
        return text and text.strip(UNICODE_SPACES)

    def normalize(name):
        return re.sub(
            "[^A-Za-z0-9]", "", unicodedata.normalize("NFKD", name or "")
        ).lower()

    cities = {
        code: normalize(name)
        for code, name, _ in run_reference_sql("distinct_cities", data_dir)[1]
    }
    codes_by_state = defaultdict(set)
    for row in pq.read_table(f"{data_dir}/areas_locais.parquet").to_pylist():
        if row["uf_cn"] is not None and cities.get(row["co_municipio_ibge"]):
            codes_by_state[trim(row["uf_cn"]).upper()].add(row["co_municipio_ibge"])
    unmatched_counts = Counter(
        (trim(row["uf"]), trim(row["municipio"]))
        for row in pq.read_table(f"{data_dir}/indicadores_rqual.parquet").to_pylist()
        if MOBILE_FIELDS.items() <= row.items()
        and row["municipio"] is not None
        and row["codigo_ibge"] not in cities
    )

    expected = []
    for (state, name), row_count in unmatched_counts.items():
        candidates = sorted(
            (edit_distance(normalize(name), cities[code]), code)
            for code in codes_by_state[state and state.upper()]
            if normalize(name)
        )
        best = [match for match in candidates if match[0] <= min(1, candidates[0][0])]
        expected.append(
            (
                state,
                name,
                row_count,
                *reversed(best[0] if best else (None, None)),
                len(best),
            )
        )
    assert_same_rows(recover_municipality_codes(spark, data_dir), expected)
