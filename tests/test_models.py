"""Test the models and data quality checks on small synthetic tables with hand-computed expected results."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from mastline.dataset import Dataset
from mastline.operators.checks import compare_latest_periods
from mastline.plans import models, queries
from mastline.plans.build import check_published
from mastline.rules import DEFAULT_RULES
from mastline.sources import specs
from tests.compare import assert_same_rows, rows_of
from tests.made_up import MOBILE_FIELDS, records, write_tables

SP, RJ = "São Paulo", "Rio de Janeiro"

TABLES = {
    "ibge_municipios": records(
        "codigo_municipio_completo nome_municipio cod_uf uf",
        [
            (3550308, " São Paulo ", 35, SP),
            (3518800, "Guarulhos", 35, SP),
            (3509502, "Campinas", 35, SP),
            (3304557, RJ, 33, RJ),
        ],
    ),
    "areas_locais": records(
        "co_municipio_ibge cn dt_inicio_vigencia_cn vigente",
        [
            (3550308, 11, "01/02/2020", "Sim"),
            (
                3550308,
                12,
                "15/01/2020",
                "Sim",
            ),  # sorts later as a string but earlier as a date
            (3550308, 13, "01/01/2024", "Não"),
            (3518800, 11, "1/3/2019", " sim "),
            (3518800, 99, "31/02/2021", "SIM"),  # an invalid date ranks last
            (3509502, 18, "01/01/2020", "Sim"),
            (3509502, 19, "01/01/2020", "Sim"),  # ties resolve to the higher area code
            (3304557, 21, "01/01/2020", "Não"),
        ],
    ),
    "estacoes_smp": records(
        "codigo_ibge empresa_estacao numero_estacao geracao",
        [
            (3550308, " alfa ", "1", "4g"),
            (3550308, "ALFA", "1", "4G"),
            (3550308, "ALFA", "1", "5G"),
            (3550308, "ALFA", "2", "4G"),
            (
                3518800,
                "ALFA",
                "2",
                "4G",
            ),  # same station number and area code in another city
            (3509502, "ALFA", "3", "2G"),
            (3304557, "Beta", "4", "3G"),
            (3304557, "Beta", "5", None),
            (3304557, "Beta", None, "5G"),
            (9999999, "Beta", "6", "4G"),
            (3509502, "Gama", "7", "6G"),
        ],
    ),
    "indicadores_rqual": records(
        "mes codigo_ibge prestadora municipio indicador resultado numero_de_medidas numero_de_coletores",
        [
            (7, 3550308, "alfa", SP, "ind1", "99,25", None, None),
            (7, 3550308, "ALFA", SP, "IND1", "98,5", None, None),
            (7, 3550308, "ALFA", SP, "IND4", "80", "109", "12"),
            (
                7,
                3550308,
                "ALFA",
                SP,
                "IND5",
                "1.234,5",
                "200",
                "7",
            ),  # unparseable result, but its counts are used
            (7, 3509502, "ALFA", "Campinas", "IND6", "70,5", "108", "3"),
            (
                8,
                3304557,
                "BETA",
                RJ,
                "IND8",
                "50",
                "500",
                "50",
            ),  # not a sampled indicator
            (8, 3518800, "ALFA", "Guarulhos", "IND7", "60", "150", "9"),
            (8, 3518800, "ALFA", "GUARULHOS", "IND9", "1", "999", "99"),
            (6, 3550308, "ALFA", SP, "IND2", "90", None, None),
            (8, 9999999, "BETA", "Nenhum", "IND3", "10", None, None),
        ],
        ano=2024,
        **MOBILE_FIELDS,
    )
    + records(
        "servico tipo",
        [(" Telefonia Móvel", "Indicador IQS"), ("Telefonia Móvel", "Outro")],
        ano=2024,
        mes=9,
        codigo_ibge=3550308,
    ),
}


@pytest.fixture(scope="module")
def golden_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("golden"), TABLES)


def test_staging_selects_current_area_codes(spark, golden_dir):
    assert_same_rows(
        queries.staged_area_codes(spark, golden_dir),
        [(3509502, 19), (3518800, 11), (3550308, 11)],
    )


def test_national_mart_sums_city_counts(spark, golden_dir):
    assert rows_of(queries.national_mart(spark, golden_dir)) == [
        ("ALFA", 1, None, 3, 1),
        ("BETA", None, 1, None, 0),
        ("GAMA", None, None, None, None),
    ]


def test_state_mart_deduplicates_station_numbers_per_area_code(spark, golden_dir):
    expected = [
        (RJ, 33, None, "BETA", None, 1, None, 0),
        (SP, 35, 11, "ALFA", None, None, 2, 1),
        (SP, 35, 19, "ALFA", 1, None, None, None),
        (SP, 35, 19, "GAMA", None, None, None, None),
    ]
    assert_same_rows(queries.state_mart(spark, golden_dir), expected)


def test_city_mart_matches_expected_rows(spark, golden_dir):
    assert rows_of(queries.city_mart(spark, golden_dir)) == [
        (RJ, 33, None, 3304557, RJ, "SIM", "BETA", None, 1, None, 0),
        (SP, 35, 19, 3509502, "Campinas", "NÃO", "ALFA", 1, None, None, None),
        (SP, 35, 19, 3509502, "Campinas", "NÃO", "GAMA", None, None, None, None),
        (SP, 35, 11, 3518800, "Guarulhos", "NÃO", "ALFA", None, None, 1, None),
        (SP, 35, 11, 3550308, SP, "SIM", "ALFA", None, None, 2, 1),
    ]


def test_indicator_mart_matches_expected_rows(spark, golden_dir):
    def make_indicator_values(**values):
        return tuple(values.get(f"ind{number}") for number in range(1, 9))

    july = (202407, 2024, 7, "SMP")
    august = (202408, 2024, 8, "SMP")
    expected = [
        (
            *july,
            "ALFA",
            19,
            3509502,
            SP,
            35,
            "Campinas",
            *make_indicator_values(ind6=70.5),
            108,
            3,
            0,
        ),
        (
            *july,
            "ALFA",
            11,
            3550308,
            SP,
            35,
            SP,
            *make_indicator_values(ind1=99.25, ind4=80.0),
            109,
            7,
            1,
        ),
        (
            *august,
            "BETA",
            None,
            3304557,
            RJ,
            33,
            RJ,
            *make_indicator_values(ind8=50.0),
            None,
            None,
            0,
        ),
        (
            *august,
            "ALFA",
            11,
            3518800,
            SP,
            35,
            "Guarulhos",
            *make_indicator_values(ind7=60.0),
            150,
            9,
            1,
        ),
        (
            *august,
            "ALFA",
            11,
            3518800,
            SP,
            35,
            "Guarulhos",
            *make_indicator_values(),
            None,
            None,
            0,
        ),
    ]
    assert_same_rows(queries.indicator_mart(spark, golden_dir), expected)


def test_exactly_two_of_the_23_checks_fail(spark, golden_dir):
    report_df = queries.quality_report(spark, golden_dir)
    assert report_df.count() == 23
    assert_same_rows(
        report_df.filter("NOT passed"),
        [
            ("stg_estacoes_smp", "numero_estacao", "not_null", 1, False),
            ("vw_indicadores", "cn", "not_null", 1, False),
        ],
    )


@pytest.mark.parametrize(
    "model, source, passed",
    [([7], [7, 8], False), ([], [8], False), ([], [], True), ([8], [7, 8], True)],
)
def test_compare_latest_periods_treats_empty_input_as_minus_one(
    spark, model, source, passed
):
    input_dfs = (
        spark.createDataFrame([(period,) for period in periods], "p int")
        for periods in (model, source)
    )
    assert compare_latest_periods(*input_dfs, "p").collect() == [
        (max(model, default=None), max(source, default=None), passed)
    ]


def test_marts_are_sorted_with_nulls_last(spark, awkward_dir):
    warehouse = Dataset(spark, awkward_dir).warehouse()
    models.publish(warehouse)
    for mart in models.MARTS:
        views = [] if mart.partition_by else [spark.table(mart.table)]
        for df in (mart.sorted(models.read_current_snapshot(warehouse, mart)), *views):
            sort_keys = [
                [(row[column] is None, row[column]) for column in mart.order_by]
                for row in df.collect()
            ]
            assert sort_keys == sorted(sort_keys)


def test_views_reflect_raw_table_changes_and_stale_mart_fails_freshness_check(
    spark, golden_dir
):
    dataset = Dataset(spark, golden_dir)
    warehouse = dataset.warehouse()
    models.publish(warehouse)

    warehouse.replace_table(
        "raw.estacoes_smp",
        dataset[specs.STATIONS].filter("geracao = '2G'").selectExpr("*", "1 AS novo"),
    )
    assert rows_of(spark.sql("SELECT * FROM analytics.vw_erbs_br")) == [
        ("ALFA", 1, None, None, None)
    ]
    assert rows_of(spark.sql("SELECT * FROM vw_erbs_br")) == [
        ("ALFA", 1, None, None, None)
    ]
    assert spark.table("analytics.stg_estacoes_smp").columns[-1] == "novo"

    warehouse.replace_table(
        "raw.indicadores_rqual", dataset[specs.INDICATORS].replace(2024, 2025, "ano")
    )
    failed_checks = {
        result.check_name
        for result in check_published(warehouse).results
        if not result.passed
    }
    assert "latest_period_matches_source" in failed_checks


@pytest.mark.parametrize("model", models.STAGING, ids=lambda model: model.name)
def test_staging_casts_string_codes_and_rejects_invalid_values(
    spark, awkward_dir, model
):
    raw_df = Dataset(spark, awkward_dir)[model.inputs[0]]
    code_columns = [
        name
        for name, dtype in raw_df.dtypes
        if dtype in ("int", "bigint") and name != "azimute"
    ]
    string_codes_df = raw_df.withColumns(
        {name: raw_df[name].cast("string") for name in code_columns}
    )
    assert model.apply(string_codes_df).dtypes == model.apply(raw_df).dtypes
    assert_same_rows(model.apply(string_codes_df), model.apply(raw_df))
    for name in code_columns:
        with pytest.raises(PySparkException, match=f"{name} is not a valid"):
            model.apply(string_codes_df.fillna({name: "abc"})).collect()


def test_publish_applies_custom_rules(spark, golden_dir):
    rules = replace(
        DEFAULT_RULES,
        first_period=202406,
        min_measurements=108,
        capitals=(3509502,),
        sampled_indicators=("IND6",),
    )
    models.publish(Dataset(spark, golden_dir).warehouse(), rules=rules)
    assert spark.sql(
        "SELECT min(mesdatper), sum(validade_estatistica) FROM vw_indicadores"
    ).first() == (202406, 1)
    assert spark.sql(
        "SELECT collect_set(cidade) FROM vw_erbs_cid WHERE capital = 'SIM'"
    ).first() == (["Campinas"],)
