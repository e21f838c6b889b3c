import pytest

from tests.llm import corpus


@pytest.fixture(params=["awkward", "empty"])
def rows(request) -> list[tuple]:
    """Parametrize a test over the edge-case rows and an empty input."""
    return corpus.make_edge_case_rows() if request.param == "awkward" else []


@pytest.fixture
def docs(spark, rows):
    """Return `rows` as a DataFrame with extra columns that test for name collisions."""
    return corpus.with_clashing_columns(corpus.documents(spark, rows))


@pytest.fixture
def assert_runs_in_the_jvm(monkeypatch, spark):
    """Return a function that makes later use of Python UDFs, `createDataFrame` or `DataFrame.rdd` fail."""

    def disable_python_apis() -> None:
        monkeypatch.setattr(spark, "createDataFrame", None)
        monkeypatch.setattr("pyspark.sql.udf._wrap_function", None)
        monkeypatch.setattr(type(spark.range(0)), "rdd", None)

    return disable_python_apis
