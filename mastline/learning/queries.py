"""Machine learning jobs over a directory of tables. Results include held-out values for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from mastline.dataset import Dataset
from mastline.learning import licences, networks, series


def predict_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use radio parameters to predict the generation of licence rows that the marts drop or ignore."""
    return licences.predict_generation(Dataset(spark, data_dir).licences)


def suspect_station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank licence records with an anomalous frequency, bandwidth, power, date or location."""
    return licences.rank_anomalous_records(Dataset(spark, data_dir).licences)


def predict_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict quality from station counts, including where a carrier has stations but no measurements."""
    data = Dataset(spark, data_dir)
    return networks.predict_quality(data.licences, data.reports)


def quality_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster municipal carrier networks into four segments of similar quality."""
    return networks.cluster_networks_by_quality(Dataset(spark, data_dir).reports)


def forecast_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every series one month ahead, targeting the latest month so that the forecast can be backtested."""
    return series.forecast(Dataset(spark, data_dir).reports)


def impute_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute indicators missing from monthly reports, plus a 10% holdout of known values for evaluation."""
    return series.impute_readings(Dataset(spark, data_dir).reports)
