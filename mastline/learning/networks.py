"""Quality prediction and clustering for networks, where a network is one carrier in one municipality."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    isnull,
    lit,
    log,
    sqrt,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from mastline.analytics.stations import STATION_COUNT_COLUMNS, network_sizes
from mastline.learning.linear import fit_linear
from mastline.operators.relational import join_dimension
from mastline.plans.entities import NETWORK_KEY, compute_network_means
from mastline.plans.staging import INDICATOR_COLUMNS
from mastline.session import run_concurrently
from mastline.sources.storage import materialize

_PROFILES_PER_TASK = 500_000
_MIN_TASKS = 8

# Indicators with a lower standard deviation are effectively constant and cannot distinguish networks.
_MIN_STDDEV = 1e-9


def predict_quality(
    licences: DataFrame, reports: DataFrame, indicator: str = "IND4"
) -> DataFrame:
    """Predict each network's mean indicator from its stations, including networks with no readings (`unmeasured`).

    A linear model uses the network's station count and generation shares, and the municipality's station count.
    The carrier's mean residual, shrunk towards the global mean residual, is added as an offset. Municipality codes
    divisible by 5 are held out as `test`.
    """
    features = {
        "log_size": log("stations"),
        "log_city_size": log(F.sum("stations").over(Window.partitionBy("codigo_ibge"))),
        **{
            f"share_{name}": col(name) / col("stations")
            for name in STATION_COUNT_COLUMNS.values()
        },
    }
    split = (
        when(isnull("actual"), "unmeasured")
        .when(col("codigo_ibge") % 5 == 0, "test")
        .otherwise("train")
    )
    actuals = reports.groupBy(NETWORK_KEY).agg(avg(indicator.lower()).alias("actual"))
    networks = (
        network_sizes(licences)
        .join(actuals, NETWORK_KEY, "left")
        .withColumns(features | {"split": split})
    )
    networks = materialize(networks)
    training = networks.filter("split = 'train'")

    # Fit slopes within carriers so that a large carrier's baseline quality is not attributed to its size.
    linear_prediction = fit_linear(
        _demean_by_carrier(training, ["actual", *features]), list(features), "actual"
    )
    residual = col("actual") - linear_prediction
    carrier_residuals = training.groupBy("prestadora").agg(
        F.sum(residual).alias("residuals"), F.count("*").alias("seen")
    )
    offset = (zeroifnull("residuals") + training.agg(avg(residual)).scalar()) / (
        zeroifnull("seen") + 1
    )
    return join_dimension(networks, carrier_residuals, "prestadora", "left").select(
        *NETWORK_KEY,
        "stations",
        "actual",
        "split",
        (linear_prediction + offset).alias("predicted"),
    )


def cluster_networks_by_quality(
    reports: DataFrame, num_clusters: int = 4, num_runs: int = 4
) -> DataFrame:
    """Cluster networks that report all indicators by their standardised means, using the best of several k-means runs.

    `segment` numbers the clusters from highest to lowest centroid quality, and `distance` is the Euclidean distance
    to the assigned centroid.
    """
    networks = materialize(compute_network_means(reports).dropna())
    profiles, feature_columns = _standardize_indicators(networks)
    if not feature_columns:
        return networks.withColumns({"segment": lit(0), "distance": lit(0.0)})
    vectors = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(materialize(profiles))

    def fit_kmeans(seed: int) -> KMeansModel:
        # MLlib may otherwise pick the block solver, which fails with fewer distinct profiles than clusters.
        return KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=num_clusters + 1,
            maxIter=100,
            tol=1e-3,
            solver="row",
        ).fit(vectors)

    models = run_concurrently(reports.sparkSession, fit_kmeans, range(num_runs))
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    centroid_scores = [centroid.sum() for centroid in best_model.clusterCenters()]
    ranked_clusters = sorted(
        range(len(centroid_scores)), key=lambda cluster: -centroid_scores[cluster]
    )

    assignments = best_model.transform(vectors).drop("features")
    centroids = assignments.groupBy("prediction").agg(
        *(avg(name).alias(f"centre_{name}") for name in feature_columns)
    )
    return join_dimension(assignments, centroids, "prediction").select(
        *networks.columns,
        (array_position(lit(ranked_clusters), col("prediction")) - 1)
        .cast("int")
        .alias("segment"),
        sqrt(
            sum((col(name) - col(f"centre_{name}")) ** 2 for name in feature_columns)
        ).alias("distance"),
    )


def _demean_by_carrier(networks: DataFrame, columns: list[str]) -> DataFrame:
    """Subtract the per-carrier mean from each of the given columns."""
    means = networks.groupBy("prestadora").agg(
        *(avg(name).alias(f"mean_{name}") for name in columns)
    )
    centred = [(col(name) - col(f"mean_{name}")).alias(name) for name in columns]
    return join_dimension(networks, means, "prestadora").select(centred)


def _standardize_indicators(networks: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the networks with a z-score column for each non-constant indicator, and the names of those columns.

    K-means initialization depends on partitioning and row order. Fixing both, and rounding away floating-point
    noise from the means, makes the clustering deterministic for a given dataset.
    """
    moments = [struct(avg(name), stddev_pop(name)) for name in INDICATOR_COLUMNS]
    count, *indicator_stats = networks.agg(F.count("*"), *moments).first()
    z_scores = {
        f"z_{name}": F.round((col(name) - mean) / stddev, 11)
        for name, (mean, stddev) in zip(INDICATOR_COLUMNS, indicator_stats, strict=True)
        if count and stddev >= _MIN_STDDEV
    }
    num_partitions = max(math.ceil(count / _PROFILES_PER_TASK), _MIN_TASKS)
    return networks.repartition(num_partitions, *NETWORK_KEY).sortWithinPartitions(
        NETWORK_KEY
    ).withColumns(z_scores), list(z_scores)
