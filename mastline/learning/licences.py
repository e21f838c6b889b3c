"""Generation classification and anomaly detection for licence records.

Both models use integer counts of binned values, so results are independent of partitioning, and model size is
bounded by the number of bins regardless of row count.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    log2,
    right,
    rint,
    struct,
    when,
    year,
)

from mastline.learning.linear import clip
from mastline.operators.ordering import with_row_number
from mastline.operators.relational import join_dimension
from mastline.plans.entities import STATION_KEY, parse_licence_date
from mastline.rules import GENERATIONS
from mastline.sources.storage import materialize, write_and_reload

_RADIO_COLUMNS = ("freq_tx_mhz", "largura_mhz", "potencia_w")
_BIN_COLUMNS = ("band", "width", "power", "year")

# Maps each anomaly feature to the bin column to score and the bin columns to condition on.
_ANOMALY_FEATURES = {
    "frequency": ("band", ["generation"]),
    "bandwidth": ("width", ["generation", "band"]),
    "power": ("power", ["generation"]),
    "date": ("year", ["generation"]),
}


def predict_generation(licences: DataFrame) -> DataFrame:
    """Predict the generation from frequency, bandwidth, power and licence date using naive Bayes.

    Returns the distinct examples without a known generation (`unlabelled`), and those whose station number ends
    in 0 or 5 (`test`). Splitting by station prevents leakage between the training and test sets.
    """
    is_held_out = right("numero_estacao", lit(1)).isin("0", "5")
    examples = write_and_reload(
        licences.filter("numero_estacao IS NOT NULL")
        .select(
            "numero_estacao",
            *_RADIO_COLUMNS,
            parse_licence_date().alias("licensed"),
            _known_generation().alias("geracao"),
        )
        .distinct()
        .withColumn(
            "split",
            when(isnull("geracao"), "unlabelled")
            .when(is_held_out, "test")
            .otherwise("train"),
        ),
        "examples",
    )
    binned = examples.withColumn("bins", _radio_bins())
    counts = materialize(binned.groupBy("bins", "geracao", "split").count())
    predictions = join_dimension(
        binned.filter("split <> 'train'"), _predict_generations_by_bins(counts), "bins"
    )
    return predictions.select(*examples.columns, "predicted")


def rank_anomalous_records(licences: DataFrame) -> DataFrame:
    """Rank the distinct licence records with a positive anomaly score, with `place` 1 for the most anomalous.

    Five features are scored: band, bandwidth, power and licence year given the generation, and location given the
    municipality. A feature's surprisal, in bits, is the log2 ratio of the most common value's frequency to that of
    the record's value. `score` is the sum over all features, and `reason` names the largest contributor.
    """
    columns = [
        *STATION_KEY,
        "codigo_ibge",
        "geracao",
        *_RADIO_COLUMNS,
        "latitude",
        "longitude",
        "licensed",
    ]
    deduplicated = (
        licences.withColumn("licensed", parse_licence_date())
        .groupBy(columns)
        .agg(count("*").alias("row_count"))
    )
    records = write_and_reload(deduplicated, "records").withColumns(
        {
            "bins": _radio_bins(_known_generation().alias("generation")),
            "square": _grid_cell(
                *(
                    floor(clip(col(name), -200, 200))
                    for name in ("latitude", "longitude")
                )
            ),
        }
    )
    radio_scores = write_and_reload(_compute_radio_surprisal(records), "radio")
    location_scores = write_and_reload(_compute_location_surprisal(records), "location")
    scored = (
        records.join(radio_scores, "bins")
        .join(location_scores, ["codigo_ibge", "square"], "left")
        .fillna({"location": 0})
    )

    features = [*_ANOMALY_FEATURES, "location"]
    top_feature = greatest(
        *(
            struct(col(name).alias("bits"), lit(name).alias("aspect"))
            for name in features
        )
    )
    anomalies = scored.withColumns(
        {"reason": top_feature.aspect, "score": sum(map(col, features))}
    ).filter("score > 0")
    anomalies = anomalies.select(
        "reason", "score", (-col("score")).alias("plausibility"), *columns, "row_count"
    )
    ranked = with_row_number(anomalies, ["plausibility", *columns], "place")
    return ranked.select("reason", "place", "score", *columns, "row_count")


def _known_generation() -> Column:
    return when(col("geracao").isin(*GENERATIONS), col("geracao"))


def _radio_bins(*extra_fields: Column) -> Column:
    """Bin radio parameters on a log scale and licence dates by year, clipping outliers into the edge bins."""

    def log_bin(column: str, bins_per_doubling: int) -> Column:
        return rint(log2(clip(col(column), 0.01, 1e5)) * bins_per_doubling).cast("int")

    return struct(
        log_bin("freq_tx_mhz", 8).alias("band"),
        log_bin("largura_mhz", 4).alias("width"),
        log_bin("potencia_w", 3).alias("power"),
        clip(year("licensed"), 1980, 2100).alias("year"),
        *extra_fields,
    )


def _grid_cell(lat_index: Column, lon_index: Column) -> Column:
    return struct(lat_index.alias("north"), lon_index.alias("east"))


def _predict_generations_by_bins(counts: DataFrame) -> DataFrame:
    """Return the `predicted` generation for each combination of `bins`, weighting training examples by `count`."""
    training = counts.filter("split = 'train'")
    distinct_bins = counts.select("bins").distinct()
    labels = sorted(
        row.geracao for row in training.select("geracao").distinct().collect()
    )
    if not labels:
        return distinct_bins.withColumn("predicted", lit(None).cast("string"))

    # Null bins produce no token. Band and width also form a feature cross, as each band has its own channel plan.
    channel = concat(lit("channel="), "bins.band", lit("/"), "bins.width")
    tokens = array_compact(
        array(
            channel, *(concat(lit(f"{name}="), f"bins.{name}") for name in _BIN_COLUMNS)
        )
    )
    encoder = HashingTF(inputCol="tokens", outputCol="features", numFeatures=2**14)
    label = array_position(lit(labels), col("geracao")) - 1
    examples = encoder.transform(
        training.withColumns({"tokens": tokens, "label": label})
    )
    model = NaiveBayes(smoothing=0.01, weightCol="count").fit(examples)
    predictions = model.transform(
        encoder.transform(distinct_bins.withColumn("tokens", tokens))
    )
    return predictions.select(
        "bins", lit(labels)[col("prediction").cast("int")].alias("predicted")
    )


def _compute_radio_surprisal(records: DataFrame) -> DataFrame:
    """Compute each radio feature's surprisal for each combination of `bins`. Null bins score zero."""
    bin_counts, surprisals = {}, []
    for feature, (bin_column, group_keys) in _ANOMALY_FEATURES.items():
        bin_counts[feature] = F.sum("count").over(
            Window.partitionBy(*group_keys, bin_column)
        )
        max_count = F.max(feature).over(Window.partitionBy(group_keys))
        surprisals.append(
            when(isnull(bin_column), 0)
            .otherwise(log2(max_count / col(feature)))
            .alias(feature)
        )
    return (
        records.groupBy("bins")
        .count()
        .select("*", "bins.*")
        .withColumns(bin_counts)
        .select("bins", *surprisals)
    )


def _compute_location_surprisal(records: DataFrame) -> DataFrame:
    """Compute the surprisal of each one-degree grid cell per municipality.

    A cell's count includes its eight neighbours, as municipalities can cross cell boundaries.
    """
    offset = explode(lit([-1, 0, 1]))
    neighbour = _grid_cell(
        col("square.north") + col("up"), col("square.east") + col("across")
    )
    max_count = F.max("records").over(Window.partitionBy("codigo_ibge"))
    return (
        records.dropna(subset=["codigo_ibge", "latitude", "longitude"])
        .groupBy("codigo_ibge", "square")
        .count()
        .withColumn("up", offset)
        .withColumn("across", offset)
        .groupBy("codigo_ibge", neighbour.alias("square"))
        .agg(F.sum("count").alias("records"))
        .select(
            "codigo_ibge", "square", log2(max_count / col("records")).alias("location")
        )
    )
