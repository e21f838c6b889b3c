"""Station reports by carrier, generation, location and licence date.

`licences` are the staged station rows. Every report first aggregates them by station, whose high cardinality avoids
data skew from large cities or carriers. Windows then run only over the few remaining carriers, generations or months.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_append,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    first,
    greatest,
    grouping,
    isnotnull,
    lead,
    lit,
    months_between,
    rank,
    sequence,
    trunc,
    try_divide,
    when,
)

from mastline.functions.generations import (
    generation_label,
    generation_list,
    generation_mask,
    has_generation,
)
from mastline.operators.relational import join_dimension, stack_columns, top_per_group
from mastline.plans.entities import (
    NETWORK_KEY,
    STATION_KEY,
    get_city_stations,
    parse_licence_date,
    min_position,
    aggregate_by_station,
)
from mastline.rules import GENERATIONS

STATION_COUNT_COLUMNS = {
    generation: f"stations_{generation.lower()}" for generation in GENERATIONS
}

_CARRIER_GENERATION_KEYS = ["prestadora", "geracao"]


def build_station_directory(licences: DataFrame) -> DataFrame:
    """Build one record per station with its city, generations, first licence date, frequency count and position.

    A station has several frequencies but rarely several positions, so frequencies are deduplicated separately as narrow
    rows and counted reusing the join's output ordering. The band plan bounds the rows per station in a task.
    Collecting them as a set in a single aggregation would force every task to sort all its licence rows.
    """
    min_city_code = F.min("codigo_ibge").alias("codigo_ibge")
    positions = aggregate_by_station(
        licences,
        min_city_code,
        generation_mask().alias("generations"),
        F.min(parse_licence_date()).alias("licensed"),
        within=["latitude", "longitude"],
    )
    stations = positions.groupBy(STATION_KEY).agg(
        min_city_code,
        generation_label(bit_or("generations")).alias("geracoes"),
        F.min("licensed").alias("first_licensed"),
        min_position().alias("position"),
    )
    station_frequencies = aggregate_by_station(licences, within=["freq_tx_mhz"]).join(
        stations, STATION_KEY
    )
    return station_frequencies.groupBy(STATION_KEY).agg(
        *(
            first(name).alias(name)
            for name in ("codigo_ibge", "geracoes", "first_licensed")
        ),
        count("freq_tx_mhz").alias("frequencies"),
        *(first(f"position.{name}").alias(name) for name in ("latitude", "longitude")),
    )


def network_sizes(licences: DataFrame) -> DataFrame:
    """Count distinct `stations` per municipality code and carrier, with a `stations_2g` to `stations_5g` breakdown."""
    mask = col("generations")
    counts = [
        count_if(has_generation(mask, generation)).alias(name)
        for generation, name in STATION_COUNT_COLUMNS.items()
    ]
    return (
        get_city_stations(licences)
        .groupBy(NETWORK_KEY)
        .agg(count("*").alias("stations"), *counts)
    )


def rollup_station_counts(licences: DataFrame, cities: DataFrame) -> DataFrame:
    """Count distinct stations and carriers at city, state and national level, by generation and for `ALL`.

    Unlike in the marts, a station in multiple cities or generations is counted once at the higher rollup level.
    """
    stations = get_city_stations(licences).withColumnRenamed("codigo_ibge", "cod_ibge")
    grouping_sets = [
        [*STATION_KEY, "cod_uf", "cod_ibge"],
        [*STATION_KEY, "cod_uf"],
        STATION_KEY,
    ]
    level = (
        when(grouping("cod_uf") == 1, "nation")
        .when(grouping("cod_ibge") == 1, "state")
        .otherwise("city")
    )
    stations_by_level = (
        join_dimension(stations, cities.select("cod_ibge", "cod_uf"), "cod_ibge")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(level.alias("level"), bit_or("generations").alias("generations"))
    )
    location_keys = ["level", "cod_uf", "cod_ibge"]
    return (
        stations_by_level.groupBy(*location_keys, "prestadora", "generations")
        .count()
        .withColumn(
            "geracao", explode(array_append(generation_list(col("generations")), "ALL"))
        )
        .groupBy(*location_keys, "geracao")
        .agg(
            F.sum("count").alias("stations"),
            count_distinct("prestadora").alias("carriers"),
        )
    )


def compute_generation_mix(licences: DataFrame) -> DataFrame:
    """Compute the count and share of each carrier's stations by combination of generations."""
    mix_counts = (
        aggregate_by_station(licences, generation_mask().alias("generations"))
        .groupBy("prestadora", "generations")
        .count()
    )
    return mix_counts.select(
        "prestadora",
        generation_label(col("generations")).alias("geracoes"),
        col("count").alias("stations"),
        (col("count") / F.sum("count").over(Window.partitionBy("prestadora"))).alias(
            "share"
        ),
    )


def compute_market_share(licences: DataFrame) -> DataFrame:
    """Compute carrier shares, ranks and the Herfindahl-Hirschman index (HHI) per municipality and generation."""
    market_window = Window.partitionBy("codigo_ibge", "geracao")
    return (
        _unpivot_generations(network_sizes(licences))
        .select("codigo_ibge", "geracao", "prestadora", "stations")
        .withColumn("share", col("stations") / F.sum("stations").over(market_window))
        .withColumn("share_rank", rank().over(market_window.orderBy(desc("stations"))))
        .withColumn("hhi", F.sum(col("share") ** 2).over(market_window))
    )


def coverage_gaps(licences: DataFrame, cities: DataFrame) -> DataFrame:
    """Return every city with its newest generation and any coverage gap: no stations, 2G/3G only, or no 5G."""
    newest_generation = greatest(
        *(
            when(col(name) > 0, generation)
            for generation, name in STATION_COUNT_COLUMNS.items()
        )
    )
    city_coverage = (
        network_sizes(licences)
        .groupBy(col("codigo_ibge").alias("cod_ibge"))
        .agg(
            F.sum("stations").alias("stations"),
            count("*").alias("carriers"),
            count_if(col("stations_4g") > 0).alias("carriers_4g"),
            count_if(col("stations_5g") > 0).alias("carriers_5g"),
            F.max(newest_generation).alias("best_generation"),
        )
    )
    best_generation = col("best_generation")
    gap_type = (
        when(best_generation.isNull(), "no_station")
        .when(best_generation == "5G", "none")
        .when(best_generation == "4G", "no_5g")
        .otherwise("legacy_only")
    )
    count_cols = ["stations", "carriers", "carriers_4g", "carriers_5g"]
    return (
        cities.join(city_coverage, "cod_ibge", "left")
        .fillna(0, count_cols)
        .withColumn("gap", gap_type)
    )


def compare_capital_to_interior(city_mart: DataFrame) -> DataFrame:
    """Compare each carrier's 4G and 5G station counts in a state's capital with the rest of the state."""
    return (
        city_mart.fillna(0, ["tcn_4g", "tcn_5g"])
        .groupBy("cod_uf", "capital", "prestadora")
        .agg(
            count_distinct("cod_ibge").alias("cities"),
            count_distinct(when(col("tcn_5g") > 0, col("cod_ibge"))).alias("cities_5g"),
            F.sum("tcn_4g").alias("stations_4g"),
            F.sum("tcn_5g").alias("stations_5g"),
        )
        .withColumn("ratio_5g_4g", try_divide("stations_5g", "stations_4g"))
    )


def get_top_cities(
    licences: DataFrame, cities: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` cities by station count per carrier and generation, with their share of the group total."""
    city_counts = (
        network_sizes(licences)
        .withColumnRenamed("codigo_ibge", "cod_ibge")
        .join(cities, "cod_ibge")
    )
    generation_counts = _unpivot_generations(city_counts)
    totals = generation_counts.groupBy(_CARRIER_GENERATION_KEYS).agg(
        F.sum("stations").alias("total")
    )
    return (
        top_per_group(
            generation_counts,
            _CARRIER_GENERATION_KEYS,
            [desc("stations"), "cod_ibge"],
            top_n,
            "place",
        )
        .join(totals, _CARRIER_GENERATION_KEYS)
        .select(
            *_CARRIER_GENERATION_KEYS,
            "place",
            "cod_ibge",
            "cidade",
            "stations",
            (col("stations") / col("total")).alias("share"),
        )
    )


def build_rollout_timeline(licences: DataFrame) -> DataFrame:
    """Build a monthly timeline of new and cumulative station and city counts per carrier and generation."""
    group_window = Window.partitionBy(_CARRIER_GENERATION_KEYS)
    running_window = group_window.orderBy("month")
    fill_end = coalesce(
        add_months(lead("month").over(running_window), -1),
        F.max("last_month").over(group_window),
    )
    months_to_fill = months_between("quiet_until", "month").cast("int")
    has_additions = col("months_later") == 0
    return (
        _count_monthly_additions(licences)
        .withColumns(
            {
                "total_stations": F.sum("stations").over(running_window),
                "total_cities": F.sum("cities").over(running_window),
                "quiet_until": fill_end,
            }
        )
        .withColumn("months_later", explode(sequence(lit(0), months_to_fill)))
        .select(
            *_CARRIER_GENERATION_KEYS,
            add_months("month", "months_later").alias("month_start"),
            when(has_additions, col("stations")).otherwise(0).alias("new_stations"),
            "total_stations",
            when(has_additions, col("cities")).otherwise(0).alias("new_cities"),
            "total_cities",
        )
    )


def _count_monthly_additions(licences: DataFrame) -> DataFrame:
    """Count newly licensed `stations` and `cities` per carrier, generation and `month` in a single scan."""
    grouping_sets = [
        [*_CARRIER_GENERATION_KEYS, "numero_estacao"],
        [*_CARRIER_GENERATION_KEYS, "codigo_ibge"],
    ]
    is_valid = isnotnull("prestadora") & col("geracao").isin(*GENERATIONS)
    return (
        licences.filter("numero_estacao IS NOT NULL")
        .withColumn("licensed", when(is_valid, trunc(parse_licence_date(), "month")))
        .groupingSets(
            grouping_sets, *_CARRIER_GENERATION_KEYS, "numero_estacao", "codigo_ibge"
        )
        .agg(F.min("licensed").alias("month"), F.max("licensed").alias("last_month"))
        .filter("month IS NOT NULL")
        .groupBy(*_CARRIER_GENERATION_KEYS, "month")
        .agg(
            count("numero_estacao").alias("stations"),
            count("codigo_ibge").alias("cities"),
            F.max("last_month").alias("last_month"),
        )
    )


def _unpivot_generations(station_counts: DataFrame) -> DataFrame:
    """Unpivot station counts to long format, with one row for each `geracao` that has `stations`."""
    return (
        station_counts.drop("stations")
        .select("*", stack_columns(STATION_COUNT_COLUMNS, "geracao", "stations"))
        .filter("stations > 0")
    )
