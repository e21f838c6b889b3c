"""Location audits: unmatched municipality codes and outlying station coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    max_by,
    min_by,
    posexplode,
    upper,
)

from mastline.functions import sql
from mastline.functions.geo import distance_m
from mastline.functions.text import normalize_name
from mastline.operators.near_match import match_within_one_edit
from mastline.operators.quantiles import exact_quantiles
from mastline.operators.relational import first_per_group, join_dimension
from mastline.plans.entities import STATION_KEY, get_station_positions
from mastline.plans.staging import is_mobile
from mastline.rules import DEFAULT_RULES, Rules
from mastline.sources.storage import materialize, write_and_reload

_NAME_JOIN_KEYS = ["state", "name"]


def recover_codes(
    raw: DataFrame,
    cities: DataFrame,
    raw_area_codes: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Suggest a city for mobile indicator rows with a missing or unknown code by fuzzy matching within their state.

    Normalized names match up to an edit distance of 1. The area-code table maps each city to its state
    abbreviation. If `best_matches` is greater than 1, several cities tied and the lowest code is suggested.
    """
    unmatched_names = materialize(_get_unmatched_names(raw, cities, rules))
    city_lookup = materialize(_build_city_name_lookup(cities, raw_area_codes))
    matches_by_distance = (
        match_within_one_edit(unmatched_names, city_lookup, "name", on=["state"])
        .join(city_lookup.withColumnRenamed("name", "match"), ["state", "match"])
        .groupBy(*_NAME_JOIN_KEYS, "distance")
        .agg(F.min("cod_ibge").alias("cod_ibge"), F.sum("cities").alias("best_matches"))
    )
    return (
        join_dimension(
            unmatched_names,
            first_per_group(matches_by_distance, _NAME_JOIN_KEYS, ["distance"]),
            _NAME_JOIN_KEYS,
            "left",
        )
        .select("uf", "municipio", "row_count", "cod_ibge", "distance", "best_matches")
        .fillna({"best_matches": 0})
    )


def find_misplaced_stations(
    licences: DataFrame, max_distance_m: float = 100_000, min_stations: int = 5
) -> DataFrame:
    """Find stations far from their municipality's median station position, e.g. due to a missing minus sign."""
    stations = write_and_reload(
        get_station_positions(licences, lowest=["codigo_ibge"]).filter(
            "codigo_ibge IS NOT NULL"
        ),
        "stations",
    )
    exploded_coordinates = posexplode(array("latitude", "longitude")).alias(
        "axis", "value"
    )
    median_positions = (
        exact_quantiles(
            stations.select("codigo_ibge", exploded_coordinates),
            ["codigo_ibge", "axis"],
            "value",
            median=0.5,
        )
        .filter(col("size") >= min_stations)
        .groupBy("codigo_ibge")
        .agg(
            min_by("median", "axis").alias("north"),
            max_by("median", "axis").alias("east"),
        )
    )
    distance = distance_m(*map(col, ["latitude", "longitude", "north", "east"]))
    return (
        join_dimension(stations, median_positions, "codigo_ibge")
        .select(
            *STATION_KEY,
            "codigo_ibge",
            "latitude",
            "longitude",
            distance.alias("distance_m"),
        )
        .filter(col("distance_m") > max_distance_m)
    )


def _get_unmatched_names(raw: DataFrame, cities: DataFrame, rules: Rules) -> DataFrame:
    """Return the spellings in mobile rows with an unmatched code, with `row_count`, `state` and normalized `name`."""
    spelling_counts = (
        raw.filter(f"{is_mobile(rules)} AND municipio IS NOT NULL")
        .groupBy(
            expr(sql.municipality_code("codigo_ibge")).alias("cod_ibge"),
            "uf",
            "municipio",
        )
        .count()
    )
    return (
        join_dimension(
            spelling_counts, cities.select("cod_ibge"), "cod_ibge", "left_anti"
        )
        .groupBy(*(expr(sql.trimmed(name)).alias(name) for name in ("uf", "municipio")))
        .agg(F.sum("count").alias("row_count"))
        .withColumns({"state": upper("uf"), "name": normalize_name("municipio")})
    )


def _build_city_name_lookup(cities: DataFrame, raw_area_codes: DataFrame) -> DataFrame:
    """Return the number of `cities` and the lowest `cod_ibge` for each `state` and normalized `name`."""
    state_lookup = raw_area_codes.select(
        expr(sql.municipality_code("co_municipio_ibge")).alias("cod_ibge"),
        expr(sql.cleaned("uf_cn")).alias("state"),
    )
    return (
        cities.withColumn("name", normalize_name("cidade"))
        .join(state_lookup.distinct(), "cod_ibge")
        .groupBy(_NAME_JOIN_KEYS)
        .agg(count("*").alias("cities"), F.min("cod_ibge").alias("cod_ibge"))
    )
