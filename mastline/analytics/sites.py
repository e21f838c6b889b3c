"""Spatial analysis of stations: shared sites and nearest competitors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from mastline.operators.grid import LEAF_SIZE
from mastline.operators.proximity import (
    cluster_by_distance,
    find_nearest_of_other_owner,
)
from mastline.operators.relational import join_dimension
from mastline.plans.entities import STATION_KEY, get_station_positions
from mastline.sources.storage import write_and_reload


def find_nearest_competitors(
    licences: DataFrame, radius_m: float = 1_000, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """For each station with coordinates, count other carriers' stations within `radius_m` and find the nearest."""
    stations = write_and_reload(get_station_positions(licences), "stations")
    points = stations.withColumnsRenamed(
        {"prestadora": "owner", "numero_estacao": "name"}
    )
    return find_nearest_of_other_owner(points, radius_m, leaf_size).select(
        col("owner").alias("prestadora"),
        col("name").alias("numero_estacao"),
        col("neighbours").alias("rivals"),
        col("nearest.owner").alias("rival_prestadora"),
        col("nearest.name").alias("rival_numero"),
        col("distance").alias("distance_m"),
    )


def cluster_shared_sites(
    licences: DataFrame, radius_m: float = 50, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Assign each station with coordinates to a site, identified by the site's lowest station key.

    Sites are the connected components formed by linking stations at most `radius_m` apart.
    """
    stations = write_and_reload(get_station_positions(licences), "stations")
    site_members = write_and_reload(
        cluster_by_distance(stations, radius_m, leaf_size).select(
            *STATION_KEY, "group"
        ),
        "sites",
    )
    sites = (
        site_members.groupBy("group", "prestadora")
        .agg(count("*").alias("stations"), F.min("numero_estacao").alias("lowest"))
        .groupBy("group")
        .agg(
            F.min("prestadora").alias("site_prestadora"),
            min_by("lowest", "prestadora").alias("site_numero"),
            F.sum("stations").alias("site_stations"),
            count("*").alias("site_carriers"),
        )
    )
    return join_dimension(site_members, sites, "group").drop("group")
