"""Exact geospatial neighbour searches that avoid materialising all point pairs in dense areas.

Points with the same position and owner are first deduplicated into one weighted point. `grid` partitions the search
into small neighbourhoods, and each task reduces a neighbourhood directly to counts, nearest neighbours or edges.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, isnotnull, least, when

from mastline.functions import geo
from mastline.operators import kernels
from mastline.operators.components import connected_components
from mastline.operators.grid import (
    LEAF_SIZE,
    MARGIN_M,
    get_cube_id,
    find_neighbour_candidates,
)
from mastline.operators.relational import join_dimension, union_all
from mastline.session import register_pickle_by_value

register_pickle_by_value(geo, kernels)

_POINT_KEY = ["latitude", "longitude", "owner"]
_NEIGHBOUR_RESULT_SCHEMA = """latitude double, longitude double, owner string, weight bigint,
    nearest struct<millimetres: bigint, owner: string, name: string, latitude: double, longitude: double>"""


def find_nearest_of_other_owner(
    points: DataFrame, radius_m: float, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Add to each point the number of other owners' `neighbours` within the radius, the `nearest` and its `distance`.

    Input points and the `nearest` struct have `owner`, `name`, `latitude` and `longitude`. Distances are compared
    in whole millimetres, with ties broken by owner and then name, both ascending.
    """
    chord_m = float(geo.arc_to_chord_m(radius_m))
    weighted_points = points.groupBy(_POINT_KEY).agg(
        F.min("name").alias("name"), count("*").alias("weight")
    )
    candidates = find_neighbour_candidates(
        weighted_points, chord_m, 64 * chord_m, leaf_size, _classify_visits_for_nearest
    )

    def find_nearest(neighbourhood: pa.Table) -> pa.Table:
        return kernels.nearest_neighbours(neighbourhood, chord_m)

    partials = [
        candidates.neighbourhoods.applyInArrow(find_nearest, _NEIGHBOUR_RESULT_SCHEMA)
    ]
    if candidates.settled:
        partials.append(
            candidates.settled.select(*_POINT_KEY, col("other_weight").alias("weight"))
        )
    stats = (
        union_all(partials)
        .groupBy(_POINT_KEY)
        .agg(F.sum("weight").alias("neighbours"), F.min("nearest").alias("nearest"))
    )

    distance = geo.distance_m(
        *map(col, ["latitude", "longitude", "nearest.latitude", "nearest.longitude"])
    )
    return (
        join_dimension(points, stats, _POINT_KEY, "left")
        .fillna({"neighbours": 0})
        .withColumn("distance", distance)
    )


def cluster_by_distance(
    points: DataFrame, radius_m: float, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Add a single-linkage cluster id, `group`, shared by exactly the points connected by hops of at most the radius.

    All points in a cube with an edge of half the radius are connected, so these cubes serve as the graph nodes.
    One pair of points within the radius is enough to connect two cubes.
    """
    chord_m = float(geo.arc_to_chord_m(radius_m))
    binned = points.withColumn(
        "node",
        get_cube_id(geo.to_cartesian("latitude", "longitude").values(), chord_m / 2),
    )
    weighted_points = (
        binned.withColumnRenamed("node", "owner")
        .groupBy(_POINT_KEY)
        .agg(count("*").alias("weight"))
    )
    # Subdividing these top-level cubes four times yields exactly the nodes, so the smallest leaves have one owner.
    candidates = find_neighbour_candidates(
        weighted_points,
        chord_m,
        2048 * chord_m,
        leaf_size,
        _classify_visits_for_clustering,
    )

    def find_edges(neighbourhood: pa.Table) -> pa.Table:
        return kernels.find_linked_owners(neighbourhood, chord_m)

    edges = candidates.neighbourhoods.applyInArrow(find_edges, "a string, b string")
    if candidates.settled:
        edges = edges.union(candidates.settled.select("owner", "other_owner"))
    labelled = join_dimension(binned, connected_components(edges), "node", "left")
    return labelled.select(
        *points.columns, coalesce("component", "node").alias("group")
    )


def _classify_visits_for_nearest(visits: DataFrame) -> DataFrame:
    """Mark a covered cube as `settled` (count only) if another has a nearer neighbour for every point in the leaf."""
    upper_bound = when(col("has_neighbour_for_all"), col("span"))
    bounded = visits.withColumn(
        "bound", F.min(least("bound", upper_bound)).over(Window.partitionBy("leaf"))
    )
    return bounded.withColumn(
        "settled", col("covered") & (col("gap") > col("bound") + MARGIN_M)
    )


def _classify_visits_for_clustering(visits: DataFrame) -> DataFrame:
    """Mark covered cubes as `settled` and prune other cubes whose sole owner they already connect to the whole leaf."""
    is_covered = col("covered")
    is_linked = isnotnull("sole_owner") & bool_or(is_covered).over(
        Window.partitionBy("leaf", "sole_owner")
    )
    return visits.withColumns({"linked": is_linked, "settled": is_covered}).filter(
        "covered OR NOT linked"
    )
