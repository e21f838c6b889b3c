"""Adaptive spatial partitioning that bounds the size of neighbour search tasks regardless of point density.

Points are assigned to cubes of an Earth-centred grid. Cubes with more than `leaf_size` points are recursively
subdivided, so no task holds an entire dense area. The surrounding cubes are then traversed top-down for each leaf.
Cubes outside the search radius are pruned, cubes fully inside it can be resolved from their aggregates, and only
the points of the remaining leaves are compared pairwise.

A cube is identified by its path, such as `3:-7:2/25:-50:17`. Every point has an `owner`, and only points with a
different owner count as its neighbours.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    split,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from mastline.functions.geo import to_cartesian
from mastline.operators.relational import join_dimension, union_all
from mastline.sources.storage import write_and_reload

LEAF_SIZE = 4096

# Tolerance for bounding-box tests. Cases within this margin fall back to pairwise point comparison.
MARGIN_M = 0.002

_AXES = "xyz"
_SUBDIVISIONS = 8
_LEAVES_PER_BATCH = 8

VisitClassifier = Callable[[DataFrame], DataFrame]
"""Marks a visit, a (`leaf`, `cube`) pair, as `settled` if it can be resolved from the cube's aggregates.

Each visit has the minimum and maximum distance between the two (`gap` and `span`), whether the cube is within
the radius of the entire leaf (`covered`), the cube's `sole_owner`, and whether it contains a point of a different
owner for every point in the leaf (`has_neighbour_for_all`). The classifier may update `bound`, which is
propagated to the visits to the cube's children.
"""


class NeighbourCandidates(NamedTuple):
    neighbourhoods: GroupedData
    """Groups containing one leaf's points, flagged `is_own`, and a bounded batch of nearby candidates."""

    settled: DataFrame | None
    """Points with each `other_owner` and its `other_weight` in fully covered cubes. None if no area is that dense."""


def find_neighbour_candidates(
    points: DataFrame,
    radius: float,
    cube_size: float,
    leaf_size: int,
    classify: VisitClassifier,
) -> NeighbourCandidates:
    """Find neighbour candidates within a Euclidean `radius`, starting from cubes with edges of `cube_size` metres.

    Points must be distinct and have `latitude`, `longitude`, `owner` and `weight` columns.
    """
    levels, members = _subdivide_cubes(
        points.withColumns(to_cartesian("latitude", "longitude")), cube_size, leaf_size
    )
    visits = _build_initial_visits(
        union_all(levels).filter("is_leaf"), radius, cube_size
    )

    to_compare, resolved = [], []
    for depth, cubes in enumerate(levels):
        visits = _prune_visits_by_distance(
            join_dimension(visits, cubes, "parent"), radius
        )
        if cube_size / _SUBDIVISIONS**depth <= 2 * radius:
            visits = write_and_reload(classify(visits), "visits")
            resolved.append(visits.filter("settled").select("leaf", "cube"))
            visits = visits.filter("NOT settled")
        to_compare.append(
            visits.filter("is_leaf").select("leaf", "own", "cube", "size")
        )
        visits = visits.filter("NOT is_leaf").select(
            "leaf", "own", "bound", col("cube").alias("parent")
        )

    neighbourhoods = _batch_neighbourhoods(
        union_all(to_compare), members, radius, _LEAVES_PER_BATCH * leaf_size
    )
    return NeighbourCandidates(
        neighbourhoods,
        _sum_neighbour_weights(union_all(resolved), members) if resolved else None,
    )


def get_cube_id(coordinates: Iterable[Column], cube_size: float) -> Column:
    """Return the id of the cube with edge length `cube_size` that contains the coordinates."""
    return concat_ws(
        ":", *(floor(coordinate / cube_size) for coordinate in coordinates)
    )


def _subdivide_cubes(
    points: DataFrame, cube_size: float, leaf_size: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return each level's cubes with their `size` and bounding `box`, and the points with their leaf id as `cube`."""
    dimensions = {axis: col(axis) for axis in _AXES} | {"owner": xxhash64("owner")}
    bbox = struct(
        *(F.min(value).alias(f"min_{name}") for name, value in dimensions.items()),
        *(F.max(value).alias(f"max_{name}") for name, value in dimensions.items()),
    )
    aggregates = [
        count("*").alias("size"),
        (count("*") <= leaf_size).alias("is_leaf"),
        bbox.alias("box"),
    ]

    levels, leaf_members = [], []
    root_id = get_cube_id(map(col, _AXES), cube_size)
    members = points.withColumns({"parent": root_id, "cube": root_id})
    while True:
        members = write_and_reload(members, "spots")
        levels.append(
            write_and_reload(
                members.groupBy("parent", "cube").agg(*aggregates), "cubes"
            )
        )
        oversized_cubes = levels[-1].filter("NOT is_leaf").select("cube")
        if oversized_cubes.isEmpty():
            return levels, union_all([*leaf_members, members]).drop("parent")
        leaf_members.append(members.join(oversized_cubes, "cube", "left_anti"))

        cube_size /= _SUBDIVISIONS
        if cube_size > MARGIN_M:
            child_id = get_cube_id(map(col, _AXES), cube_size)
        else:
            # Fall back to hash bucketing, since a finer grid cannot separate owners at the same position.
            child_id = pmod(xxhash64("cube", *points.columns), _SUBDIVISIONS**2)
        members = members.join(oversized_cubes, "cube", "left_semi")
        members = members.withColumns(
            {"parent": col("cube"), "cube": concat_ws("/", "cube", child_id)}
        )


def _build_initial_visits(
    leaves: DataFrame, radius: float, cube_size: float
) -> DataFrame:
    """Pair each `leaf` and its bounding box (`own`) with every top-level cube (`parent`) in its search range."""
    visits = leaves.select(
        col("cube").alias("leaf"),
        col("box").alias("own"),
        lit(float("inf")).alias("bound"),
    )
    for axis in _AXES:
        low = floor((col(f"own.min_{axis}") - (radius + MARGIN_M)) / cube_size)
        high = floor((col(f"own.max_{axis}") + (radius + MARGIN_M)) / cube_size)
        visits = visits.withColumn(axis, explode(sequence(low, high)))
    return visits.select("leaf", "own", "bound", concat_ws(":", *_AXES).alias("parent"))


def _prune_visits_by_distance(visits: DataFrame, radius: float) -> DataFrame:
    """Keep visits to cubes that may contain a neighbour, adding the columns that a `VisitClassifier` expects."""
    max_distance = _euclidean_norm(
        "greatest(own.max_{0} - box.min_{0}, box.max_{0} - own.min_{0})"
    )
    annotated = visits.withColumns(
        {
            "gap": _euclidean_norm(
                "greatest(own.min_{0} - box.max_{0}, box.min_{0} - own.max_{0}, 0)"
            ),
            "span": max_distance,
            "covered": max_distance <= radius - MARGIN_M,
            "sole_owner": expr(
                "if(box.min_owner = box.max_owner, box.min_owner, NULL)"
            ),
            "has_neighbour_for_all": expr(
                "box.min_owner < box.max_owner OR box.min_owner NOT BETWEEN own.min_owner AND own.max_owner"
            ),
        }
    )
    has_multiple_owners = least("box.min_owner", "own.min_owner") < greatest(
        "box.max_owner", "own.max_owner"
    )
    return annotated.filter(has_multiple_owners & (col("gap") <= radius + MARGIN_M))


def _batch_neighbourhoods(
    visits: DataFrame, members: DataFrame, radius: float, batch_size: int
) -> GroupedData:
    """Batch each leaf's candidate leaves, grouping every batch's in-range points with the leaf's own points."""
    cumulative_size = F.sum("size").over(Window.partitionBy("leaf").orderBy("cube"))
    batched = visits.select(
        "leaf", "own", "cube", ceil(cumulative_size / batch_size).alias("batch")
    )
    self_visits = batched.withColumn("cube", col("leaf")).distinct()
    assignments = batched.withColumn("is_own", lit(False)).union(
        self_visits.withColumn("is_own", lit(True))
    )
    return (
        members.join(write_and_reload(assignments, "routes"), "cube")
        .filter(
            _euclidean_norm("greatest(own.min_{0} - {0}, {0} - own.max_{0}, 0)")
            <= radius + MARGIN_M
        )
        .drop("cube", "own")
        .groupBy("leaf", "batch")
    )


def _sum_neighbour_weights(visits: DataFrame, members: DataFrame) -> DataFrame:
    """For each point, sum the weight of every other owner across the cubes that its leaf visits."""
    path = split("cube", "/")
    path_prefixes = transform(
        path, lambda _, depth: array_join(F.slice(path, 1, depth + 1), "/")
    )
    weight = F.sum("weight").alias("weight")
    leaf_weights = members.groupBy("cube", "owner").agg(weight)
    cube_weights = (
        leaf_weights.withColumn("cube", explode(path_prefixes))
        .groupBy("cube", "owner")
        .agg(weight)
    )
    neighbour_weights = (
        join_dimension(visits, cube_weights, "cube")
        .groupBy("leaf", "owner")
        .agg(weight)
    )
    return (
        members.join(
            neighbour_weights.toDF("cube", "other_owner", "other_weight"), "cube"
        )
        .filter("owner <> other_owner")
        .drop("cube")
    )


def _euclidean_norm(component_template: str) -> Column:
    """Return the norm of a vector whose components are given by a SQL template, with `{0}` as the axis name."""
    return sqrt(
        expr(" + ".join(f"pow({component_template.format(axis)}, 2)" for axis in _AXES))
    )
