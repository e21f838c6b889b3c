"""Find near-duplicate vectors with an exact epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel).

Unit vectors with cosine similarity of at least c lie within epsilon = sqrt(2 - 2c) of each other, as do their
projections onto any orthonormal axes. Distinct vectors are sorted by label and by their cell in an epsilon-wide grid
on the leading principal axes. The sorted sequence is then recursively self-joined by interval: Spark joins subdivide
the intervals down to blocks, and the recursion continues within tasks. Interval pairs whose bounding boxes are more
than epsilon apart are pruned, and those entirely within epsilon are linked without pairwise comparison. In leaf
intervals, only points with a close neighbor in the projected space are compared in full. The axes affect only how
much is pruned, never the result. Vectors spread evenly over many dimensions allow little pruning, so the cost of
comparing projections becomes nearly quadratic in the number of vectors per label.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    equal_null,
    exists,
    explode,
    expr,
    first,
    floor,
    forall,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from mastline.llm.algebra import sum_over_batches
from mastline.llm.arrays import find_run_offsets
from mastline.operators.components import connected_components
from mastline.operators.kernels import lowest_connected
from mastline.operators.ordering import with_row_number
from mastline.operators.relational import join_dimension
from mastline.sources.storage import write_and_reload

_PROJECTED_COMPONENTS = 1024
_BLOCK_VALUES = 2**21
_VALUES_PER_POINT = 8
_FAN_OUT = 16
_LEAF_ROWS = 384
_FLOAT64_TOLERANCE = 1e-9
_FLOAT32_TOLERANCE = 1e-4


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    grid_dimensions: int = 16,
    block_rows: int | None = None,
) -> DataFrame:
    """Link rows of `vectors` (`vec_id`, `embedding`, `label`) with equal labels and cosine similarity >= `min_cosine`.

    Each output row has its `vec_id`, its number of links as `n_links`, the smallest id in its connected component as
    `component_id`, and `kept`, which is true if that id is its own. Identical vectors are deduplicated before the
    join and pairs are counted in the task that finds them, so large duplicate groups are never materialized as pairs.
    A block is shuffled once per nearby block, so blocks default to the largest size that fits comfortably in a task;
    `block_rows` never changes the result.

    Rows with a null label, or a vector that is null, empty, zero or has a null or non-finite component, are never
    linked. Vectors of different lengths do not link to each other, while duplicate rows do. Null ids are ignored when
    choosing `component_id`. Other columns are ignored, and empty input gives an empty result.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    fingerprint = struct(
        *(
            xxhash64(lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    rows = vectors.select(
        "vec_id", "label", "embedding", when(is_valid, fingerprint).alias("point")
    )
    points = write_and_reload(
        rows.dropna(subset="point")
        .groupBy("point", expr("(label, size(embedding) AS size) AS kind"))
        .agg(
            first("embedding").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first"),
        ),
        "distinct-vectors",
    )

    count, max_length = points.agg(
        F.count("*"), coalesce(F.max("kind.size"), lit(1))
    ).first()
    rows_per_core = count // vectors.sparkSession.sparkContext.defaultParallelism
    block_rows = block_rows or max(
        1,
        min(
            max(rows_per_core, _LEAF_ROWS),
            _BLOCK_VALUES // (max_length + _VALUES_PER_POINT),
        ),
    )
    axes = _compute_principal_axes(
        points, count, min(max_length, _PROJECTED_COMPONENTS)
    )[:, :grid_dimensions]
    sequence = write_and_reload(
        _sort_in_grid_order(points, axes, min_cosine), "grid-order"
    )
    sequence = sequence.withColumn("block", expr(f"node div {block_rows}"))
    pairs = _find_candidate_block_pairs(
        sequence, -(-count // block_rows), axes.shape[1], min_cosine
    )
    block_links = write_and_reload(
        _join_blocks(sequence, pairs, axes, min_cosine), "vector-links"
    )

    components = connected_components(
        block_links.filter("node != root").selectExpr("node AS a", "root AS b")
    )
    nodes = sequence.join(
        block_links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    nodes = nodes.join(components, "node", "left").selectExpr(
        "point",
        "first",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component, node) AS component",
    )
    nodes = write_and_reload(nodes, "vector-components")
    labeled_nodes = join_dimension(
        nodes, nodes.groupBy("component").agg(F.min("first").alias("name")), "component"
    )
    result = join_dimension(rows, labeled_nodes, "point", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0L) AS n_links",
        "bigint(coalesce(name, vec_id)) AS component_id",
    )
    return result.withColumn("kept", equal_null("vec_id", "component_id"))


def _normalize_rows(values: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, rescaling first to avoid overflow when squaring."""
    values = values.astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _get_leading_components(vectors: pa.Array, width: int) -> np.ndarray:
    """Return the first `width` components of each normalized vector, zero-padding shorter vectors."""
    lengths = vectors.value_lengths().to_numpy()
    leading = np.zeros((len(vectors), width))
    for length in np.unique(lengths):
        values = (
            vectors.filter(lengths == length).flatten().to_numpy().reshape(-1, length)
        )
        leading[lengths == length, :length] = _normalize_rows(values)[:, :width]
    return leading


def _compute_principal_axes(points: DataFrame, count: int, width: int) -> np.ndarray:
    """Return the covariance eigenvectors of the distinct unit vectors as columns, by descending eigenvalue."""

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        unit_vectors = _get_leading_components(batch["vector"], width)
        return np.vstack([unit_vectors.T @ unit_vectors, unit_vectors.sum(axis=0)])

    means = sum_over_batches(
        points.select("vector"), compute_moments, (width + 1, width)
    ) / max(count, 1)
    return np.linalg.eigh(means[:-1] - np.outer(means[-1], means[-1])).eigenvectors[
        :, ::-1
    ]


def _sort_in_grid_order(
    points: DataFrame, axes: np.ndarray, min_cosine: float
) -> DataFrame:
    """Add each point's projection onto `axes` as `place` and its zero-based index in grid order as `node`."""

    def project(vectors: pa.Array) -> pa.Array:
        projections = _get_leading_components(vectors, len(axes)) @ axes
        return pa.FixedSizeListArray.from_arrays(
            projections.ravel(), axes.shape[1]
        ).cast(pa.list_(pa.float64()))

    epsilon = max(2 - 2 * min_cosine, _FLOAT64_TOLERANCE) ** 0.5
    projected = points.withColumn(
        "place", arrow_udf(project, "array<double>")("vector")
    )
    projected = projected.withColumn(
        "cell", transform("place", lambda value: floor(value / epsilon))
    )
    return (
        with_row_number(projected, ["kind", "cell", "point"], "node")
        .withColumn("node", col("node") - 1)
        .drop("cell")
    )


def _find_candidate_block_pairs(
    sequence: DataFrame, num_blocks: int, dimensions: int, min_cosine: float
) -> DataFrame:
    """Return candidate block pairs `a` <= `b` by repeatedly subdividing intervals and pruning distant pairs."""
    axes = range(dimensions)
    box = struct(
        F.min("box.first_kind").alias("first_kind"),
        F.max("box.last_kind").alias("last_kind"),
        array(*(F.min(col("box.low")[axis]) for axis in axes)).alias("low"),
        array(*(F.max(col("box.high")[axis]) for axis in axes)).alias("high"),
    ).alias("box")
    point_boxes = sequence.selectExpr(
        "block",
        "(kind AS first_kind, kind AS last_kind, place AS low, place AS high) AS box",
    )
    block_boxes = write_and_reload(point_boxes.groupBy("block").agg(box), "block-boxes")

    gap_template = "greatest(box_a.low[{0}] - box_b.high[{0}], box_b.low[{0}] - box_a.high[{0}], 0)"
    is_within_epsilon = (
        sum(expr(gap_template.format(axis)) ** 2 for axis in axes)
        <= 2 - 2 * min_cosine + _FLOAT64_TOLERANCE
    )
    kinds_overlap = col("box_a.last_kind") >= col("box_b.first_kind")

    span = _FAN_OUT
    while span < num_blocks:
        span *= _FAN_OUT
    pairs = sequence.sparkSession.range(1).selectExpr("id AS a", "id AS b")
    while span := span // _FAN_OUT:
        intervals = block_boxes.groupBy(expr(f"block div {span}")).agg(box)
        for side in "ab":
            first_child = col(side) * _FAN_OUT
            child_pairs = pairs.withColumn(
                side, explode(F.sequence(first_child, first_child + _FAN_OUT - 1))
            )
            pairs = child_pairs.join(intervals.toDF(side, f"box_{side}"), side)
        pairs = pairs.filter(
            (col("a") <= col("b")) & kinds_overlap & is_within_epsilon
        ).select("a", "b")
    return pairs


@dataclass(frozen=True)
class _Interval:
    """A contiguous range of points with the same label and vector length."""

    nodes: np.ndarray
    copies: np.ndarray
    units: np.ndarray
    places: np.ndarray

    @cached_property
    def box(self) -> tuple[np.ndarray, np.ndarray]:
        """The bounding box, as the minimum and maximum projection on each axis."""
        return self.places.min(axis=0), self.places.max(axis=0)

    @cached_property
    def ball(self) -> tuple[np.ndarray, float]:
        """The center and radius of a bounding sphere around the unit vectors."""
        centroid = self.units.mean(axis=0)
        return centroid, np.linalg.norm(self.units - centroid, axis=1).max()

    @cached_property
    def outlines(self) -> np.ndarray:
        """Each point's projection and residual norm. The dot product of two rows is an upper bound on their cosine."""
        residual_norms = np.sqrt((1 - np.square(self.places).sum(axis=1)).clip(0))
        return np.column_stack([self.places, residual_norms]).astype(np.float32)

    @cached_property
    def parts(self) -> list["_Interval"]:
        """The two halves of the interval, or an empty list for a leaf."""
        middle = len(self.nodes) // 2
        return [self[:middle], self[middle:]] if len(self.nodes) > _LEAF_ROWS else []

    def __getitem__(self, index: slice | np.ndarray) -> "_Interval":
        return _Interval(
            self.nodes[index], self.copies[index], self.units[index], self.places[index]
        )


def _join_blocks(
    sequence: DataFrame, pairs: DataFrame, axes: np.ndarray, min_cosine: float
) -> DataFrame:
    """For each block pair, return every linked `node`, its `links` count and its lowest connected node as `root`."""

    def join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_a, block_b in zip(*batch.columns):
                left = _group_by_label_and_length(block_a.values)
                right = _group_by_label_and_length(block_b.values)
                for group_key in left.keys() & right.keys():
                    yield from _join_intervals(
                        _build_interval(left[group_key], axes),
                        _build_interval(right[group_key], axes),
                        min_cosine,
                    )

    point_struct = struct("node", xxhash64("kind").alias("kind"), "copies", "vector")
    blocks = sequence.groupBy("block").agg(sort_array(collect_list(point_struct)))
    paired_blocks = pairs.join(blocks.toDF("a", "block_a"), "a").join(
        blocks.toDF("b", "block_b"), "b"
    )
    return paired_blocks.select("block_a", "block_b").mapInArrow(
        join_batches, "node bigint, root bigint, links bigint"
    )


def _group_by_label_and_length(block: pa.StructArray) -> dict[int, pa.StructArray]:
    """Group a block's points by label and vector length."""
    group_keys = block.field("kind").to_numpy()
    return {
        group_keys[start]: block[start:end]
        for start, end in pairwise(find_run_offsets(group_keys))
    }


def _build_interval(points: pa.StructArray, axes: np.ndarray) -> _Interval:
    nodes, _, copies, vectors = points.flatten()
    unit_vectors = _normalize_rows(
        vectors.flatten().to_numpy().reshape(len(points), -1)
    )
    return _Interval(
        nodes.to_numpy(),
        copies.to_numpy(),
        unit_vectors,
        unit_vectors[:, : len(axes)] @ axes[: unit_vectors.shape[1]],
    )


def _join_intervals(
    a: _Interval, b: _Interval, min_cosine: float
) -> list[pa.RecordBatch]:
    """Join two intervals, returning at most one row per node. `a` must equal or precede `b`."""
    (low_a, high_a), (low_b, high_b) = a.box, b.box
    squared_epsilon = 2 - 2 * min_cosine
    if (
        np.square(np.maximum(low_a - high_b, low_b - high_a).clip(0)).sum()
        > squared_epsilon + _FLOAT64_TOLERANCE
    ):
        return []
    if np.square(np.maximum(high_a - low_b, high_b - low_a)).max() < squared_epsilon:
        (centroid_a, radius_a), (centroid_b, radius_b) = a.ball, b.ball
        if (
            radius_a + np.linalg.norm(centroid_a - centroid_b) + radius_b
        ) ** 2 < squared_epsilon - _FLOAT64_TOLERANCE:
            return [_link_all_pairs(a, b)]
    if not a.parts and not b.parts:
        return _compare_pairwise(a, b, min_cosine)

    child_pairs = (
        pair
        for pair in product(a.parts or [a], b.parts or [b])
        if pair[0].nodes[0] <= pair[1].nodes[0]
    )
    batches = [
        batch for pair in child_pairs for batch in _join_intervals(*pair, min_cosine)
    ]
    return (
        [
            _merge_components(
                *(column.to_numpy() for column in pa.Table.from_batches(batches))
            )
        ]
        if len(batches) > 1
        else batches
    )


def _link_all_pairs(a: _Interval, b: _Interval) -> pa.RecordBatch:
    if a.nodes[0] == b.nodes[0]:
        nodes, links = a.nodes, a.copies.sum() - a.copies
    else:
        nodes = np.concatenate([a.nodes, b.nodes])
        links = np.repeat(
            [b.copies.sum(), a.copies.sum()], [len(a.nodes), len(b.nodes)]
        )
    return pa.record_batch(
        {"node": nodes, "root": np.full_like(nodes, nodes[0]), "links": links}
    )


def _compare_pairwise(
    a: _Interval, b: _Interval, min_cosine: float
) -> list[pa.RecordBatch]:
    if a.nodes[0] == b.nodes[0]:
        adjacency = np.triu(a.units @ b.units.T >= min_cosine, 1)
    else:
        is_candidate = a.outlines @ b.outlines.T >= min_cosine - _FLOAT32_TOLERANCE
        if not is_candidate.any():
            return []
        a = a[is_candidate.any(axis=1)]
        b = b[is_candidate.any(axis=0)]
        adjacency = a.units @ b.units.T >= min_cosine
    if not adjacency.any():
        return []
    rows = np.flatnonzero(adjacency.any(axis=1))
    columns = np.flatnonzero(adjacency.any(axis=0))
    adjacency = adjacency[rows].take(columns, axis=1)
    left, right = a.nodes[rows], b.nodes[columns]
    nodes = np.concatenate([left, right])
    neighbors = np.concatenate([right[adjacency.argmax(1)], left[adjacency.argmax(0)]])
    components = _merge_components(
        nodes,
        neighbors,
        np.concatenate([adjacency @ b.copies[columns], adjacency.T @ a.copies[rows]]),
    )

    # First neighbors connect most of a dense cluster, so only list edges between components that are still separate.
    nodes, roots, links = (column.to_numpy() for column in components)
    rows, columns = np.nonzero(
        adjacency
        & (roots[nodes.searchsorted(left), None] != roots[nodes.searchsorted(right)])
    )
    return [
        _merge_components(
            np.append(nodes, left[rows]),
            np.append(roots, right[columns]),
            np.pad(links, (0, len(rows))),
        )
    ]


def _merge_components(
    nodes: np.ndarray, neighbors: np.ndarray, links: np.ndarray
) -> pa.RecordBatch:
    """Merge edges and partial link counts into one row per node with its component root and total link count."""
    components = lowest_connected(pa.table({"a": nodes, "b": neighbors}))
    totals = np.zeros(len(components), np.int64)
    np.add.at(totals, components["node"].to_numpy().searchsorted(nodes), links)
    return components.append_column("links", pa.array(totals))
