"""Vectorised kernels that tasks run on one bounded chunk of a neighbour search or graph.

A neighbourhood is a table of points with `x`, `y`, `z` and `owner` columns. Rows flagged `is_own` are the query
points, which form one leaf of the grid. The remaining rows are their candidate neighbours.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mastline.functions import geo

_POINTS_PER_CHUNK = 64


def nearest_neighbours(neighbourhood: pa.Table, reach: float) -> pa.Table:
    """For each query point with other owners' points within `reach`, return their total `weight` and the `nearest`."""
    points = neighbourhood.sort_by([("owner", "ascending"), ("name", "ascending")])
    weights = points["weight"].to_numpy()
    totals, distances_mm, nearest_idx = np.zeros((3, len(points)), np.int64)
    for query_idx, candidate_idx, sq_distances in _iter_squared_distances(
        points, reach
    ):
        totals[query_idx] = (sq_distances <= reach**2) @ weights[candidate_idx]
        distances_mm[query_idx] = np.floor(
            1000 * geo.chord_to_arc_m(np.sqrt(sq_distances.min(axis=1))) + 0.5
        )
        # Candidates are sorted by owner and name, so taking the first within the same millimetre breaks ties.
        tie_threshold = geo.arc_to_chord_m((distances_mm[query_idx, None] + 0.5) / 1000)
        nearest_idx[query_idx] = candidate_idx[
            (sq_distances <= tie_threshold**2).argmax(axis=1)
        ]

    nearest = points.select(["owner", "name", "latitude", "longitude"]).take(
        nearest_idx
    )
    nearest = nearest.add_column(0, "millimetres", [distances_mm]).to_struct_array()
    result = points.select(["latitude", "longitude", "owner"]).append_column(
        "weight", [totals]
    )
    return result.append_column("nearest", nearest).filter(totals > 0)


def find_linked_owners(neighbourhood: pa.Table, reach: float) -> pa.Table:
    """Return the distinct owner pairs of a query point (`a`) and a candidate (`b`) within `reach` of it."""
    owners = neighbourhood["owner"].combine_chunks().dictionary_encode()
    codes = owners.indices.to_numpy().astype(np.int64)
    num_owners = len(owners.dictionary)
    pair_codes = [np.empty(0, np.int64)]
    for query_idx, candidate_idx, sq_distances in _iter_squared_distances(
        neighbourhood, reach
    ):
        rows, columns = np.nonzero(sq_distances <= reach**2)
        pair_codes.append(
            pc.unique(
                codes[query_idx[rows]] * num_owners + codes[candidate_idx[columns]]
            ).to_numpy()
        )
    a, b = np.divmod(np.unique(np.concatenate(pair_codes)), num_owners)
    return pa.table({"a": owners.dictionary.take(a), "b": owners.dictionary.take(b)})


def lowest_connected(edges: pa.Table) -> pa.RecordBatch:
    """Label each `node` of the edge list (`a`, `b`) with the smallest node in its connected component, as `root`."""
    nodes = pc.unique(pa.chunked_array(edges["a"].chunks + edges["b"].chunks)).sort()
    a, b = (pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in "ab")
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})


def iter_chunks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Rechunk record batches into tables of at most `size` rows."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        while sum(map(len, buffered)) >= size:
            table = pa.Table.from_batches(buffered)
            yield table.slice(0, size)
            buffered = table.slice(size).to_batches()
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def _iter_squared_distances(
    points: pa.Table, reach: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sweep along the longest axis, yielding (query indices, nearby candidate indices, squared distances) in chunks.

    The distance between points with the same owner is set to infinity.
    """
    axes = [points[axis].to_numpy() for axis in "xyz"]
    owners = points["owner"].combine_chunks().dictionary_encode().indices.to_numpy()
    sweep_axis = max(axes, key=np.ptp)
    order = sweep_axis.argsort()
    is_query = points["is_own"].to_numpy()[order]
    queries = order[is_query]
    candidates = order[~is_query]
    positions = sweep_axis[candidates]
    for start in range(0, len(queries), _POINTS_PER_CHUNK):
        query_idx = queries[start : start + _POINTS_PER_CHUNK]
        low = positions.searchsorted(sweep_axis[query_idx[0]] - reach, side="left")
        high = positions.searchsorted(sweep_axis[query_idx[-1]] + reach, side="right")
        if low < high:
            candidate_idx = np.sort(candidates[low:high])
            sq_distances = sum(
                (axis[query_idx, None] - axis[candidate_idx]) ** 2 for axis in axes
            )
            sq_distances[owners[query_idx, None] == owners[candidate_idx]] = np.inf
            yield query_idx, candidate_idx, sq_distances
