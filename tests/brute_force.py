"""Brute-force reference implementations of the operators."""

import functools
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np


@functools.cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


def label_components(edges: Iterable[tuple]) -> dict:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    labels = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels


def pairwise_distances(positions: Sequence[tuple[float, float]]) -> np.ndarray:
    """Return the haversine distance in metres between each pair of (latitude, longitude) positions."""
    lat, lon = np.array(positions).T
    haversine = np.sin(np.radians(lat[:, None] - lat) / 2) ** 2
    cos_lat = np.cos(np.radians(lat))
    haversine += (
        np.outer(cos_lat, cos_lat) * np.sin(np.radians(lon[:, None] - lon) / 2) ** 2
    )
    return 2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def ridge_means(values: Mapping[tuple, float]) -> list[tuple]:
    """Fit a ridge regression to values keyed by (subject, context).

    Return (subject, count, raw mean, global mean plus subject effect) for each subject.
    """
    subjects, contexts = (sorted({key[axis] for key in values}) for axis in (0, 1))
    design = np.array(
        [
            [s == subject for s in subjects] + [c == context for c in contexts]
            for subject, context in values
        ],
        float,
    )
    y = np.array(list(values.values()))
    effects = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]), design.T @ (y - y.mean())
    )
    return [
        (
            subject,
            int(design[:, i].sum()),
            float(y[design[:, i] > 0].mean()),
            float(y.mean() + effects[i]),
        )
        for i, subject in enumerate(subjects)
    ]
