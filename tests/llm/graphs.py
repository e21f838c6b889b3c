"""Brute-force reference implementation of connected components."""

import numpy as np


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest node index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.minimum(
            labels,
            np.where(adjacency, labels, len(adjacency)).min(
                axis=1, initial=len(adjacency)
            ),
        )
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def min_ids_per_component(
    ids: list[int | None], adjacency: np.ndarray
) -> list[int | None]:
    """Return the smallest non-null ID in each node's component."""
    labels, min_ids = label_components(adjacency), {}
    for label, node_id in zip(labels, ids):
        if node_id is not None:
            min_ids[label] = min(node_id, min_ids.get(label, node_id))
    return [min_ids.get(label) for label in labels]
