"""Connected components for graphs in which the ids of adjacent nodes mostly sort close together, such as grid cells."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    size,
    sort_array,
)

from mastline.functions import geo
from mastline.operators import kernels
from mastline.operators.relational import join_dimension
from mastline.session import register_pickle_by_value
from mastline.sources.storage import materialize

register_pickle_by_value(geo, kernels)


def connected_components(
    edges: DataFrame, edges_per_chunk: int = 1_000_000
) -> DataFrame:
    """Label each `node` of the edge list (`a`, `b`) with the smallest node id in its `component`.

    Tasks compute local components over chunks of sorted edges. A node that appears in several chunks links their
    roots, and those links form a much smaller graph for the next iteration. A long chain therefore converges in
    one or two iterations, whereas label propagation would need one per edge.
    """
    node_type = edges.schema["a"].dataType.simpleString()

    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            kernels.lowest_connected, kernels.iter_chunks(batches, edges_per_chunk)
        )

    label_stack = []
    roots = col("roots")
    edges = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    while not label_stack or not edges.isEmpty():
        node_roots = materialize(
            edges.distinct()
            .orderBy("a", "b")
            .mapInArrow(label_chunks, f"node {node_type}, root {node_type}")
            .groupBy("node")
            .agg(sort_array(collect_set("root")).alias("roots"))
        )
        label_stack.append(node_roots.select("node", roots[0].alias("component")))
        edges = node_roots.select(
            roots[0].alias("a"), explode(F.slice(roots, 2, size(roots))).alias("b")
        )

    labels = label_stack.pop()
    while label_stack:
        relabelled = join_dimension(
            label_stack.pop(), labels.toDF("component", "merged"), "component", "left"
        )
        labels = relabelled.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return labels
