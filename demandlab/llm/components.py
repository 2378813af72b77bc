"""Connected components for DataFrame edge lists and for small in-memory graphs within a task."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    xxhash64,
)

from demandlab.llm.frames import Store


def component_labels(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node of a small, zero-indexed graph with the smallest node in its component."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return parent


def spanning_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each node to its component's smallest node, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[component_labels(len(nodes), *np.split(endpoints, 2))]
    return nodes[roots != nodes], roots[roots != nodes]


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    mapping = labels.select(col("node").alias(column), col("label").alias("_new"))
    joined = df.join(mapping, column, "left")
    return joined.withColumn(column, coalesce("_new", column)).select(*df.columns)


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Return every ``node`` in the edge list (``left``, ``right``) with its component ``label``.

    A label is one of the component's nodes. Each iteration labels every node with the lowest-ranked
    node among itself and its neighbours, then contracts nodes that share a label. A random ranking
    removes a constant fraction of the nodes, so even a long chain converges in a logarithmic number
    of iterations (Lacki, Mirrokni and Wlodarczyk, 2018). Skew from high-degree nodes is handled by
    partial aggregation before the shuffle and by adaptive query execution in the joins.
    """
    edges = store(edges.select("left", "right"))
    label_history = []
    for iteration in count():
        endpoints = array("left", "right")
        # Star graphs are usually centred on their smallest node, so the first iterations rank by id.
        rank = col("near") if iteration < 2 else xxhash64("near", lit(iteration))
        neighbours = edges.select(explode(endpoints).alias("node"), "*")
        neighbours = neighbours.select("node", explode(endpoints).alias("near"))
        labels = store(
            neighbours.groupBy("node").agg(min_by("near", rank).alias("label"))
        )
        label_history.append(labels)
        merged = _relabel_nodes(_relabel_nodes(edges, "left", labels), "right", labels)
        merged = merged.filter(col("left") != col("right"))
        merged = merged.select(
            array_min(endpoints).alias("left"), array_max(endpoints).alias("right")
        )
        edges = store(merged.distinct())
        if edges.isEmpty():
            break
    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        labels = _relabel_nodes(previous_labels, "label", labels)
    return store(labels) if label_history else labels
