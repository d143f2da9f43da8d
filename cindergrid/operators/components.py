"""Connected components of an undirected graph, given as an edge list with bigint columns ``a`` and ``b``.

Results have one row per ``node`` with an edge; ``component`` is the smallest node id in its component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from cindergrid.operators.joins import skewed_join
from cindergrid.settings import TASK_ROWS
from cindergrid.sources.scratch import materialize, materialize_with_count


def label_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``n_nodes - 1`` with the smallest node id in its component."""
    parent = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        a, b = parent[a], parent[b]
        is_unmerged = a != b
        a, b = a[is_unmerged], b[is_unmerged]
    return parent


def connected_components_by_key(edges: DataFrame, key: str) -> DataFrame:
    """Compute connected components separately for each ``key``. Each graph must fit in a single task."""

    def label_group(group: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            np.concatenate([group["a"], group["b"]]), return_inverse=True
        )
        roots = label_components(len(nodes), *endpoints.reshape(2, -1))
        return pa.table(
            {
                key: pa.repeat(group[key][0], len(nodes)),
                "node": nodes,
                "component": nodes[roots],
            }
        )

    schema = f"{key} {edges.schema[key].dataType.simpleString()}, node bigint, component bigint"
    return edges.select(key, "a", "b").groupBy(key).applyInArrow(label_group, schema)


def _contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Map each node to a ``hub`` (itself or a neighbor) and return the mapping and the contracted edges.

    The hub is the candidate with the smallest hash. Unlike using the smallest id, this shrinks even a
    long path by a constant factor per iteration.
    """
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, hub)")
    hubs = candidates.groupBy("node").agg(
        min_by("hub", xxhash64("hub", lit(seed))).alias("hub")
    )
    hubs = materialize(hubs, "hubs")
    for endpoint in ("a", "b"):
        edges = (
            edges.join(hubs.withColumnRenamed("node", endpoint), endpoint)
            .drop(endpoint)
            .withColumnRenamed("hub", endpoint)
        )
    return hubs, edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of a single graph of any size.

    Joins contract the graph, in a logarithmic number of iterations, until its edges fit in one task.
    Each iteration is materialized, so losing an executor requires recomputing at most that iteration.
    """
    hub_mappings: list[DataFrame] = []
    while True:
        distinct_edges = (
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges, n_edges = materialize_with_count(distinct_edges, "links")
        if n_edges <= TASK_ROWS.get(edges.sparkSession):
            break
        hubs, edges = _contract_graph(edges, seed=len(hub_mappings))
        hub_mappings.append(hubs)

    labels = connected_components_by_key(
        edges.withColumn("graph", lit(0)), "graph"
    ).drop("graph")
    if not hub_mappings:
        return labels
    for hubs in reversed(hub_mappings):
        labelled = hubs.join(labels.withColumnRenamed("node", "hub"), "hub", "left")
        labelled = labelled.select(
            "node", coalesce("component", "hub").alias("component")
        )
        labels, n_labels = materialize_with_count(labelled, "labels")
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return skewed_join(labels, n_labels, min_nodes, ["component"]).selectExpr(
        "node", "smallest AS component"
    )
