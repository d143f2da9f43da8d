"""Distributed union-find (connected components) using only DataFrame operations.

Each iteration hooks every node to its smallest neighbor, compresses paths in the resulting forest by pointer
jumping, and continues with the edges between different trees. Every two iterations at least halve the number
of nodes with edges. Each step is materialized, so losing an executor recomputes at most that step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if

from cindergrid.llm.rows import stored_lookup
from cindergrid.operators.joins import Lookup
from cindergrid.sources.scratch import materialize_with_count, materialize_with_metrics


def _replace_with_parent(df: DataFrame, node_col: str, parents: Lookup) -> DataFrame:
    """Replace each node in ``node_col`` with its parent, if it has one."""
    other_cols = [name for name in df.columns if name != node_col]
    joined = parents.join(df.withColumnRenamed(node_col, "child"))
    return joined.select(*other_cols, coalesce("parent", "child").alias(node_col))


def _find_roots(edges: DataFrame) -> Lookup:
    """Map each ``child`` to its tree's root (``parent``) by hooking and path compression. Roots have no row."""
    initial_parents = edges.groupBy(col("b").alias("child")).agg(
        F.min("a").alias("parent")
    )
    parents = stored_lookup(initial_parents, "parents", "child")
    while True:
        nodes = parents.table.selectExpr(
            "child AS node", "parent AS before", "parent AS after"
        )
        compressed, metrics = materialize_with_metrics(
            _replace_with_parent(nodes, "after", parents),
            "parents",
            moved=count_if(col("before") != col("after")),
        )
        parents = Lookup(
            compressed.selectExpr("node AS child", "after AS parent"),
            parents.n_rows,
            ["child"],
        )
        if not metrics["moved"]:
            return parents


def union_find(edges: DataFrame) -> DataFrame:
    """Compute connected components from an edge list with bigint endpoints ``a`` and ``b``.

    The result maps each ``node`` to ``root``, the smallest node in its component. Roots have no row.
    Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    components = edges.selectExpr("a AS node", "b AS root").limit(0)
    while True:
        canonical_edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, n_edges = materialize_with_count(canonical_edges.distinct(), "links")
        if not n_edges:
            return components
        roots = _find_roots(edges)
        components = _replace_with_parent(components, "root", roots).union(roots.table)
        edges = _replace_with_parent(
            _replace_with_parent(edges, "a", roots), "b", roots
        )
