"""Approximate nearest neighbour search with adaptive dimension sampling (ADSampling; Gao and Long, 2023).

Each query probes its nearest inverted lists. Within a list, distances are accumulated block by block, and
after each block a hypothesis test prunes candidates that are very unlikely to be closer than the query's
current k-th neighbour. The remaining candidates are scored exactly on the original vectors.

The number of lists to probe depends on the data, so it is tuned with a brute-force search on a sample of
the queries. Recall is then measured on a second, held-out sample.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from cindergrid.llm.rows import complex_literal
from cindergrid.llm.vector_index import (
    PART_VALUES,
    IndexQuantizer,
    VectorIndex,
    batch_by_cost,
    to_matrix,
    nearest_lists,
    squared_distances,
    get_valid_vectors,
)
from cindergrid.sources.scratch import materialize, materialize_with_count

log = logging.getLogger(__name__)

HITS_SCHEMA = "query_id bigint, vec_id bigint, score double, list_id int"

# One in this many of a query's lists is scanned first, to get a distance bound for pruning the rest.
INITIAL_PROBE_LISTS = 16

# Floating-point tolerance, relative to the squared vector norms.
FLOAT_TOLERANCE = 1e-10

# Memory cost of one query-candidate pair during a scan, measured in numeric values.
PAIR_VALUES = 16


@dataclass(frozen=True)
class NeighborSearchResult:
    """Search output. ``rows`` has ``query_id``, one-based ``rank``, ``vec_id`` and ``score`` (Euclidean distance)."""

    rows: DataFrame
    n_probed: int
    recall: float


def prune_candidate_pairs(
    queries: list[np.ndarray],
    candidates: list[np.ndarray],
    bounds: np.ndarray,
    top_k: int,
    significance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs that remain after pruning.

    Both inputs are split into blocks of dimensions, and ``bounds`` holds upper bounds on squared distance.
    After d of D dimensions, a pair is pruned if its partial distance exceeds the bound times
    d / D * (1 + significance / sqrt(d))^2, or the bound itself.
    """
    partial_dists = squared_distances(queries[0], candidates[0])
    if partial_dists.shape[1] > top_k:
        # Tighten the bounds using the full distances of the candidates nearest in the first block.
        nearest_idx = partial_dists.argpartition(top_k, axis=1)[:, :top_k]
        full_dists = sum(
            np.square(c[nearest_idx] - q[:, None]).sum(axis=2)
            for q, c in zip(queries, candidates)
        )
        bounds = np.minimum(bounds, full_dists.max(axis=1))
    bounds = bounds + FLOAT_TOLERANCE * (
        bounds + sum(np.square(block).sum(axis=1) for block in queries)
    )

    dims_scanned = np.cumsum([block.shape[1] for block in queries])
    ratios = np.minimum(
        dims_scanned
        / dims_scanned[-1]
        * (1 + significance / np.sqrt(dims_scanned)) ** 2,
        1,
    )
    query_idx, candidate_idx = np.nonzero(partial_dists <= ratios[0] * bounds[:, None])
    partial_dists = partial_dists[query_idx, candidate_idx]
    for query_block, candidate_block, ratio in zip(
        queries[1:], candidates[1:], ratios[1:]
    ):
        diffs = query_block.take(query_idx, axis=0) - candidate_block.take(
            candidate_idx, axis=0
        )
        partial_dists += np.einsum("ij,ij->i", diffs, diffs)
        mask = partial_dists <= ratio * bounds[query_idx]
        query_idx = query_idx[mask]
        candidate_idx = candidate_idx[mask]
        partial_dists = partial_dists[mask]
    return query_idx, candidate_idx


def _scan_part(
    probes: pa.Table, part: dict, geometry: IndexQuantizer, k: int, significance: float
) -> pa.Table:
    """Return the top ``k`` unpruned candidates in one index part for each probe, excluding self-matches."""
    vec_ids = np.array(part["vec_ids"])
    originals, *blocks = (
        np.frombuffer(data).reshape(len(vec_ids), -1)
        for data in (part["originals"], *part["blocks"])
    )
    query_ids = probes["query_id"].to_numpy()
    bounds = probes["bound"].to_numpy() ** 2
    vectors = to_matrix(probes["vector"], originals.shape[1])
    hits = []
    for batch in batch_by_cost(np.arange(len(probes)), len(vec_ids) * PAIR_VALUES):
        query_idx, candidate_idx = prune_candidate_pairs(
            geometry.blocks(vectors[batch]), blocks, bounds[batch], k + 1, significance
        )
        pairs = np.column_stack([batch[query_idx], candidate_idx])[
            query_ids[batch[query_idx]] != vec_ids[candidate_idx]
        ]
        diffs = (
            vectors[pair_batch[:, 0]] - originals[pair_batch[:, 1]]
            for pair_batch in batch_by_cost(pairs, originals.shape[1])
        )
        scores = np.concatenate(
            [np.sqrt(np.square(diff).sum(axis=1)) for diff in diffs]
        )
        # Pairs are already ordered by query and then by id, so a stable sort breaks ties by id.
        order = np.lexsort((scores, pairs[:, 0]))
        top_idx = order[
            np.arange(len(order)) - pairs[:, 0].searchsorted(pairs[:, 0]) < k
        ]
        columns = {
            "query_id": query_ids[pairs[top_idx, 0]],
            "vec_id": vec_ids[pairs[top_idx, 1]],
            "score": scores[top_idx],
        }
        hits.append(
            pa.table(
                columns | {"list_id": np.full(len(top_idx), part["list_id"], np.int32)}
            )
        )
    return pa.concat_tables(hits)


def _select_top_k(hits: DataFrame, k: int, label: str) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return materialize(hits.withColumn("rank", rank).filter(col("rank") <= k), label)


def _probe_lists(
    index: VectorIndex, queries: DataFrame, k: int, significance: float
) -> DataFrame:
    """Scan each query's ``lists``, cogrouping bounded batches of a list's queries with every part of that list."""
    probes = queries.select(
        "query_id", "vector", "bound", explode("lists").alias("list_id")
    )
    probe_counts = dict(probes.groupBy("list_id").count().collect())
    batch_counts = [
        math.ceil(probe_counts.get(list_id, 0) * index.n_dimensions / PART_VALUES)
        for list_id in range(index.n_lists)
    ]
    n_batches = get(complex_literal(batch_counts, "array<int>"), "list_id")
    n_parts = get(complex_literal(index.parts_per_list, "array<int>"), "list_id")
    probes = probes.filter(n_parts > 0).withColumn(
        "part", explode(sequence(lit(0), n_parts - 1))
    )
    probes = probes.withColumn(
        "batch", pmod(xxhash64("query_id"), n_batches).cast("int")
    )
    parts = index.parts.filter(n_batches > 0).withColumn(
        "batch", explode(sequence(lit(0), n_batches - 1))
    )
    geometry = index.geometry

    def scan_group(probe_batch: pa.Table, part: pa.Table) -> pa.Table:
        return _scan_part(
            probe_batch, part.to_pylist()[0], geometry.get(), k, significance
        )

    keys = ("list_id", "part", "batch")
    return (
        probes.groupBy(*keys)
        .cogroup(parts.groupBy(*keys))
        .applyInArrow(scan_group, HITS_SCHEMA)
    )


def _search_index(
    index: VectorIndex, queries: DataFrame, k: int, n_probed: int, significance: float
) -> DataFrame:
    lists = nearest_lists(index.geometry, index.n_dimensions, n_probed)
    routed = materialize(queries.withColumn("lists", lists), "routes")
    n_initial = math.ceil(n_probed / INITIAL_PROBE_LISTS)
    initial_probes = routed.withColumns(
        {"lists": F.slice("lists", 1, n_initial), "bound": lit(math.inf)}
    )
    initial_hits = _select_top_k(
        _probe_lists(index, initial_probes, k, significance), k, "first-neighbors"
    )
    bounds = initial_hits.filter(col("rank") == k).selectExpr(
        "query_id", "score AS bound"
    )
    remaining_probes = routed.join(bounds, "query_id", "left").withColumns(
        {
            "lists": F.slice("lists", n_initial + 1, n_probed),
            "bound": coalesce("bound", lit(math.inf)),
        }
    )
    return _select_top_k(
        _probe_lists(index, remaining_probes, k, significance).unionByName(
            initial_hits.drop("rank")
        ),
        k,
        "neighbors",
    )


def _sample_queries(queries: DataFrame, size: int) -> DataFrame:
    return materialize(
        queries.orderBy(xxhash64("query_id")).limit(size), "sampled-queries"
    )


def _brute_force_search(index: VectorIndex, sample: DataFrame, k: int) -> DataFrame:
    """Return the exact neighbours of a bounded query sample by scanning every part without the hypothesis test."""
    probes = sample.withColumn("bound", lit(math.inf)).toArrow()
    probes, geometry = (
        sample.sparkSession.sparkContext.broadcast(probes),
        index.geometry,
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_struct_array():
                yield from _scan_part(
                    probes.value, part.as_py(), geometry.get(), k, math.inf
                ).to_batches()

    return _select_top_k(
        index.parts.mapInArrow(scan_partition, HITS_SCHEMA), k, "true-neighbors"
    )


def nearest_neighbors(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    min_recall: float = 0.94,
    significance: float = 2.1,
    sample_queries: int = 200,
) -> NeighborSearchResult:
    """Find the approximate ``k`` nearest neighbours of each query (``vec_id``, ``embedding``), excluding itself.

    Neighbours are ranked by distance, with ties broken by the smaller id. Fewer than ``k`` are returned only
    if the index is too small. Queries with invalid vectors or the wrong dimension produce no rows.

    The probe count is tuned on ``sample_queries`` queries to lose at most half the recall that ``min_recall``
    allows. Recall is measured on a held-out sample of the same size, or exactly on all queries if there are
    too few for two samples. If it is below ``min_recall``, the search falls back to scanning all lists
    without the hypothesis test.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = (
        get_valid_vectors(queries)
        .filter(F.size("vector") == index.n_dimensions)
        .toDF("query_id", "vector")
    )
    queries, n_queries = materialize_with_count(queries, "queries")
    sample = _sample_queries(queries, sample_queries)
    ground_truth = _brute_force_search(index, sample, k)
    routes = sample.select(
        "query_id",
        nearest_lists(index.geometry, index.n_dimensions, index.n_lists).alias("lists"),
    )
    probe_depths = sorted(
        row[0]
        for row in ground_truth.join(routes, "query_id")
        .selectExpr("array_position(lists, list_id)")
        .collect()
    )
    if n_queries > sample_queries:
        holdout = _sample_queries(
            queries.join(broadcast(sample), "query_id", "left_anti"), sample_queries
        )
        holdout_truth = _brute_force_search(index, holdout, k)
        ground_truth = (
            holdout_truth
            if n_queries >= 2 * sample_queries
            else ground_truth.unionByName(holdout_truth)
        )
    n_true = ground_truth.count()

    def search_and_evaluate(
        n_probed: int, search_significance: float
    ) -> NeighborSearchResult:
        neighbors = _search_index(index, queries, k, n_probed, search_significance)
        incomplete_queries = queries.join(
            neighbors.filter(col("rank") == k), "query_id", "left_anti"
        )
        if n_probed < index.n_lists and not incomplete_queries.isEmpty():
            complete_results = neighbors.join(
                incomplete_queries, "query_id", "left_anti"
            )
            neighbors = complete_results.unionByName(
                _search_index(index, incomplete_queries, k, index.n_lists, math.inf)
            )
        n_found = neighbors.join(
            broadcast(ground_truth), ["query_id", "vec_id"], "left_semi"
        ).count()
        recall = n_found / n_true if n_true else 1.0
        log.info(
            "probed %d of %d lists; recall %.3f on %d neighbours",
            n_probed,
            index.n_lists,
            recall,
            n_true,
        )
        return NeighborSearchResult(
            neighbors.select("query_id", "rank", "vec_id", "score"), n_probed, recall
        )

    result = search_and_evaluate(
        (
            probe_depths[math.ceil((1 + min_recall) / 2 * len(probe_depths)) - 1]
            if probe_depths
            else 1
        ),
        significance,
    )
    return (
        result
        if result.recall >= min_recall
        else search_and_evaluate(index.n_lists, math.inf)
    )
