import math

import numpy as np
import pytest

from cindergrid.llm import neighbors, vector_index
from cindergrid.llm.neighbors import nearest_neighbors, prune_candidate_pairs
from cindergrid.llm.vector_index import build_index
from tests.support import collect_sorted_rows


def make_embeddings(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    ).selectExpr("*", "1 AS vector", "2 AS rank")


def test_pruning_drops_distant_candidates_early_and_keeps_nearest():
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(20, 64))
    candidates = rng.normal(size=(500, 64))
    # This candidate is close overall but distant in its first block, so only the hypothesis test prunes it.
    candidates[0] = queries[0] + np.repeat([2.1, 0, 0, 0], 16)
    nearest = np.linalg.norm(queries[:, None] - candidates, axis=2).argsort(axis=1)[
        :, :5
    ]
    true_pairs = {
        (query, candidate) for query in range(20) for candidate in nearest[query]
    }
    blocks = np.hsplit(queries, 4), np.hsplit(candidates, 4)
    bounds = np.square(queries - candidates[nearest[:, -1]]).sum(axis=1)
    assert set(zip(*prune_candidate_pairs(*blocks, bounds, 5, math.inf))) == true_pairs
    assert true_pairs - set(zip(*prune_candidate_pairs(*blocks, bounds, 5, 2.1))) == {
        (0, 0)
    }


def test_recall_against_brute_force_with_one_third_duplicate_vectors(
    spark, monkeypatch
):
    for module in (neighbors, vector_index):
        monkeypatch.setattr(module, "PART_VALUES", 800)
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(1200, 40))
        + 2 * rng.normal(size=(12, 40))[rng.integers(12, size=1200)]
    )
    vectors[::3] = vectors[0]
    embeddings = make_embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(embeddings, sample_values=24_000)
    result = nearest_neighbors(
        index, embeddings.filter("vec_id % 10 = 0"), sample_queries=40
    )
    assert (
        max(index.parts_per_list) > 10
        and result.n_probed < index.n_lists / 2
        and result.recall >= 0.94
    )

    neighbor_rows = collect_sorted_rows(result.rows)
    n_correct = 0
    for query in range(0, 1200, 10):
        distances = np.linalg.norm(vectors - vectors[query], axis=1)
        true_ids = [n for n in distances.argsort(stable=True) if n != query][:10]
        _, ranks, ids, scores = zip(*(row for row in neighbor_rows if row[0] == query))
        assert ranks == tuple(range(1, 11)) and scores == pytest.approx(
            sorted(distances[list(ids)]), rel=1e-12
        )
        assert query % 3 or list(ids) == true_ids
        n_correct += len(set(true_ids) & set(ids))
    assert n_correct >= 0.9 * 1200


def test_recall_is_validated_on_queries_held_out_from_probe_tuning(spark):
    ids = spark.range(60).selectExpr("id", "xxhash64(id) AS hash").orderBy("hash")
    tuning_ids = [row.id for row in ids.take(10)]
    # Only the queries in the first sample have all their neighbors in a single inverted list.
    vectors = np.random.default_rng(2).normal(size=(900, 32))
    vectors[tuning_ids + list(range(880, 900))] = vectors[tuning_ids[0]]
    embeddings = make_embeddings(spark, list(enumerate(vectors.tolist())))
    result = nearest_neighbors(
        build_index(embeddings), embeddings.filter("vec_id < 60"), sample_queries=10
    )

    true_pairs = set()
    for query in range(60):
        nearest = np.linalg.norm(vectors - vectors[query], axis=1).argsort(stable=True)
        true_pairs.update((query, n) for n in nearest[nearest != query][:10])
    assert len(
        true_pairs.intersection(collect_sorted_rows(result.rows, "query_id", "vec_id"))
    ) >= 0.94 * len(true_pairs)


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [9.0, 0.0]),
        (3, [4.0, 4.0]),
        (2, [4.0, -4.0]),
        (None, [1.0, 0.0]),
    ]
    embeddings = make_embeddings(
        spark, valid_rows + list(enumerate(invalid_vectors, 10))
    )
    result = nearest_neighbors(
        build_index(embeddings), embeddings.filter("vec_id NOT IN (2, 3)")
    )
    assert collect_sorted_rows(result.rows) == [(1, 1, 2, 5.0), (1, 2, 3, 5.0)]
