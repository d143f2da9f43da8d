"""An inverted file (IVF) index of randomly rotated vectors, stored in blocks of dimensions.

A random rotation preserves distances and makes any subset of dimensions a representative sample, so a search
can estimate a candidate's distance from its first blocks. Inverted lists are split into parts of bounded size,
so that each fits in a task even if a third of all vectors are identical.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get, lit, mode, pmod, size, xxhash64

from cindergrid.llm.batches import WorkerSingleton, sliced_udf
from cindergrid.llm.rows import complex_literal
from cindergrid.sources.scratch import materialize, materialize_with_metrics

BLOCK_DIMENSIONS = 16

# Target number of values per inverted list part, and of distances computed per batch.
PART_VALUES = 1024**2

K_MEANS_STEPS = 10

# Minimum number of training vectors per centroid.
SAMPLE_PER_LIST = 16

PART_SCHEMA = "list_id int, part int, vec_ids array<bigint>, blocks array<binary>, originals binary"


@dataclass(frozen=True)
class VectorIndex:
    """``vectors`` holds every indexed ``vec_id`` and ``vector``; ``parts`` groups them by inverted list."""

    vectors: DataFrame
    parts: DataFrame
    parts_per_list: list[int]
    geometry: WorkerSingleton
    n_dimensions: int

    @property
    def n_lists(self) -> int:
        return len(self.parts_per_list)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dimensions: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, n_dimensions)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product. Rounding error scales with the vector norms."""
    return (
        np.square(left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + np.square(right).sum(axis=1)
    )


def batch_by_cost(rows: np.ndarray, cost_per_row: int) -> list[np.ndarray]:
    """Split rows into batches of bounded total cost."""
    return np.array_split(
        rows, max(min(math.ceil(len(rows) * cost_per_row / PART_VALUES), len(rows)), 1)
    )


class IndexQuantizer:
    """The trained parameters of an index: its center, rotation matrix and centroids."""

    def __init__(self, arrays: tuple[np.ndarray, np.ndarray, np.ndarray]):
        self._center, self._rotation, self._centroids = arrays

    def blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Center and rotate the vectors, then split them into blocks of dimensions."""
        rotated = (vectors - self._center) @ self._rotation
        starts = range(0, rotated.shape[1], BLOCK_DIMENSIONS)
        return [
            np.ascontiguousarray(rotated[:, start : start + BLOCK_DIMENSIONS])
            for start in starts
        ]

    def nearest_lists(self, vectors: np.ndarray, n_lists: int) -> np.ndarray:
        distances = (
            squared_distances(batch - self._center, self._centroids)
            for batch in batch_by_cost(vectors, len(self._centroids))
        )
        ranked = (
            (
                d.argmin(axis=1, keepdims=True)
                if n_lists == 1
                else d.argsort(axis=1, stable=True)
            )
            for d in distances
        )
        return np.concatenate(
            [list_ids[:, :n_lists].astype(np.int32) for list_ids in ranked]
        )


def nearest_lists(geometry: WorkerSingleton, n_dimensions: int, n_lists: int) -> Column:
    """Return the ids of the ``n_lists`` inverted lists with centroids nearest to ``vector``, nearest first."""

    def find_list_ids(vectors: pa.Array) -> pa.ListArray:
        list_ids = geometry.get().nearest_lists(
            to_matrix(vectors, n_dimensions), n_lists
        )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * n_lists, list_ids.ravel()
        )

    return sliced_udf(find_list_ids, "array<int>")("vector")


def get_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` as a ``vector`` of doubles, keeping only finite, nonzero vectors.

    Rows with a null id are dropped. Valid rows are deduplicated by id, keeping the smallest vector.
    """
    vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_vectors = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _centroids(
    sample: np.ndarray, n_lists: int, rng: np.random.Generator
) -> np.ndarray:
    """Train centroids with Lloyd's k-means. An empty cluster keeps its previous centroid."""
    centroids = sample[rng.choice(len(sample), n_lists, replace=False)]
    for _ in range(K_MEANS_STEPS):
        labels = np.concatenate(
            [
                squared_distances(batch, centroids).argmin(axis=1)
                for batch in batch_by_cost(sample, n_lists)
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=n_lists)[:, None]
        np.add.at(sums, labels, sample)
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids


def build_index(
    df: DataFrame, sample_values: int = 4 * 1024**2, seed: int = 0
) -> VectorIndex:
    """Index all valid vectors of the most common dimensionality, choosing the smallest on ties.

    Centroids are trained on a sample of at most ``sample_values`` values collected to the driver. The
    number of inverted lists is about the square root of the vector count, limited by the sample size.
    """
    spark = df.sparkSession
    rng = np.random.default_rng(seed)
    vectors, metrics = materialize_with_metrics(
        get_valid_vectors(df), "vectors", n_rows=count("*")
    )
    n_dimensions = vectors.agg(mode(size("vector"), deterministic=True)).first()[0] or 1
    vectors = vectors.filter(size("vector") == n_dimensions)

    n_sampled = max(sample_values // n_dimensions, 1)
    sample_key = pmod(xxhash64("vec_id", lit(seed)), lit(max(metrics["n_rows"], 1)))
    sampled = (
        vectors.filter(sample_key < n_sampled)
        .orderBy(sample_key, "vec_id")
        .limit(n_sampled)
        .toArrow()
    )
    sample = (
        np.unique(to_matrix(sampled["vector"], n_dimensions), axis=0)
        if len(sampled)
        else np.zeros((1, n_dimensions))
    )
    n_lists = max(min(math.isqrt(metrics["n_rows"]), len(sample) // SAMPLE_PER_LIST), 1)
    center = sample.mean(axis=0)
    rotation = np.linalg.qr(rng.normal(size=(n_dimensions, n_dimensions))).Q
    geometry = WorkerSingleton(
        spark,
        (center, rotation, _centroids(sample - center, n_lists, rng)),
        IndexQuantizer,
    )

    assigned = materialize(
        vectors.withColumn("list_id", nearest_lists(geometry, n_dimensions, 1)[0]),
        "listed-vectors",
    )
    list_sizes = dict(assigned.groupBy("list_id").count().collect())
    parts_per_list = [
        math.ceil(list_sizes.get(list_id, 0) * n_dimensions / PART_VALUES)
        for list_id in range(n_lists)
    ]
    part = pmod(
        xxhash64("vec_id"),
        get(complex_literal(parts_per_list, "array<int>"), "list_id"),
    ).cast("int")

    def serialize_part(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        originals = to_matrix(group["vector"], n_dimensions)
        columns = {
            "list_id": group["list_id"][:1],
            "part": group["part"][:1],
            "vec_ids": [group["vec_id"].to_numpy()],
            "blocks": [[block.tobytes() for block in geometry.get().blocks(originals)]],
            "originals": [originals.tobytes()],
        }
        return pa.table(columns)

    parts = (
        assigned.withColumn("part", part)
        .groupBy("list_id", "part")
        .applyInArrow(serialize_part, PART_SCHEMA)
    )
    return VectorIndex(
        vectors,
        materialize(parts, "index-parts"),
        parts_per_list,
        geometry,
        n_dimensions,
    )
