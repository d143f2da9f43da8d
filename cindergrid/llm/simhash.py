"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance r share a variant within ceil(r / 2) bits of both. Each distinct
fingerprint emits all such variants, and fingerprints that share one become candidate pairs to verify and link.
Fingerprints are deduplicated first, so the size of a Hamming ball bounds the number of rows per variant.
"""

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, first, posexplode

from cindergrid.llm.batches import per_text_udf
from cindergrid.llm.rows import (
    with_lookup_column,
    complex_literal,
    document_key,
    unused_column_name,
    stored_lookup,
    text_or_empty,
)
from cindergrid.llm.union_find import union_find
from cindergrid.sources.scratch import materialize

N_BITS, SEED = 64, 42

# Above this distance, each fingerprint would emit over half a million variants.
MAX_DISTANCE = 6


def simhash_fingerprint(shingle_size: int) -> Column:
    """Compute the SimHash of ``text`` as a signed bigint: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_size``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_simhash(text: str) -> int:
        words = text.encode().lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_size, len(words))))),
        )
        hashes = np.array(
            [xxhash.xxh64_intdigest(shingle, SEED) for shingle in shingles], "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, N_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])

    return per_text_udf(compute_simhash, "bigint")(text_or_empty())


def _hamming_ball_masks(radius: int) -> list[int]:
    """Return all signed 64-bit masks with at most ``radius`` bits set."""
    bits = [1 << position for position in range(N_BITS - 1)] + [-(1 << N_BITS - 1)]
    return [
        sum(set_bits)
        for n_bits in range(radius + 1)
        for set_bits in combinations(bits, n_bits)
    ]


def link_similar_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance`` bits.

    For each variant, fingerprints are paired only with the one nearest to it. This preserves connectivity: a
    matching pair has a variant at its midpoint, and the fingerprint nearest to that variant matches both.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE}")
    masks = posexplode(
        complex_literal(_hamming_ball_masks((max_distance + 1) // 2), "array<bigint>")
    ).alias("nearness", "mask")
    variants = (
        fingerprints.select("fingerprint").distinct().select("fingerprint", masks)
    )
    variants = variants.selectExpr(
        "fingerprint ^ mask AS variant", "nearness", "fingerprint AS b"
    )
    candidate_pairs = variants.select(
        first("b").over(Window.partitionBy("variant").orderBy("nearness")).alias("a"),
        "b",
    )
    return (
        candidate_pairs.filter("a != b")
        .distinct()
        .filter(expr("bit_count(a ^ b)") <= max_distance)
    )


def _cluster_documents(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and cluster representative ``first`` (null for singletons)."""
    if shingle_size < 1:
        raise ValueError("a shingle needs a word")
    fingerprints = docs.select(
        document_key().alias("document"),
        simhash_fingerprint(shingle_size).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    roots = union_find(link_similar_fingerprints(fingerprints, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_roots = stored_lookup(roots, "fingerprint-roots", "fingerprint").join(
        fingerprints
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    representatives = with_roots.groupBy("root").agg(
        F.min("document").alias("first"), count("*").alias("n_rows")
    )
    return stored_lookup(
        representatives.filter("n_rows > 1").drop("n_rows"), "first-documents", "root"
    ).join(with_roots)


def cluster_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, where edges connect fingerprints
    within ``max_distance`` bits. It is null only if every id in the component is null. Texts with no words
    are clustered like any other text.
    """
    return _cluster_documents(docs, shingle_size, max_distance).selectExpr(
        "document.doc_id AS doc_id",
        "fingerprint",
        "coalesce(first, document).doc_id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, with all columns. If it has duplicates, keep any one."""
    clustered = _cluster_documents(docs, shingle_size, max_distance).filter(
        "first IS NOT NULL"
    )
    representative_counts = clustered.groupBy(col("document").alias("key")).agg(
        expr("count_if(document = first) AS value")
    )
    # Documents with no entry are kept. A count of 0 drops the document; above 1, its rows are deduplicated.
    representative_counts = stored_lookup(
        representative_counts.filter("value != 1"), "duplicate-fates", "key"
    )
    temp_col = unused_column_name(docs)
    with_counts = with_lookup_column(
        docs, temp_col, document_key(), representative_counts
    )
    unique_docs = with_counts.filter(col(temp_col).isNull())
    if not representative_counts.table.filter("value > 1").isEmpty():
        exact_duplicates = with_counts.filter(col(temp_col) > 1).withColumn(
            temp_col, document_key()
        )
        return unique_docs.drop(temp_col).union(
            exact_duplicates.dropDuplicates([temp_col]).drop(temp_col)
        )
    return unique_docs.drop(temp_col)
