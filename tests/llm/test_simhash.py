import random
from itertools import combinations

import pytest

from cindergrid.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    simhash_fingerprint,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    preserves_extra_columns,
    generate_text,
)
from tests.support import collect_sorted_rows

LONG_TEXT = generate_text(1, 3000)
ROWS = [
    (5, LONG_TEXT),
    (3, LONG_TEXT + " more"),
    (4, LONG_TEXT.upper().replace(" ", "\n")),
    (None, LONG_TEXT),
    (6, generate_text(2, 3000)),
    *EDGE_CASE_ROWS,
]


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        component_by_node.update(
            dict.fromkeys(merged := component_by_node[a] | component_by_node[b], merged)
        )
    return set(component_by_node.values())


def test_fingerprint_is_bitwise_majority_of_xxhash64_shingle_hashes(spark):
    texts = [None, "A  Éb", "a b c d", "a\tb\x0bc d E"]
    short_text_hash, x, y, z = spark.sql(
        "SELECT xxhash64('a Éb'), xxhash64('a b c'), xxhash64('b c d'), xxhash64('c d e')"
    ).first()
    fingerprints = make_documents(spark, list(enumerate(texts))).select(
        "doc_id", simhash_fingerprint(3)
    )
    assert [value for _, value in collect_sorted_rows(fingerprints)] == [
        0,
        short_text_hash,
        x & y,
        x & y | x & z | y & z,
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_connected_components_match_brute_force_hamming_search(spark, distance):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(120):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample([*range(12), 63], rng.randint(0, 4)))
        )
    fingerprints = [value - 2**63 for value in fingerprints]
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    edges = link_similar_fingerprints(
        spark.createDataFrame(zip(fingerprints), "fingerprint bigint"), distance
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, similar_pairs
    )


def test_component_id_is_min_doc_id_in_cluster(spark):
    assert collect_sorted_rows(
        cluster_near_duplicates(make_documents(spark, ROWS)), "component_id", "doc_id"
    ) == [
        (None, None),
        *((3, doc_id) for doc_id in (None, 3, 4, 5)),
        (6, 6),
        *((901, doc_id) for doc_id in (901, 902, 903)),
        *[(905, 905)] * 3,
        (907, 907),
    ]


def test_keeps_exactly_one_row_per_cluster(spark, as_if_large):
    docs = make_documents(spark, ROWS + [(n, LONG_TEXT) for n in range(10, 60)])
    deduplicated_df = drop_near_duplicates(docs)
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (3,),
        (6,),
        (901,),
        (905,),
        (905,),
        (907,),
    ]
    assert deduplicated_df.columns == docs.columns and preserves_extra_columns(
        deduplicated_df
    )
