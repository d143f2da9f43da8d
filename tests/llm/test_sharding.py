import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cindergrid.llm.sharding import (
    assign_shards,
    rebalance_slots,
    load_shard_map,
    plan_shards,
    build_shard_manifest,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    preserves_extra_columns,
    generate_text,
)
from tests.support import collect_sorted_rows, read_parquet_rows

pytestmark = pytest.mark.usefixtures("without_python_workers")

ROWS = [(n, generate_text(n % 900, 5 + n % 45)) for n in range(1000)]


@given(
    st.lists(st.integers(0, 1000), min_size=9, max_size=80),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_rebalanced_shard_sizes_differ_by_at_most_largest_slot(
    slot_sizes, n_previous_shards, n_shards
):
    assignments = rebalance_slots(
        slot_sizes,
        n_shards,
        rebalance_slots(slot_sizes[::-1], n_previous_shards, None, 0),
        0,
    )
    shard_sizes = [
        sum(
            size
            for size, assigned_shard in zip(slot_sizes, assignments)
            if assigned_shard == shard
        )
        for shard in range(n_shards)
    ]
    assert sum(shard_sizes) == sum(slot_sizes) and max(shard_sizes) - min(
        shard_sizes
    ) <= max(slot_sizes)


def test_manifest_positions_are_contiguous_with_edge_case_rows(spark, out, as_if_large):
    docs = make_documents(spark, ROWS + EDGE_CASE_ROWS)
    shard_map = plan_shards(docs, out, 4)
    manifest = build_shard_manifest(docs, shard_map).collect()
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in ROWS + EDGE_CASE_ROWS
    ]
    assert Counter(row[:3] for row in manifest) == Counter(
        (n, len(text) + 1, zlib.crc32(text)) for n, text in encoded
    )
    for shard, n_rows in Counter(row.shard for row in manifest).items():
        assert sorted(row.position for row in manifest if row.shard == shard) == list(
            range(n_rows)
        )
    assert preserves_extra_columns(assign_shards(docs, shard_map))


def test_duplicates_share_a_shard_unless_they_cause_skew(spark, out):
    hot_text = generate_text(-1, 30)
    docs = make_documents(spark, ROWS + [(n, hot_text) for n in range(1000, 1500)])
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for text, shard in collect_sorted_rows(
        assign_shards(docs, plan_shards(docs, out, 8)), "text", "shard"
    ):
        shard_sizes[shard] += len(text) + 1
        shards_by_text[text].add(shard)
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        hot_text
    ]


def test_rebalancing_starts_from_latest_complete_version(spark, out):
    docs = make_documents(spark, ROWS).select("doc_id", "text")
    initial_map = plan_shards(docs, f"{out}/map", 4)
    Path(out, "map", "version=2").mkdir()
    rebalanced_map = plan_shards(docs, f"{out}/map", 5)
    assert (
        load_shard_map(spark, f"{out}/map", 1),
        load_shard_map(spark, f"{out}/map"),
    ) == (initial_map, rebalanced_map)
    write_shards(docs, rebalanced_map, f"{out}/shards")
    initial_assignments = collect_sorted_rows(
        assign_shards(docs, initial_map), "doc_id", "shard"
    )
    moved_rows = set(read_parquet_rows(f"{out}/shards", "doc_id", "shard")) - set(
        initial_assignments
    )
    assert (
        rebalanced_map.version == 3
        and 50 < sum(shard == 4 for _, shard in moved_rows) <= len(moved_rows) < 250
    )


def test_empty_table_produces_uniform_shard_map(spark, out):
    docs = make_documents(spark, [])
    shard_map = plan_shards(docs, out, 8)
    assert (
        set(Counter(shard_map.shard_of_slot).values()) == {512}
        and build_shard_manifest(docs, shard_map).isEmpty()
    )
