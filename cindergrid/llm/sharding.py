"""Hash sharding with a fixed number of virtual slots.

A document's text hashes to one of thousands of slots, so duplicates share a shard. A small, versioned map
assigns each slot to a shard. Rebalancing updates the map, and only documents in reassigned slots move.

A hot slot that would skew its shard, such as one with many duplicates, is marked as ``spread``: its documents
are salted with their id and rehashed across all slots. Only rows with the same id and text can never be
separated. No Python runs on executors.
"""

import heapq
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    crc32,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from cindergrid.llm.rows import complex_literal
from cindergrid.operators.ordered import with_preceding_count
from cindergrid.sources.files import exists, is_write_complete, list_folder_names
from cindergrid.sources.scratch import materialize

N_SLOTS = 4096

# A slot is salted when it exceeds this fraction of the average shard size.
HOT_SLOT_THRESHOLD = 0.25

SHARD_MAP_SCHEMA = "struct<virtual_slot: int, shard: int, spread: boolean, n_bytes: bigint, n_shards: int>"


@dataclass(frozen=True)
class ShardMap:
    version: int
    n_shards: int
    shard_of_slot: tuple[int, ...]
    spread_slots: frozenset[int]


def record_size() -> Column:
    """Return the size of ``text`` in UTF-8 bytes (0 for null), plus one byte for a separator."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 1


def _virtual_slot(n_slots: int, spread_slots: frozenset[int]) -> Column:
    slot = pmod(xxhash64("text"), lit(n_slots))
    if spread_slots:
        slot = when(
            slot.isin(*spread_slots), pmod(xxhash64("doc_id", "text"), lit(n_slots))
        ).otherwise(slot)
    return slot.cast("int")


def _bytes_per_slot(
    docs: DataFrame, n_slots: int, spread_slots: frozenset[int]
) -> list[int]:
    totals = dict(
        docs.groupBy(_virtual_slot(n_slots, spread_slots))
        .agg(F.sum(record_size()))
        .collect()
    )
    return [totals.get(slot, 0) for slot in range(n_slots)]


def rebalance_slots(
    sizes: Sequence[int],
    n_shards: int,
    prev_assignment: Sequence[int] | None,
    tolerance: float,
) -> list[int]:
    """Assign each slot to a shard, preserving as much of ``prev_assignment`` as balance allows.

    Unassigned slots go to the least-loaded shard, largest first. Slots then move to the least-loaded shard
    until no shard exceeds it by more than ``tolerance`` times the average shard size, or no move helps. Empty
    slots cost nothing to move and are assigned round-robin, so future documents are distributed evenly.
    """
    slots_by_shard: list[list[int]] = [[] for _ in range(n_shards)]
    unassigned = []
    for slot in sorted(
        (slot for slot, size in enumerate(sizes) if size), key=lambda slot: -sizes[slot]
    ):
        (
            slots_by_shard[prev_assignment[slot]]
            if prev_assignment and prev_assignment[slot] < n_shards
            else unassigned
        ).append(slot)
    loads = sorted(
        [sum(sizes[slot] for slot in slots), shard]
        for shard, slots in enumerate(slots_by_shard)
    )
    for slot in unassigned:
        load, shard = loads[0]
        slots_by_shard[shard].append(slot)
        heapq.heapreplace(loads, [load + sizes[slot], shard])

    def try_move_slot() -> bool:
        target, *sources = sorted(loads)
        for source in reversed(sources):
            imbalance = source[0] - target[0]
            if imbalance <= max_imbalance:
                break
            slot = min(
                slots_by_shard[source[1]],
                key=lambda slot: abs(2 * sizes[slot] - imbalance),
            )
            if sizes[slot] < imbalance:
                slots_by_shard[source[1]].remove(slot)
                slots_by_shard[target[1]].append(slot)
                source[0] -= sizes[slot]
                target[0] += sizes[slot]
                return True
        return False

    max_imbalance = tolerance * sum(sizes) / n_shards
    while try_move_slot():
        pass
    assignment = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for slot in slots
    }
    return [assignment.get(slot, slot % n_shards) for slot in range(len(sizes))]


def _list_versions(spark: SparkSession, map_dir: str) -> list[int]:
    names = list_folder_names(spark, map_dir) if exists(spark, map_dir) else []
    return sorted(
        int(match[1])
        for name in names
        if (match := re.fullmatch(r"version=(\d+)", name))
    )


def load_shard_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> ShardMap | None:
    """Load a shard map version. By default, return the latest fully written version, or None if there is none."""
    if version is None:
        complete_versions = (
            candidate
            for candidate in _list_versions(spark, map_dir)[::-1]
            if is_write_complete(spark, f"{map_dir}/version={candidate}")
        )
        if (version := next(complete_versions, None)) is None:
            return None
    slots = sorted(spark.read.parquet(f"{map_dir}/version={version}").collect())
    spread_slots = frozenset(slot.virtual_slot for slot in slots if slot.spread)
    return ShardMap(
        version, slots[0].n_shards, tuple(slot.shard for slot in slots), spread_slots
    )


def plan_shards(
    docs: DataFrame,
    map_dir: str,
    n_shards: int,
    n_slots: int = N_SLOTS,
    tolerance: float = 0.01,
) -> ShardMap:
    """Compute slot sizes and write the next version of the shard map to ``map_dir``.

    The first version fixes the number of slots. Each later version rebalances the previous one for different
    documents or a new shard count. Only one row per slot is collected to the driver.
    """
    spark = docs.sparkSession
    prev_map = load_shard_map(spark, map_dir)
    n_slots, spread_slots = (
        (len(prev_map.shard_of_slot), prev_map.spread_slots)
        if prev_map
        else (n_slots, frozenset())
    )
    if not 0 < n_shards <= n_slots:
        raise ValueError(f"{n_slots} slots cannot fill {n_shards} shards")

    sizes = _bytes_per_slot(docs, n_slots, spread_slots)
    max_slot_bytes = HOT_SLOT_THRESHOLD * sum(sizes) / n_shards
    if (
        hot_slots := {slot for slot, size in enumerate(sizes) if size > max_slot_bytes}
        - spread_slots
    ):
        spread_slots |= hot_slots
        sizes = _bytes_per_slot(docs, n_slots, spread_slots)
    assignment = rebalance_slots(
        sizes, n_shards, prev_map and prev_map.shard_of_slot, tolerance
    )

    version = max(_list_versions(spark, map_dir), default=0) + 1
    rows = [
        {
            "virtual_slot": slot,
            "shard": shard,
            "spread": slot in spread_slots,
            "n_bytes": sizes[slot],
            "n_shards": n_shards,
        }
        for slot, shard in enumerate(assignment)
    ]
    map_df = spark.range(0, 1, 1, 1).select(
        inline(complex_literal(rows, f"array<{SHARD_MAP_SCHEMA}>"))
    )
    map_df.write.parquet(f"{map_dir}/version={version}")
    return ShardMap(version, n_shards, tuple(assignment), spread_slots)


def assign_shards(docs: DataFrame, shard_map: ShardMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` to every row, without a shuffle."""
    with_slots = docs.withColumn(
        "virtual_slot",
        _virtual_slot(len(shard_map.shard_of_slot), shard_map.spread_slots),
    )
    return with_slots.withColumn(
        "shard",
        get(complex_literal(shard_map.shard_of_slot, "array<int>"), "virtual_slot"),
    )


def write_shards(docs: DataFrame, shard_map: ShardMap, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Multiple tasks can write each shard in parallel."""
    sharded = assign_shards(docs, shard_map)
    sharded.repartitionByRange("shard", "virtual_slot", "doc_id").write.partitionBy(
        "shard"
    ).parquet(path)


def build_shard_manifest(docs: DataFrame, shard_map: ShardMap) -> DataFrame:
    """Return each row's size, checksum, slot, shard and ``position``.

    Positions are zero-based and contiguous within a shard, and define a deterministic pseudorandom order.
    """
    manifest = assign_shards(docs, shard_map).select(
        "doc_id",
        record_size().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        "virtual_slot",
        "shard",
        xxhash64("doc_id", "text").alias("shuffled"),
        monotonically_increasing_id().alias("row_no"),
    )
    with_positions = with_preceding_count(
        materialize(manifest, "manifest"), "position", ["shard"], ["shuffled", "row_no"]
    )
    return with_positions.drop("shuffled", "row_no")
