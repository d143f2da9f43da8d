"""Find the separate ignitions of fire events and the dates on which they merged.

Within a spatiotemporal block, each node points to its smallest linked node. Following these pointers leads to a
root with no smaller neighbor, whose ID identifies the *basin*. A node is already connected to its basin on its
own day, so only *contacts* can cause merges: links between different basins, and nodes assigned to a basin in
several blocks. These few contacts are shuffled out of their blocks and replayed in date order. If an event is too
large for one task, its date range is bisected until each range fits.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from cindergrid.execution import broadcast_if_small
from cindergrid.operators.components import connected_components, label_components
from cindergrid.operators.events import (
    AXIS_BITS,
    group_nodes_by_block,
    node_id,
    find_node_links,
)
from cindergrid.operators.joins import skewed_join
from cindergrid.settings import TASK_ROWS
from cindergrid.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

BASIN_NODES_SCHEMA = "node bigint, basin bigint, shared boolean, n_fires bigint, geoid bigint, other_basin bigint"
MERGES_SCHEMA = "basin bigint, day int, into bigint"


def _day(node: str) -> Column:
    return shiftright(node, 2 * AXIS_BITS).cast("int")


def _assign_block_basins(block: pa.Table) -> pa.Table:
    """Assign a ``basin`` to each node in a block and return the nodes needed downstream.

    These are the ``shared`` nodes and the nodes from each basin's first day. Only the latter carry ``n_fires``,
    and only in their home block. Additional rows record the node where a basin first touches an ``other_basin``.
    """
    block = block.sort_by("node")
    nodes = block["node"].to_numpy()
    src, dst = find_node_links(nodes)
    node_idx = np.arange(len(nodes))
    parent = np.arange(len(nodes))
    np.minimum.at(parent, dst, src)
    basin = label_components(len(nodes), node_idx, parent)
    days = nodes >> 2 * AXIS_BITS

    counted = block["at_home"].to_numpy() & (days == days[basin])
    members = block.select(["node", "shared", "geoid"]).append_column(
        "basin", pa.array(nodes[basin])
    )
    members = members.append_column(
        "n_fires", pa.array(block["n_fires"].to_numpy(), mask=~counted)
    )

    cross_links = np.flatnonzero(basin[src] != basin[dst])
    cross_links = cross_links[np.argsort(dst[cross_links])]
    _, first_idx = np.unique(
        basin[src[cross_links]] * len(nodes) + basin[dst[cross_links]],
        return_index=True,
    )
    src = src[cross_links[first_idx]]
    dst = dst[cross_links[first_idx]]
    contacts = pa.table(
        {
            "node": nodes[dst],
            "basin": nodes[basin[dst]],
            "other_basin": nodes[basin[src]],
        }
    )
    return pa.concat_tables(
        [members.filter(counted | block["shared"].to_numpy()), contacts],
        promote_options="default",
    )


def _find_basin_contacts(basin_nodes: DataFrame) -> DataFrame:
    """Return the first ``day`` basins ``a`` and ``b`` touch, within a block or through a node shared by blocks."""
    intra_block = basin_nodes.filter("other_basin IS NOT NULL").selectExpr(
        "other_basin AS a", "basin AS b", "node"
    )
    shared_nodes = (
        basin_nodes.filter("shared")
        .groupBy("node")
        .agg(collect_set("basin").alias("basins"))
    )
    cross_block = shared_nodes.selectExpr(
        "array_min(basins) AS a", "explode(basins) AS b", "node"
    ).filter("a != b")
    return (
        intra_block.unionByName(cross_block)
        .groupBy("a", "b")
        .agg(F.min(_day("node")).alias("day"))
    )


def _replay(contacts: pa.Table) -> pa.Table:
    """Replay contacts in date order, returning each merged basin's merge ``day`` and the basin it merged ``into``."""
    basins, endpoints = np.unique(
        np.concatenate([contacts["a"], contacts["b"]]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    days = contacts["day"].to_numpy()
    basin_idx = np.arange(len(basins))
    labels = basin_idx
    merged_into = basin_idx.copy()
    merged_on = np.zeros(len(basins), np.int32)
    for day in np.unique(days):
        labels = label_components(len(basins), *labels[endpoints[:, days == day]])[
            labels
        ]
        newly_merged = (merged_into == basin_idx) & (labels != basin_idx)
        merged_into[newly_merged], merged_on[newly_merged] = labels[newly_merged], day
    return pa.table(
        {"basin": basins, "day": merged_on, "into": basins[merged_into]}
    ).filter(merged_into != basin_idx)


def _find_merges_by_bisection(contacts: DataFrame) -> DataFrame:
    """Compute the same merges as ``_replay`` for any number of contacts by bisecting the date range.

    The later half depends only on the connected component labels of the earlier half. Relabeling also drops
    contacts between basins that have already merged.
    """
    normalized = contacts.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "day"
    )
    earliest = normalized.groupBy("a", "b").agg(F.min("day").alias("day"))
    contacts, metrics = materialize_with_metrics(
        earliest, "day-range", n=count("*"), first=F.min("day"), last=F.max("day")
    )
    if metrics["n"] <= TASK_ROWS.get(contacts.sparkSession):
        return (
            contacts.withColumn("task", lit(0))
            .groupBy("task")
            .applyInArrow(_replay, MERGES_SCHEMA)
        )
    if metrics["first"] == metrics["last"]:
        merged = connected_components(contacts).filter("node != component")
        return merged.select("node", lit(metrics["first"]), "component").toDF(
            "basin", "day", "into"
        )

    is_early = col("day") <= (metrics["first"] + metrics["last"]) // 2
    early = contacts.filter(is_early)
    late = contacts.filter(~is_early)
    labels = materialize(connected_components(early), "early-names")
    for endpoint in ("a", "b"):
        nodes = (
            contacts.filter(~is_early)
            .select(col(endpoint).alias("node"))
            .distinct()
            .join(labels, "node", "left")
        )
        mapping = nodes.selectExpr(
            f"node AS {endpoint}", "coalesce(component, node) AS name"
        )
        late = (
            skewed_join(late, metrics["n"], mapping, [endpoint])
            .drop(endpoint)
            .withColumnRenamed("name", endpoint)
        )
    return materialize(
        _find_merges_by_bisection(early).unionByName(_find_merges_by_bisection(late)),
        "range-merges",
    )


def _merges(contacts: DataFrame) -> DataFrame:
    """Compute basin merges from first contacts, batching small events into tasks and bisecting large ones."""
    contacts, n_contacts = materialize_with_count(contacts, "basin-contacts")
    task_rows = TASK_ROWS.get(contacts.sparkSession)
    events = connected_components(contacts).toDF("a", "event")
    contacts = materialize(
        skewed_join(contacts, n_contacts, events, ["a"]), "event-contacts"
    )
    large_events = contacts.groupBy("event").count().filter(col("count") > task_rows)
    large_events, n_large = materialize_with_count(large_events, "large-events")
    large_events = broadcast_if_small(large_events, n_large)

    task_id = pmod(xxhash64("event"), lit(math.ceil((n_contacts + 1) / task_rows)))
    small_event_contacts = contacts.join(large_events, "event", "left_anti").withColumn(
        "task", task_id
    )
    merges = small_event_contacts.groupBy("task").applyInArrow(_replay, MERGES_SCHEMA)
    return (
        merges.unionByName(
            _find_merges_by_bisection(contacts.join(large_events, "event", "left_semi"))
        )
        if n_large
        else merges
    )


def find_ignitions(fires: DataFrame) -> DataFrame:
    """Return one row per ignition: a group of linked same-day fires that touches no earlier fire.

    Each row has the group's minimum node ID as ``ignition``, its ``n_first_fires`` and its minimum ``geoid``. If it
    later merges with an older fire, ``merged_on`` is the date and ``into`` is that fire's node ID as of that date.
    """
    nodes = fires.groupBy(node_id().alias("node")).agg(
        count("*").alias("n_fires"), F.min("geoid").alias("geoid")
    )
    basin_nodes = materialize(
        group_nodes_by_block(nodes).applyInArrow(
            _assign_block_basins, BASIN_NODES_SCHEMA
        ),
        "basins",
    )
    merges = materialize(_merges(_find_basin_contacts(basin_nodes)), "basin-merges")

    # A basin that merges on its first day belongs to either a same-day ignition or an older fire.
    same_day_merges = merges.filter(col("day") == _day("basin"))
    first_day_nodes = basin_nodes.filter("n_fires IS NOT NULL").join(
        same_day_merges, "basin", "left"
    )
    return (
        first_day_nodes.withColumn("ignition", coalesce("into", "basin"))
        .filter(_day("ignition") == _day("node"))
        .groupBy("ignition")
        .agg(F.sum("n_fires").alias("n_first_fires"), F.min("geoid").alias("geoid"))
        .join(
            merges.selectExpr(
                "basin AS ignition", "date_from_unix_date(day) AS merged_on", "`into`"
            ),
            "ignition",
            "left",
        )
    )
