"""Breadth-first propagation of daily values across the county adjacency graph.

Dates are independent, and each has at most one value per county. Each task therefore receives a few
dates and the full graph and runs all iterations locally, avoiding a distributed join per iteration.
"""

from collections.abc import Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, floor, unix_date

from cindergrid.sources.scratch import materialize

DAYS_PER_TASK = 8

FillRule = Literal["min", "mean"]


def _propagate_values(
    values: np.ndarray, dst: np.ndarray, src: np.ndarray, rule: FillRule
) -> np.ndarray:
    """Fill NaNs in place along edges from ``src`` to ``dst``. Return each node's fill step, or -1 if unreachable."""
    steps = np.where(np.isnan(values), -1, 0).astype(np.int32)
    step = 0
    while True:
        is_unfilled = steps[dst] < 0
        dst, src = dst[is_unfilled], src[is_unfilled]
        is_frontier = steps[src] >= 0
        if not is_frontier.any():
            return steps
        frontier, group_starts, n_sources = np.unique(
            dst[is_frontier], return_index=True, return_counts=True
        )
        neighbor_values = values[src[is_frontier]]
        if rule == "min":
            values[frontier] = np.minimum.reduceat(neighbor_values, group_starts)
        else:
            values[frontier] = (
                np.add.reduceat(neighbor_values, group_starts) / n_sources
            )
        step += 1
        steps[frontier] = step


def fill_from_neighbors(
    known_values: DataFrame,
    neighbors: DataFrame,
    columns: Sequence[str],
    rule: FillRule,
) -> DataFrame:
    """Iteratively impute missing county values with the minimum or mean of non-null neighbors.

    ``known_values`` must be unique on ``date`` and ``geoid``. Returns one row per input date and
    ``geoid`` in ``neighbors``, with each column as a double. ``<column>_step`` is the iteration that
    filled the value: 0 for input values, null if no known value is reachable.
    """

    def fill_batch(batch: pa.Table, edges: pa.Table) -> pa.Table:
        edges = edges.sort_by([("geoid", "ascending"), ("neighbor_geoid", "ascending")])
        counties, dst = np.unique(edges["geoid"].to_numpy(), return_inverse=True)
        src = np.searchsorted(counties, edges["neighbor_geoid"].to_numpy())
        dates, date_idx = np.unique(batch["date"].to_numpy(), return_inverse=True)

        # Build one flat graph with a disjoint copy of the adjacency graph for each date.
        offsets = np.arange(len(dates))[:, None] * len(counties)
        dst = (offsets + dst).ravel()
        src = (offsets + src).ravel()
        geoids = batch["geoid"].to_numpy()
        in_graph = np.isin(geoids, counties)
        node_idx = (date_idx * len(counties) + np.searchsorted(counties, geoids))[
            in_graph
        ]

        result = {
            "date": np.repeat(dates, len(counties)),
            "geoid": np.tile(counties, len(dates)),
        }
        for name in columns:
            values = np.full(len(dates) * len(counties), np.nan)
            values[node_idx] = batch[name].to_numpy()[in_graph]
            steps = _propagate_values(values, dst, src, rule)
            result[name], result[f"{name}_step"] = pa.array(
                values, mask=steps < 0
            ), pa.array(steps, mask=steps < 0)
        return pa.table(result)

    period = floor(unix_date("date") / DAYS_PER_TASK).alias("period")
    daily_values = materialize(
        known_values.select(period, "date", "geoid", *columns), "known-values"
    )
    edges_by_period = neighbors.withColumn(
        "periods", daily_values.agg(collect_set("period")).scalar()
    ).select(explode("periods").alias("period"), "geoid", "neighbor_geoid")
    schema = ", ".join(
        [
            "date date",
            "geoid bigint",
            *(f"{name} double, {name}_step int" for name in columns),
        ]
    )
    return (
        daily_values.groupBy("period")
        .cogroup(edges_by_period.groupBy("period"))
        .applyInArrow(fill_batch, schema)
    )
