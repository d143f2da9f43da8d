"""Convex hulls of growing sets of grid cells."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    collect_set,
    explode,
    expr,
    lead,
    sort_array,
    struct,
)


def _envelope_areas(
    group_ids: np.ndarray, y: np.ndarray, x: np.ndarray, n_groups: int
) -> np.ndarray:
    """Integrate the upper concave envelope of x over y for each group of points, sorted by ascending y.

    Each iteration drops the points on or below the chord between their two neighbors, vectorized across groups.
    """
    while True:
        dy = np.diff(y)
        dx = np.diff(x)
        same_group = np.diff(group_ids) == 0
        drop_idx = 1 + np.flatnonzero(
            same_group[:-1] & same_group[1:] & (dx[:-1] * dy[1:] <= dx[1:] * dy[:-1])
        )
        if not len(drop_idx):
            return np.bincount(
                group_ids[1:], same_group * dy * (x[:-1] + x[1:]) / 2, n_groups
            )
        group_ids, y, x = (np.delete(values, drop_idx) for values in (group_ids, y, x))


def _hull_areas(spans: pa.Array) -> pa.Array:
    group_ids = spans.value_parent_indices().to_numpy()
    y, west, east = (
        column.to_numpy().astype(np.int64) for column in spans.flatten().flatten()
    )
    return pa.array(
        _envelope_areas(group_ids, y, east, len(spans))
        + _envelope_areas(group_ids, y, -west, len(spans))
    )


def compute_hull_areas(new_cells: DataFrame) -> DataFrame:
    """Return the convex hull area, ``hull_cells``, for each ``event`` and ``date`` on which the hull may grow.

    The input must contain each cell once, on its first date. A hull depends only on the event's west and east
    extent on each grid line, so each event and date reduces to one row with at most one span per grid line.
    """
    event_dates = new_cells.groupBy("event").agg(
        sort_array(collect_set("date")).alias("dates")
    )
    window = Window.partitionBy("event", "y").orderBy("date")
    spans = (
        new_cells.selectExpr(
            "event", "date", "cell_x", "explode(array(cell_y, cell_y + 1)) AS y"
        )
        .groupBy("event", "y", "date")
        .agg(F.min("cell_x").alias("west"), (F.max("cell_x") + 1).alias("east"))
        .withColumn(
            "span",
            struct(
                "y",
                F.min("west").over(window).alias("west"),
                F.max("east").over(window).alias("east"),
            ),
        )
        .withColumn("until", lead("date").over(window))
    )
    effective_dates = expr(
        "filter(dates, day -> day >= date AND (until IS NULL OR day < until))"
    )
    daily_spans = spans.join(event_dates, "event").select(
        "event", explode(effective_dates).alias("date"), "span"
    )
    span_arrays = daily_spans.groupBy("event", "date").agg(
        sort_array(collect_list("span")).alias("spans")
    )
    return span_arrays.select(
        "event", "date", arrow_udf(_hull_areas, "double")("spans").alias("hull_cells")
    )
