"""Time-windowed nearest-neighbor search over a bounded block of points within a single task.

Points are rows of x, y, z and minute. Targets are split into *groups*, each spanning no more time than a
query's window. The window therefore contains a group's earliest or latest target, or misses the group entirely.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class _KDTreeLevel(NamedTuple):
    """Per-node arrays: bounding box, earliest and latest target, split axis and value, and left child index."""

    low: np.ndarray
    high: np.ndarray
    earliest: np.ndarray
    latest: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    first_half: np.ndarray


def _build_kd_tree_levels(
    targets: np.ndarray, starts: np.ndarray
) -> Iterator[_KDTreeLevel]:
    """Yield k-d tree levels, splitting each node at the median of its widest axis until it has one target."""
    order = indices = np.arange(len(targets))
    while True:
        sizes, points = np.diff(starts, append=len(targets)), targets[order]
        low, high = (
            ufunc.reduceat(points[:, :3], starts) for ufunc in (np.minimum, np.maximum)
        )
        time_keys = points[:, 3].astype(np.int64) * len(targets) + order
        earliest, latest = (
            ufunc.reduceat(time_keys, starts) % len(targets)
            for ufunc in (np.minimum, np.maximum)
        )
        axis = (high - low).argmax(axis=1)
        node_idx = np.repeat(np.arange(len(starts)), sizes)
        order = order[np.lexsort((points[indices, axis[node_idx]], node_idx))]
        midpoints = starts + sizes // 2
        child_starts = np.union1d(starts, midpoints)
        yield _KDTreeLevel(
            low,
            high,
            earliest,
            latest,
            axis,
            targets[order[midpoints], axis],
            np.searchsorted(child_starts, starts),
        )
        if len(child_starts) == len(starts):
            return
        starts = child_starts


def find_nearest_in_groups(
    queries: np.ndarray,
    group_ids: np.ndarray,
    targets: np.ndarray,
    starts: np.ndarray,
    reach: float,
    minutes: int,
) -> np.ndarray:
    """Return the index of each query's nearest target in its group within ``reach`` and ``minutes``, or -1.

    The first pass descends only into the child containing the query point, which finds a close candidate
    cheaply. The second pass visits every node that could still contain a closer one.
    """
    levels = list(_build_kd_tree_levels(targets, starts))
    best_dist_sq = np.full(len(queries), np.nextafter(reach**2, np.inf))
    nearest = np.full(len(queries), -1)
    for is_exhaustive in (False, True):
        query_idx = np.arange(len(queries))
        nodes = group_ids
        for level in levels:
            points = queries.take(query_idx, axis=0)
            earliest = level.earliest[nodes]
            latest = level.latest[nodes]
            candidates = np.where(
                targets[earliest, 3] >= points[:, 3] - minutes, earliest, latest
            )
            delta = targets.take(candidates, axis=0) - points
            in_window = np.abs(delta[:, 3]) <= minutes
            dist_sq = np.where(
                in_window, np.einsum("ij,ij->i", delta[:, :3], delta[:, :3]), np.inf
            )
            np.minimum.at(best_dist_sq, query_idx, dist_sq)
            is_best = dist_sq == best_dist_sq[query_idx]
            nearest[query_idx[is_best]] = candidates[is_best]

            active = in_window & (earliest != latest)
            if is_exhaustive:
                delta = (
                    np.clip(
                        points[:, :3],
                        level.low.take(nodes, axis=0),
                        level.high.take(nodes, axis=0),
                    )
                    - points[:, :3]
                )
                active &= np.einsum("ij,ij->i", delta, delta) < best_dist_sq[query_idx]
                query_idx = np.repeat(query_idx[active], 2)
                nodes = (level.first_half[nodes[active], None] + [0, 1]).ravel()
            else:
                query_idx = query_idx[active]
                nodes = nodes[active]
                nodes = level.first_half[nodes] + (
                    queries[query_idx, level.axis[nodes]] >= level.cut[nodes]
                )
    return nearest
