"""Inverse distance weighted interpolation from the nearest same-day county forecasts."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cindergrid.functions.geometry import EARTH_RADIUS_KM
from cindergrid.operators.joins import apply_salted_cogroup
from cindergrid.sources.scratch import materialize

N_NEAREST = 3

# Clamp distances to this minimum so that a forecast exactly at the position has a finite weight.
MIN_DISTANCE_KM = 0.001

# Positions in the same tile share a list of candidate sites. TILE_RADIUS bounds the distance from a position
# to its tile's center on the unit sphere.
TILE_DEGREES = 0.5
TILE_RADIUS = np.radians(TILE_DEGREES) * 0.75

# Maximum number of distances held in memory at once.
MAX_MATRIX_ENTRIES = 4_000_000


def _unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )


def _haversine_km(
    lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray
) -> np.ndarray:
    sin_half_dlat = np.sin(np.radians(lat2 - lat1) / 2)
    sin_half_dlon = np.sin(np.radians(lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat**2
        + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(haversine, 0, 1)))


def _tile_centers(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Return tile centers encoded as ``lat + 1j * lon`` so that NumPy can sort and deduplicate them."""
    return (
        np.floor(lat / TILE_DEGREES) + 0.5 + 1j * (np.floor(lon / TILE_DEGREES) + 0.5)
    ) * TILE_DEGREES


def _find_nearest_sites(
    lat: np.ndarray, lon: np.ndarray, site_lat: np.ndarray, site_lon: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of and distances to each position's nearest sites, breaking ties by lowest index.

    By the triangle inequality, a site can be among a position's k nearest only if its distance from the tile's
    center is at most the center's k-th nearest distance plus twice the tile radius.
    """
    k = min(N_NEAREST, len(site_lat))
    tiles, point_tile_idx = np.unique(_tile_centers(lat, lon), return_inverse=True)
    cosines = np.einsum(
        "ti,si->ts",
        _unit_vectors(tiles.real, tiles.imag),
        _unit_vectors(site_lat, site_lon),
    )
    search_radius = (
        np.arccos(np.clip(np.partition(cosines, -k, axis=1)[:, -k], -1, 1))
        + 2 * TILE_RADIUS
    )
    tile_idx, site_idx = np.nonzero(
        cosines
        >= np.where(search_radius < np.pi, np.cos(search_radius), -np.inf)[:, None]
    )

    offset_in_tile = np.arange(len(tile_idx)) - np.searchsorted(tile_idx, tile_idx)
    tile_candidates = np.full((len(tiles), offset_in_tile.max() + 1), -1)
    tile_candidates[tile_idx, offset_in_tile] = site_idx
    sites = tile_candidates[point_tile_idx]
    dist_km = np.where(
        sites < 0,
        np.inf,
        _haversine_km(lat[:, None], lon[:, None], site_lat[sites], site_lon[sites]),
    )
    nearest_idx = np.argsort(dist_km, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(sites, nearest_idx, axis=1), np.take_along_axis(
        dist_km, nearest_idx, axis=1
    )


def interpolate(
    positions: DataFrame, sites: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``nearest_geoid`` and each column's inverse-square-distance weighted mean over the three nearest sites.

    ``positions`` has ``date``, ``latitude`` and ``longitude``. ``sites`` has ``lat`` and ``lon``, with at most one
    row per ``date`` and ``geoid``, so the number of counties bounds the lookup side of each cogroup.
    """

    def interpolate_group(points: pa.Table, day_sites: pa.Table) -> pa.Table:
        if not (points.num_rows and day_sites.num_rows):
            for name, dtype in {
                "nearest_geoid": pa.int64(),
                **dict.fromkeys(columns, pa.float64()),
            }.items():
                points = points.append_column(name, pa.nulls(points.num_rows, dtype))
            return points
        day_sites = day_sites.sort_by("geoid")
        site_cols = {
            name: day_sites[name].to_numpy()
            for name in ("geoid", "lat", "lon", *columns)
        }
        points = points.take(
            np.argsort(
                _tile_centers(
                    points["latitude"].to_numpy(), points["longitude"].to_numpy()
                )
            )
        )
        batches = []
        for batch in points.to_batches(
            max(1, MAX_MATRIX_ENTRIES // day_sites.num_rows)
        ):
            lat = batch["latitude"].to_numpy()
            lon = batch["longitude"].to_numpy()
            nearest, dist_km = _find_nearest_sites(
                lat, lon, site_cols["lat"], site_cols["lon"]
            )
            batch = batch.append_column(
                "nearest_geoid", pa.array(site_cols["geoid"][nearest[:, 0]])
            )
            for name in columns:
                mean = np.average(
                    site_cols[name][nearest],
                    axis=1,
                    weights=np.maximum(dist_km, MIN_DISTANCE_KM) ** -2,
                )
                batch = batch.append_column(name, pa.array(mean))
            batches.append(batch)
        return pa.Table.from_batches(batches)

    positions = materialize(
        positions.select("date", "latitude", "longitude"), "positions"
    )
    estimates_ddl = ", ".join(f"{name} double" for name in columns)
    schema = f"{positions.schema.toDDL()}, nearest_geoid bigint, {estimates_ddl}"
    return apply_salted_cogroup(
        positions,
        sites.select("date", "geoid", "lat", "lon", *columns),
        "date",
        interpolate_group,
        schema,
    )
