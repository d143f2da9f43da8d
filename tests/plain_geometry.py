"""Brute-force reference geometry for validating the grid-based spatial joins."""

import math
from itertools import pairwise

Point = tuple[float, float]


def get_rings(feature: dict) -> list[list[Point]]:
    return [
        [(vertex["x"], vertex["y"]) for vertex in ring]
        for ring in feature["rings"] or []
    ]


def get_edges(rings: list[list[Point]]) -> list[tuple[Point, Point]]:
    return [(a, b) for ring in rings for a, b in pairwise([*ring, ring[0]]) if a != b]


def signed_area(ring: list[Point]) -> float:
    """Return the signed area of a ring, positive if it is counter-clockwise."""
    base_y = ring[0][1]
    return (
        sum(
            (ax - bx) * (ay + by - 2 * base_y)
            for (ax, ay), (bx, by) in get_edges([ring])
        )
        / 2
    )


def contains(rings: list[list[Point]], x: float, y: float) -> bool:
    """Run a point-in-polygon test by casting a ray north. Boundary points count as outside."""
    inside = False
    for (ax, ay), (bx, by) in get_edges(rings):
        cross_product = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        if (
            cross_product == 0
            and min(ax, bx) <= x <= max(ax, bx)
            and min(ay, by) <= y <= max(ay, by)
        ):
            return False
        inside ^= (ax > x) != (bx > x) and (cross_product < 0) == (bx > ax)
    return inside


def distance_to_boundary(rings: list[list[Point]], x: float, y: float) -> float:
    def distance_to_edge(a: Point, b: Point) -> float:
        projection = (
            (x - a[0]) * (b[0] - a[0]) + (y - a[1]) * (b[1] - a[1])
        ) / math.dist(a, b) ** 2
        projection = min(1, max(0, projection))
        return math.dist(
            (x, y),
            (a[0] + projection * (b[0] - a[0]), a[1] + projection * (b[1] - a[1])),
        )

    return min(distance_to_edge(a, b) for a, b in get_edges(rings))


def get_valid_shapes(shapes: list[dict]) -> list[tuple[str, list[list[Point]]]]:
    candidates = (
        (feature["geoid_upper"] or feature.get("geoid_lower"), get_rings(feature))
        for feature in shapes
    )
    return [(geoid, rings) for geoid, rings in candidates if geoid and rings]


def find_nearest_county(shapes: list[dict], x: float, y: float) -> str:
    counties = get_valid_shapes(shapes)
    if containing_geoids := [
        geoid for geoid, rings in counties if contains(rings, x, y)
    ]:
        return min(containing_geoids)
    distances = [
        (distance_to_boundary(rings, x, y), geoid) for geoid, rings in counties
    ]
    return min(
        geoid for distance, geoid in distances if distance <= min(distances)[0] + 1e-9
    )
