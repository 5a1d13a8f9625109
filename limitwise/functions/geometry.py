"""Line and polygon geometry as Spark Column expressions.

Lines are `array<struct<lon:double,lat:double>>`; polygons are arrays of
rings (first ring outer, later rings holes, rings closed). All work runs in
Spark's higher-order functions, so it is JVM-side and per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOUNDARY_EPS = 1e-12


def vertex(lon: Column, lat: Column) -> Column:
    return F.struct(lon.alias("lon"), lat.alias("lat"))


def is_empty_line(geom: Column) -> Column:
    """NULL or without vertices."""
    return geom.isNull() | (F.size(geom) < 1)


def line_point(geom: Column) -> Column:
    """A point lying on the line, chosen from the line alone.

    Two vertices: the midpoint of the single edge. Otherwise the middle
    vertex (for one vertex, that vertex). NULL or empty lines give NULL.
    """
    n = F.size(geom)
    first = F.get(geom, 0)
    second = F.get(geom, 1)
    mid_edge = vertex((first["lon"] + second["lon"]) / 2.0, (first["lat"] + second["lat"]) / 2.0)
    middle = F.get(geom, F.floor((n - 1) / 2).cast("int"))
    return F.when(is_empty_line(geom), F.lit(None)).when(n == 2, mid_edge).otherwise(
        vertex(middle["lon"], middle["lat"])
    )


def edges(points: Column, x: str = "lon", y: str = "lat") -> Column:
    """Consecutive vertex pairs as structs (ax, ay, bx, by).

    A single vertex gives one zero-length edge, so distances to it still work;
    an empty or NULL array gives an empty array / NULL.
    """
    n = F.size(points)
    pts = F.when(n == 1, F.concat(points, points)).otherwise(points)
    m = F.greatest(F.size(pts) - 1, F.lit(0))
    return F.zip_with(
        F.slice(pts, 1, m),
        F.slice(pts, 2, m),
        lambda a, b: F.struct(a[x].alias("ax"), a[y].alias("ay"), b[x].alias("bx"), b[y].alias("by")),
    )


def segment_distance(e: Column, px: Column, py: Column) -> Column:
    """Distance from point p to the edge e (struct ax, ay, bx, by), planar."""
    dx = e["bx"] - e["ax"]
    dy = e["by"] - e["ay"]
    len2 = dx * dx + dy * dy
    t = ((px - e["ax"]) * dx + (py - e["ay"]) * dy) / len2
    t = F.when(t < 0, F.lit(0.0)).when(t > 1, F.lit(1.0)).otherwise(t)
    qx = F.when(len2 > 0, e["ax"] + t * dx).otherwise(e["ax"])
    qy = F.when(len2 > 0, e["ay"] + t * dy).otherwise(e["ay"])
    return F.sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy))


def min_edge_distance(edge_array: Column, px: Column, py: Column) -> Column:
    """Smallest distance from p to any edge of the array; NULL when there is none."""
    return F.array_min(F.transform(edge_array, lambda e: segment_distance(e, px, py)))


def ring_crossings(ring_edges: Column, px: Column, py: Column) -> Column:
    """Number of edges of a ring a ray from p towards +x crosses."""

    def crosses(e: Column) -> Column:
        straddles = (e["ay"] > py) != (e["by"] > py)
        x_at = (e["bx"] - e["ax"]) * (py - e["ay"]) / (e["by"] - e["ay"]) + e["ax"]
        return F.when(straddles & (px < x_at), F.lit(1)).otherwise(F.lit(0))

    return F.aggregate(ring_edges, F.lit(0), lambda acc, e: acc + crosses(e))


def on_ring(ring_edges: Column, px: Column, py: Column) -> Column:
    """True when p lies on an edge of the ring."""

    def on_edge(e: Column) -> Column:
        cross = (e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"])
        within_x = (px >= F.least(e["ax"], e["bx"])) & (px <= F.greatest(e["ax"], e["bx"]))
        within_y = (py >= F.least(e["ay"], e["by"])) & (py <= F.greatest(e["ay"], e["by"]))
        return (F.abs(cross) <= BOUNDARY_EPS) & within_x & within_y

    return F.exists(ring_edges, on_edge)


def inside_or_on(ring_edges: Column, px: Column, py: Column) -> Column:
    return ((ring_crossings(ring_edges, px, py) % 2) == 1) | on_ring(ring_edges, px, py)


def strictly_inside(outer_edges: Column, hole_edges: Column, px: Column, py: Column) -> Column:
    """True when p is strictly inside the outer ring and not inside or on any hole.

    Takes the rings as precomputed edge arrays (see `polygon_ring_edges`);
    points on any ring are outside.
    """
    in_outer = ((ring_crossings(outer_edges, px, py) % 2) == 1) & ~on_ring(outer_edges, px, py)
    return in_outer & F.forall(hole_edges, lambda h: ~inside_or_on(h, px, py))


def polygon_ring_edges(polygon: Column) -> tuple[Column, Column]:
    """(outer ring edges, array of hole edge arrays) of a lon/lat polygon."""
    outer = edges(F.get(polygon, 0))
    holes = F.transform(F.slice(polygon, 2, F.greatest(F.size(polygon) - 1, F.lit(0))), lambda r: edges(r))
    return outer, holes


def polygon_edges(polygon_xy: Column) -> Column:
    """All edges of all rings of a projected polygon (rings of struct x, y)."""
    return F.flatten(F.transform(polygon_xy, lambda ring: edges(ring, "x", "y")))


def snap_line(geom: Column, grid_deg: float) -> Column:
    """Round every vertex to the nearest multiple of the grid, halves to even."""
    scale = float(round(1.0 / grid_deg))
    return F.transform(
        geom,
        lambda v: vertex(F.rint(v["lon"] * scale) / scale, F.rint(v["lat"] * scale) / scale),
    )


def merge_repeats(geom: Column) -> Column:
    """Drop vertices equal to their predecessor."""
    return F.filter(
        geom,
        lambda v, i: (i == 0) | (v != F.get(geom, i - 1)),
    )


def is_degenerate(geom: Column, grid_deg: float) -> Column:
    """NULL, empty, or fewer than two distinct vertices after snapping."""
    return F.when(is_empty_line(geom), F.lit(True)).otherwise(
        F.size(F.array_distinct(snap_line(geom, grid_deg))) < 2
    )


def line_bounds(geom: Column) -> tuple[Column, Column, Column, Column]:
    """Per-row min lon, max lon, min lat, max lat over the vertices (NULL if none)."""
    lons = F.transform(geom, lambda v: v["lon"])
    lats = F.transform(geom, lambda v: v["lat"])
    return F.array_min(lons), F.array_max(lons), F.array_min(lats), F.array_max(lats)
