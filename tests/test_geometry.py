"""Geometry: projection, point in polygon, the bucketed distance join, simplification."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from limitwise.functions import geometry as geo
from limitwise.functions import utm
from limitwise.operators import density, layers
from limitwise.operators import features as feature_ops
from limitwise.operators import zones as zone_ops
from limitwise.plans.tables import Workspace
from limitwise.sources import feeds

LINE = "array<struct<lon:double,lat:double>>"
POLY = "array<array<struct<lon:double,lat:double>>>"


def test_utm_control_point(spark):
    # A published control point: 630084.31 E, 4833438.55 N in zone 17 (meridian -81).
    df = spark.createDataFrame([(-79.387138888, 43.642566667)], "lon double, lat double")
    row = utm.project_columns(df, "lon", "lat", F.lit(-81.0)).first()
    assert row.x == pytest.approx(630084.311, abs=2e-3)
    assert row.y == pytest.approx(4833438.549, abs=2e-3)


def _np_utm(lon, lat, meridian):
    """Independent numpy form of the same series, for checking the join logic."""
    e = utm.ECC
    phi = np.radians(lat)
    t = np.sinh(np.arctanh(np.sin(phi)) - e * np.arctanh(e * np.sin(phi)))
    lam = np.radians(lon - meridian)
    xi = np.arctan2(t, np.cos(lam))
    eta = np.arctanh(np.sin(lam) / np.sqrt(1 + t * t))
    x, y = eta.copy(), xi.copy()
    for j, a in enumerate(utm.ALPHA, start=1):
        x = x + a * np.cos(2 * j * xi) * np.sinh(2 * j * eta)
        y = y + a * np.sin(2 * j * xi) * np.cosh(2 * j * eta)
    k = utm.SCALE_K0 * utm.RECTIFYING_RADIUS
    return 500000.0 + k * x, k * y


def _seg_dist(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    l2 = dx * dx + dy * dy
    if l2 == 0:
        return math.hypot(px - ax, py - ay)
    t = min(1.0, max(0.0, ((px - ax) * dx + (py - ay) * dy) / l2))
    return math.hypot(px - ax - t * dx, py - ay - t * dy)


def test_zonal_mean_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    ws = Workspace.of(spark, data_dir)
    segs = ws.reliable().select("country", "segment_id", "geometry")
    got = {(r.country, r.segment_id): (r.pop_density_raw, r.cells) for r in density.zonal_mean(segs, ws.cells()).collect()}
    cells = [c for c in ws.cells().collect() if c.density != -99999.0]
    cx, cy = _np_utm(np.array([c.lon for c in cells]), np.array([c.lat for c in cells]), 75.0)
    for s in segs.collect():
        want_vals = []
        if s.country == "India" and s.geometry:
            pts = [(v.lon, v.lat) for v in s.geometry]
            xs, ys = _np_utm(np.array([p[0] for p in pts]), np.array([p[1] for p in pts]), 75.0)
            edges = list(zip(xs[:-1], ys[:-1], xs[1:], ys[1:])) or [(xs[0], ys[0], xs[0], ys[0])]
            for i, c in enumerate(cells):
                d = min(_seg_dist(cx[i], cy[i], *e) for e in edges)
                if d <= 100.0 - 0.01:
                    want_vals.append(float(c.density))
                elif d <= 100.0 + 0.01:
                    want_vals = None
                    break
        if want_vals is None:
            continue
        mean, n = got[(s.country, s.segment_id)]
        assert n == len(want_vals)
        if want_vals:
            assert mean == pytest.approx(sum(want_vals) / len(want_vals), rel=1e-9)
        else:
            assert mean is None


def _inside(px, py, poly):
    def crossings(ring):
        n = 0
        for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:]):
            if (ay > py) != (by > py) and px < (bx - ax) * (py - ay) / (by - ay) + ax:
                n += 1
        return n % 2 == 1

    def on(ring):
        for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:]):
            cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
            if abs(cross) <= 1e-12 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by):
                return True
        return False

    rings = [[(v.lon, v.lat) for v in r] for r in poly]
    if not crossings(rings[0]) or on(rings[0]):
        return False
    return not any(crossings(h) or on(h) for h in rings[1:])


def test_zone_join_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    ws = Workspace.of(spark, data_dir)
    zones = ws.zones()
    pts = ws.reliable().select("country", "segment_id", geo.line_point(F.col("geometry")).alias("p")).select(
        "country", "segment_id", F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat")
    )
    got = {(r.country, r.segment_id): r.zone_id for r in zone_ops.zone_join(pts, zones).collect()}
    zl = sorted(zones.collect(), key=lambda z: z.zone_id)
    for p in pts.collect():
        want = None
        if p.lon is not None:
            for z in zl:
                if z.country == p.country and _inside(p.lon, p.lat, z.geometry):
                    want = z.zone_id
                    break
        assert got[(p.country, p.segment_id)] == want


def test_strictly_inside_edges_and_holes(spark):
    square = [[(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)],
              [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0), (1.0, 1.0)]]
    poly = [[{"lon": x, "lat": y} for x, y in ring] for ring in square]
    points = [(3.0, 3.0), (0.0, 2.0), (4.0, 4.0), (1.5, 1.5), (1.0, 1.5), (5.0, 5.0), (2.5, 0.5)]
    df = spark.createDataFrame([(poly, x, y) for x, y in points], f"g {POLY}, x double, y double")
    outer, holes = geo.polygon_ring_edges(F.col("g"))
    got = [r[0] for r in df.select(geo.strictly_inside(outer, holes, F.col("x"), F.col("y"))).collect()]
    assert got == [True, False, False, False, False, False, True]


def test_line_point_lies_on_line(spark):
    lines = [[(1.0, 1.0), (2.0, 2.0)], [(1.0, 1.0)], [(1.0, 1.0), (1.0, 1.0), (1.0, 1.0)],
             [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (2.0, 1.0)], []]
    rows = [([{"lon": x, "lat": y} for x, y in ln],) for ln in lines] + [(None,)]
    df = spark.createDataFrame(rows, f"g {LINE}")
    got = [r[0] for r in df.select(geo.line_point(F.col("g"))).collect()]
    assert (got[0].lon, got[0].lat) == (1.5, 1.5)
    assert (got[1].lon, got[1].lat) == (1.0, 1.0)
    assert (got[2].lon, got[2].lat) == (1.0, 1.0)
    assert (got[3].lon, got[3].lat) == (1.0, 0.0)
    assert got[4] is None and got[5] is None


def test_douglas_peucker_keeps_ends_and_bounds_error():
    rng = np.random.default_rng(1)
    xs = np.cumsum(rng.uniform(0, 0.001, 50))
    ys = np.cumsum(rng.normal(0, 0.0005, 50))
    keep = layers.douglas_peucker(xs, ys, 0.0003)
    assert keep[0] == 0 and keep[-1] == 49
    for i in range(50):
        d = min(_seg_dist(xs[i], ys[i], xs[a], ys[a], xs[b], ys[b]) for a, b in zip(keep[:-1], keep[1:]))
        assert d <= 0.0003 + 1e-12


def test_degenerate_lines(spark):
    lines = [[(1.0, 1.0), (1.000001, 1.000001)], [(1.0, 1.0), (1.1, 1.0)], [(1.0, 1.0)], []]
    rows = [([{"lon": x, "lat": y} for x, y in ln],) for ln in lines] + [(None,)]
    df = spark.createDataFrame(rows, f"g {LINE}")
    got = [r[0] for r in df.select(geo.is_degenerate(F.col("g"), 0.00001)).collect()]
    assert got == [True, False, True, True, True]


def test_feeds_schema_matches_files(spark, data_root):
    for name, schema in feeds.SCHEMAS.items():
        stored = spark.read.parquet(feeds.table_path(str(data_root / "sf0.001"), name)).schema
        assert [f.name for f in stored.fields] == [f.name for f in schema.fields]


def test_projected_arrays_equal_projected_columns(spark):
    places = [(72.6, 15.6), (75.0, 19.9), (80.9, 21.99)]
    rows = utm.project_columns(spark.createDataFrame(places, "lon double, lat double"), "lon", "lat", F.lit(75.0)).collect()
    x, y = utm.project_arrays(*np.array(places).T, np.full(3, 75.0))
    assert np.allclose(x, [r["x"] for r in rows], rtol=0, atol=1e-6) and np.allclose(y, [r["y"] for r in rows], rtol=0, atol=1e-6)


def test_small_zone_layers_are_met_without_a_join(spark, data_root):
    ws = Workspace.of(spark, f"{data_root}/sf0.001")
    points = feature_ops.line_points(ws.reliable())
    for placed in (zone_ops.zone_join(points, ws.zones()), zone_ops.zone_nearest(points, ws.zones())):
        assert "Join" not in placed._jdf.queryExecution().optimizedPlan().toString()


def test_lines_are_simplified_together_as_each_alone():
    rng = np.random.default_rng(7)
    sizes = np.array([0, 1, 2, 3, 9, 40, 0, 6])
    xs, ys = 100 + rng.normal(size=(2, sizes.sum())) * 0.0005
    together = np.split(layers.kept_vertices(xs, ys, sizes, 0.0003), np.cumsum(sizes)[:-1])
    for keep, x, y in zip(together, *(np.split(v, np.cumsum(sizes)[:-1]) for v in (xs, ys))):
        assert np.flatnonzero(keep).tolist() == layers.douglas_peucker(x, y, 0.0003)
    assert [keep.sum() for keep in together[:3]] == [0, 1, 2]
