"""Settlements and road lengths by zone, against plain loops."""

from __future__ import annotations

from collections import defaultdict
from math import cos, hypot, isclose, radians

import pytest
from pyspark.sql import functions as F

from limitwise.functions import utm
from limitwise.operators import components
from limitwise.operators.settlements import settlements
from limitwise.operators.zone_lengths import lengths_by_zone
from limitwise.plans import score_reports
from limitwise.plans import surroundings_reports as reports
from limitwise.plans.tables import Workspace
from limitwise.session import stored

CELL = "country string, cell_id long, lon double, lat double, density float"
LINE = "array<struct<lon:double,lat:double>>"


def meridian():
    return utm.country_meridian(F.col("country"))


def grouped(cells):
    """The lowest id of each group of touching cells, by walking from cell to cell."""
    at = {(country, round(lon * 1000 - 0.5), round(lat * 1000 - 0.5)): cell_id for country, cell_id, lon, lat in cells}
    names, left = {}, set(at)
    while left:
        group, reached = [], [left.pop()]
        while reached:
            country, x, y = reached.pop()
            group.append(at[country, x, y])
            beside = {(country, x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)} & left
            left -= beside
            reached += beside
        names |= dict.fromkeys(group, min(group))
    return names


def test_settlements_equal_a_walk(spark, small_dir):
    ws = Workspace.of(spark, small_dir)
    cells = ws.cells(reports.BOTH_RASTERS)
    dense = [(c.country, c.cell_id, c.lon, c.lat) for c in cells.collect() if c.density >= 300]
    got = {r.cell_id: r.settlement_id for r in settlements(cells, 300).collect()}
    assert got == grouped(dense) and len(set(got.values())) > 100


def test_winding_settlement_and_odd_cells(spark):
    winding, x = [], 0
    for turn in range(12):
        rows = range(20) if turn % 2 == 0 else range(19, -1, -1)
        winding += [(x, y) for y in rows] + [(x + 1, 19 if turn % 2 == 0 else 0)]
        x += 2
    ids = [(i * 7919) % 10_007 + 1 for i in range(len(winding))]
    rows = [("India", i, 77 + (x + 0.5) / 1000, 20 + (y + 0.5) / 1000, 300.0) for i, (x, y) in zip(ids, winding, strict=True)]
    odd = [("Thailand", 20_000, 77.0005, 20.0005, 900.0), ("India", 20_001, 77.0015, 20.0005, float("nan")), ("India", 20_002, 77.0015, 20.0015, None),
           ("India", 20_003, 77.0015, 20.0025, 299.0)]
    got = {r.cell_id: r.settlement_id for r in settlements(spark.createDataFrame(rows + odd, CELL), 300).collect()}
    assert got == dict.fromkeys(ids, min(ids)) | {20_000: 20_000}
    assert settlements(spark.createDataFrame([], CELL), 300).collect() == []


def test_chains_take_few_passes(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(components, "stored", lambda df, label: kept.append(label) or stored(df, label))
    chain = spark.range(400).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = chain.union(spark.createDataFrame([(901, 900), (901, 901), (950, 950), (900, 901)], "a long, b long"))
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == dict.fromkeys(range(401), 0) | {900: 900, 901: 900}
    assert len(kept) < 20


def distance(ax, ay, bx, by, x, y):
    dx, dy = bx - ax, by - ay
    t = min(max(((x - ax) * dx + (y - ay) * dy) / (dx * dx + dy * dy), 0), 1) if dx or dy else 0
    return hypot(x - ax - t * dx, y - ay - t * dy)


def test_settlement_roads_equal_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    ws = Workspace.of(spark, data_dir)
    cells = utm.project_columns(ws.cells(reports.BOTH_RASTERS).filter("density >= 300"), "lon", "lat", meridian()).collect()
    names = grouped([(c.country, c.cell_id, c.lon, c.lat) for c in cells])
    mismatch = ws.features(False, False).filter("road_mismatch > 0").select("country", "segment_id").collect()
    lines = ws.reliable().select("country", "segment_id", utm.project_points(F.col("geometry"), meridian()).alias("line")).collect()
    expected = {(c.country, names[c.cell_id]): [0, 0.0, set()] for c in cells}
    for c in cells:
        entry = expected[c.country, names[c.cell_id]]
        entry[0] += 1
        entry[1] += c.density * 0.0123643 * cos(radians(c.lat))
        for r in lines:
            if r.country == c.country and r.line and abs(r.line[0].x - c.x) + abs(r.line[0].y - c.y) < 100_000:
                ends = zip(r.line, r.line[1:] or r.line, strict=False)
                if any(distance(a.x, a.y, b.x, b.y, c.x, c.y) <= 100 for a, b in ends):
                    entry[2].add((r.country, r.segment_id))
    got = {(r.country, r.settlement_id): r for r in reports.settlement_roads(spark, data_dir).collect()}
    assert got.keys() == expected.keys() and any(r.segments for r in got.values())
    for key, (size, residents, passing) in expected.items():
        assert (got[key].cells, got[key].segments, got[key].mismatched) == (size, len(passing), len(passing & set(map(tuple, mismatch))))
        assert isclose(got[key].residents, residents, rel_tol=1e-9)


def ring(*corners):
    return [*corners, corners[0]]


ZONES = [
    ("India", 1, 0.5, [ring((75.0, 20.0), (76.0, 20.0), (76.0, 21.0), (75.0, 21.0)), ring((75.4, 20.4), (75.6, 20.4), (75.6, 20.6), (75.4, 20.6))]),
    ("India", 2, None, [ring((76.0, 20.0), (77.0, 20.0), (77.0, 21.0), (76.0, 21.0))]),
    ("India", 3, 0.5, [ring((76.5, 20.5), (77.5, 20.5), (77.5, 20.7), (76.5, 20.7))]),
]


@pytest.mark.parametrize(
    ("line", "shares"),
    [
        ([(75.1, 20.1), (75.3, 20.1)], {1: 1}),
        ([(75.8, 20.1), (76.2, 20.1)], {1: 0.5, 2: 0.5}),
        ([(75.2, 20.5), (75.8, 20.5)], {1: 2 / 3, None: 1 / 3}),
        ([(76.0, 20.2), (76.0, 20.3)], {None: 1}),
        ([(76.0, 20.9), (76.0, 21.1)], {None: 1}),
        ([(75.9, 20.9), (76.1, 21.1)], {1: 0.5, None: 0.5}),
        ([(76.4, 20.6), (77.2, 20.6)], {2: 0.75, 3: 0.25}),
        ([(75.1, 20.1), (75.1, 20.1), (75.3, 20.1)], {1: 1}),
        ([(80.1, 20.1), (80.3, 20.1)], {None: 1}),
        ([(75.1, 20.1)], {}),
        ([(75.1, 20.1), (75.1, 20.1)], {}),
        ([], {}),
        (None, {}),
    ],
)
def test_lines_are_split_at_borders(spark, line, shares):
    zones = spark.createDataFrame(ZONES, f"country string, zone_id int, helmet_rate double, geometry array<{LINE}>")
    lines = spark.createDataFrame([("India", "a", line)], f"country string, segment_id string, geometry {LINE}")
    got = {r.zone_id: r.metres for r in lengths_by_zone(lines, zones).collect()}
    total = sum(got.values())
    assert got.keys() == shares.keys() and all(isclose(got[z], share * total, rel_tol=1e-9) for z, share in shares.items())


def test_road_km_equals_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    ws = Workspace.of(spark, data_dir)
    tiers = {(r.country, r.segment_id): r.risk_tier for r in score_reports.classify_all_segments(spark, data_dir).collect()}
    zones = [(z.country, z.zone_id, [[(v.lon, v.lat) for v in r] for r in z.geometry]) for z in ws.all_zones().orderBy("zone_id").collect()]

    def crossed(r, x, y):
        return sum((ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax for (ax, ay), (bx, by) in zip(r, r[1:], strict=False)) % 2

    expected = defaultdict(lambda: [0.0, set()])
    rows = ws.landed().select("country", "segment_id", "geometry", utm.project_points(F.col("geometry"), meridian()).alias("xy")).collect()
    for row in rows:
        own = [z for z in zones if z[0] == row.country]
        for a, b, p, q in zip((row.geometry or [])[:-1], (row.geometry or [])[1:], (row.xy or [])[:-1], (row.xy or [])[1:], strict=True):
            metres, stops = hypot(q.x - p.x, q.y - p.y), {0.0, 1.0}
            for _, _, rings in own:
                for r in rings:
                    for (cx, cy), (dx, dy) in zip(r, r[1:], strict=False):
                        across = (b.lon - a.lon) * (dy - cy) - (b.lat - a.lat) * (dx - cx)
                        if across:
                            t = ((cx - a.lon) * (dy - cy) - (cy - a.lat) * (dx - cx)) / across
                            u = ((cx - a.lon) * (b.lat - a.lat) - (cy - a.lat) * (b.lon - a.lon)) / across
                            if 0 < t < 1 and 0 <= u <= 1:
                                stops.add(t)
            stops = sorted(stops)
            for s, t in zip(stops, stops[1:], strict=False):
                if (t - s) * metres >= 0.001:
                    x, y = (a.lon + (b.lon - a.lon) * (s + t) / 2, a.lat + (b.lat - a.lat) * (s + t) / 2)
                    inside = (i for _, i, (outer, *holes) in own if crossed(outer, x, y) and not any(crossed(h, x, y) for h in holes))
                    entry = expected[row.country, next(inside, None), tiers[row.country, row.segment_id]]
                    entry[0] += (t - s) * metres / 1000
                    entry[1].add(row.segment_id)
    got = {(r.country, r.zone_id, r.risk_tier): (r.km, r.segments) for r in reports.road_km_by_zone(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    assert all(isclose(got[k][0], km, rel_tol=1e-9, abs_tol=2e-6) and got[k][1] == len(s) for k, (km, s) in expected.items())


def test_line_lengths_are_worked_out_once(spark):
    """Later steps read the projected edges instead of projecting the lines for each condition again."""
    lines = spark.createDataFrame([("India", "a", [(77.0, 20.0), (77.02, 20.0)])], f"country string, segment_id string, geometry {LINE}")
    square = [[(77.01, 19.0), (78.0, 19.0), (78.0, 21.0), (77.01, 21.0), (77.01, 19.0)]]
    zones = spark.createDataFrame([("India", 1, 0.5, square)], f"country string, zone_id int, helmet_rate double, geometry array<{LINE}>")
    found = lengths_by_zone(lines, zones)
    metres = {row.zone_id: row.metres for row in found.collect()}
    assert metres.keys() == {None, 1} and isclose(metres[None], metres[1], rel_tol=1e-6)
    assert "SINH" not in found._jdf.queryExecution().optimizedPlan().toString()
