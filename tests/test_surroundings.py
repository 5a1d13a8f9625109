"""Residents, places and rasters around roads, against plain loops over the smallest tables."""

from __future__ import annotations

import logging
import os
from collections import defaultdict
from math import cos, hypot, isclose, radians

import pytest
from pyspark.sql import functions as F

from limitwise.functions import utm
from limitwise.plans import surroundings_reports as reports
from limitwise.plans.tables import Workspace
from limitwise.sources import feeds


def inside(ring, x, y):
    crossed = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:], strict=False):
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            crossed = not crossed
    return crossed


def edge_distance(line, x, y):
    least = float("inf")
    for (ax, ay), (bx, by) in zip(line, line[1:] or line, strict=False):
        dx, dy = bx - ax, by - ay
        t = min(max(((x - ax) * dx + (y - ay) * dy) / (dx * dx + dy * dy), 0), 1) if dx or dy else 0
        least = min(least, hypot(x - ax - t * dx, y - ay - t * dy))
    return least


def test_residents_equal_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    ws = Workspace.of(spark, data_dir)
    meridian = utm.country_meridian(F.col("country"))
    lines = ws.reliable().join(ws.features(False, False).select("country", "segment_id", "road_mismatch"), ["country", "segment_id"])
    lines = lines.select("country", utm.project_points(F.col("geometry"), meridian).alias("line"), "road_mismatch").collect()
    cells = utm.project_columns(ws.cells(reports.BOTH_RASTERS).filter("density != -99999"), "lon", "lat", meridian).collect()
    zones = [(z.country, z.zone_id, [[(v.lon, v.lat) for v in ring] for ring in z.geometry]) for z in ws.all_zones().collect()]
    tiles = defaultdict(list)
    for row in lines:
        line = [(v.x, v.y) for v in row.line or []]
        if line:
            xs, ys = zip(*line, strict=True)
            for tx in range(int(min(xs) - 100) // 2000, int(max(xs) + 100) // 2000 + 1):
                for ty in range(int(min(ys) - 100) // 2000, int(max(ys) + 100) // 2000 + 1):
                    tiles[row.country, tx, ty].append((line, (row.road_mismatch or 0) > 0))
    expected = defaultdict(lambda: [0.0, 0.0])
    for c in cells:
        near = [bad for line, bad in tiles[c.country, int(c.x) // 2000, int(c.y) // 2000] if edge_distance(line, c.x, c.y) <= 100]
        if near:
            zone = min((i for country, i, (outer, *holes) in zones if country == c.country and inside(outer, c.lon, c.lat)
                        and not any(inside(hole, c.lon, c.lat) for hole in holes)), default=None)
            residents = c.density * 0.0123643 * cos(radians(c.lat))
            expected[c.country, zone][0] += residents
            expected[c.country, zone][1] += residents * any(near)
    got = {(r.country, r.zone_id): r for r in reports.residents_near_mismatched_roads(spark, data_dir).collect()}
    assert got.keys() == expected.keys() and len(got) > 5
    for key, (residents, mismatched) in expected.items():
        row = got[key]
        assert isclose(row.residents, residents, rel_tol=1e-9) and isclose(row.residents_mismatched, mismatched, rel_tol=1e-9)
        assert row.mismatched_pct is None if residents == 0 else isclose(row.mismatched_pct, 100 * mismatched / residents, rel_tol=1e-9)


def without(data_root, folder, absent):
    """A folder of links to the smallest tables, but for some."""
    for path in (data_root / "sf0.001").iterdir():
        if path.stem not in absent:
            os.symlink(path, folder / path.name)
    return str(folder)


@pytest.mark.parametrize("absent", [(), (feeds.DENSITY_CELLS,), reports.BOTH_RASTERS])
def test_rescoring_with_rasters(spark, data_root, tmp_path, caplog, absent):
    data_dir = without(data_root, tmp_path, absent)
    with caplog.at_level(logging.WARNING):
        rows = reports.rescore_with_rasters(spark, data_dir).collect()
    ws = Workspace.of(spark, data_dir)
    assert len(rows) == ws.reliable().count() and ws.store.is_complete("scored_with_rasters")
    countries = {"India": feeds.DENSITY_CELLS, "Thailand": feeds.THAILAND_DENSITY_CELLS}
    assert {r.country for r in rows if r.pop_density_raw is not None} == {c for c, raster in countries.items() if raster not in absent}
    assert sorted(message.split()[3] for message in caplog.messages) == sorted(c for c, raster in countries.items() if raster in absent)
    changed = [r for r in rows if (r.score_before, r.tier_before) != (r.score_after, r.tier_after)]
    assert bool(changed) == (absent != reports.BOTH_RASTERS)


def test_rescoring_equals_the_formula(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    ws = Workspace.of(spark, data_dir)
    after = {(r.country, r.segment_id): r for r in reports.rescore_with_rasters(spark, data_dir).collect()}
    base = ws.features(True, False).toPandas()
    raw = base.apply(lambda r: after[r.country, r.segment_id].pop_density_raw, axis=1).astype(float)
    filled = raw.fillna(raw.mean())
    norm = (filled - filled.min()) / (filled.max() - filled.min())
    exposure = (0.24 * base.urban_flag + 0.36 * base.helmet_risk_norm + 0.4 * norm).clip(0, 1)
    score = 100 * base.confidence * (
        0.3 * base.speed_gap_norm + 0.25 * base.road_mismatch.astype(float) + 0.3 * base.band.astype(float) * exposure + 0.15 * exposure
    )
    full = base.urban_flag.notna()
    got = base.apply(lambda r: after[r.country, r.segment_id].score_after, axis=1).astype(float)
    assert full.sum() > 50
    assert ((got - score.clip(0, 100))[full].abs().fillna(0) <= 0.0501).all()
    assert (got.isna() == score.isna())[full].all()
