"""The feature chain end to end against plain recomputation: nearest zones, scalings, blend, limits, score."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from limitwise import config
from limitwise.functions import geometry as geo
from limitwise.functions import risk
from limitwise.functions import utm
from limitwise.operators import zones as zone_ops
from limitwise.plans import feature_reports as fr
from limitwise.plans import score_reports as sr
from limitwise.plans.tables import Workspace
from test_geometry import _inside, _np_utm, _seg_dist

FOLDERS = ["sf0.01", "odd"]


def _boundary_distance(px, py, rings_xy):
    best = math.inf
    for ring in rings_xy:
        pts = ring if len(ring) > 1 else ring * 2
        for (ax, ay), (bx, by) in zip(pts, pts[1:]):
            best = min(best, _seg_dist(px, py, ax, ay, bx, by))
    return best


@pytest.mark.parametrize("folder", FOLDERS)
def test_zone_nearest_matches_brute_force(spark, data_root, folder):
    ws = Workspace.of(spark, str(data_root / folder))
    zones = sorted(ws.zones().collect(), key=lambda z: (z.country, z.zone_id))
    pts = ws.reliable().select("country", "segment_id", geo.line_point(F.col("geometry")).alias("p")).select(
        "country", "segment_id", F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat")
    )
    got = {(r.country, r.segment_id): r for r in zone_ops.zone_nearest(pts, ws.zones()).collect()}
    meridian = {c: utm.central_meridian(z) for c, z in config.UTM_ZONES.items()}
    projected = {}
    for z in zones:
        m = meridian[z.country]
        rings = []
        for ring in z.geometry:
            xs, ys = _np_utm(np.array([v.lon for v in ring]), np.array([v.lat for v in ring]), m)
            rings.append(list(zip(xs.tolist(), ys.tolist())))
        projected[(z.country, z.zone_id)] = rings
    for p in pts.collect():
        r = got[(p.country, p.segment_id)]
        if p.lon is None:
            assert r.zone_id is None and r.matched is None
            continue
        own = [z for z in zones if z.country == p.country]
        inside = next((z for z in own if _inside(p.lon, p.lat, z.geometry)), None)
        if inside is not None and inside.helmet_rate is not None:
            assert (r.zone_id, r.matched) == (inside.zone_id, "within")
            continue
        if not own:
            assert r.zone_id is None
            continue
        x, y = _np_utm(np.array([p.lon]), np.array([p.lat]), meridian[p.country])
        dists = []
        for z in own:
            d = 0.0 if inside is not None and z.zone_id == inside.zone_id else _boundary_distance(
                x[0], y[0], projected[(z.country, z.zone_id)]
            )
            dists.append((d, z.zone_id, z.helmet_rate))
        dists.sort(key=lambda t: (t[0], t[1]))
        near = [t for t in dists if t[0] <= dists[0][0] + 1e-6]
        assert r.zone_id in {t[1] for t in near}
        chosen = next(t for t in near if t[1] == r.zone_id)
        assert r.helmet_rate == chosen[2] or (r.helmet_rate is None and chosen[2] is None)
        assert r.matched == ("within" if inside is not None else "nearest")


def _minmax(values: pd.Series) -> pd.Series:
    lo, hi = values.min(), values.max()
    if values.isna().all():
        return values
    return (values - lo) / (hi - lo) if hi > lo else values * 0.0


@pytest.mark.parametrize("folder", FOLDERS)
def test_features_and_score_recomputed(spark, data_root, folder):
    data_dir = str(data_root / folder)
    ws = Workspace.of(spark, data_dir)
    feats = fr.build_segment_features(spark, data_dir).toPandas()
    rel = ws.reliable().select("country", "segment_id", "road_class", "speed_limit").toPandas()
    rates = fr.zone_nearest(spark, data_dir).toPandas()[["country", "segment_id", "helmet_rate"]]
    dens = fr.zonal_density_mean(spark, data_dir).toPandas()[["country", "segment_id", "pop_density_raw"]]
    df = feats.drop(columns=["pop_density_raw"]).merge(rel, on=["country", "segment_id"]).merge(
        rates, on=["country", "segment_id"]
    ).merge(dens, on=["country", "segment_id"])
    df = df.astype({c: "float64" for c in df.columns if c not in ("country", "segment_id", "road_class", "url")})

    gap = df.speed_gap.fillna(0.0)
    assert np.allclose(df.speed_gap_norm, _minmax(gap), rtol=0, atol=1e-12)
    no_helmet = 1.0 - df.helmet_rate
    want_hr = _minmax(no_helmet.fillna(no_helmet.mean()))
    assert np.allclose(df.helmet_risk_norm, want_hr, rtol=0, atol=1e-12, equal_nan=True)
    want_pd = _minmax(df.pop_density_raw.fillna(df.pop_density_raw.mean()))
    assert np.allclose(df.pop_density_norm, want_pd, rtol=0, atol=1e-12, equal_nan=True)

    comps = [(df.urban_flag, 0.24), (df.helmet_risk_norm, 0.36), (df.pop_density_norm, 0.40)]
    num = sum(c.fillna(0.0) * w for c, w in comps)
    den = sum(c.notna() * w for c, w in comps)
    vru = (num / den.where(den > 0)).clip(0.0, 1.0)
    assert np.allclose(df.vru_exposure, vru, rtol=0, atol=1e-12, equal_nan=True)

    assert np.allclose(df.limit_gap, df.speed_limit - df.recommended, rtol=0, atol=1e-9, equal_nan=True)

    scores = sr.score_segments(spark, data_dir).toPandas().merge(df, on=["country", "segment_id"])
    total = sum(scores[c] * w for c, w in config.BASE_WEIGHTS.items())
    want = (total * scores.confidence * 100).round(1)
    assert np.array_equal(scores.score.to_numpy(dtype=float), want.to_numpy(dtype=float), equal_nan=True)


def test_recommended_limit_and_bio_risk_of_known_roads(spark):
    """Expected values worked out by hand."""
    rows = [
        ("motorway", 120.0, 0.0, 110.0, 1.00),
        ("residential", 30.0, 1.0, 10.0, 0.10),
        ("residential", 31.0, 0.0, 30.0, 0.30),
        ("living_street", 20.0, 1.0, 0.0, 0.05),
        ("secondary", 50.0, 0.0, 60.0, 0.80),
        ("secondary", 60.0, None, None, 0.90),
        ("track", 60.5, 0.5, None, 1.00),
        (None, None, 0.5, None, None),
    ]
    schema = "road_class string, speed_limit double, vru double, recommended double, band double"
    df = spark.createDataFrame(rows, schema).withColumn("got_limit", risk.recommended_limit(F.col("road_class"), F.col("vru")))
    for row in df.withColumn("got_band", risk.fatality_band(F.col("speed_limit"))).collect():
        assert (row.got_limit, row.got_band) == (row.recommended, row.band), row


@pytest.mark.parametrize("folder", FOLDERS)
def test_nearest_without_broadcast_equals_broadcast_path(spark, data_root, folder):
    ws = Workspace.of(spark, str(data_root / folder))
    pts = ws.reliable().select("country", "segment_id", geo.line_point(F.col("geometry")).alias("p")).select(
        "country", "segment_id", F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat")
    )
    cols = ["country", "segment_id", "zone_id", "helmet_rate", "matched"]
    small = zone_ops.zone_nearest(pts, ws.zones(), broadcast_zones=True).select(*cols)
    large = zone_ops.zone_nearest(pts, ws.zones(), broadcast_zones=False).select(*cols)
    assert large.count() == small.count()
    assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0
