"""Invariants of the tier, summary, ranking, map-layer, model and run reports against plain recomputation."""

from __future__ import annotations

import json
import math
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from limitwise import config
from limitwise.plans import feature_reports as fr
from limitwise.plans import landing_reports as lr
from limitwise.plans import map_reports as mr
from limitwise.plans import run_reports as rr
from limitwise.plans import score_reports as sr
from limitwise.plans.tables import Workspace

FOLDERS = ["sf0.01", "odd"]


def _pdf(df):
    return df.toPandas()


def _half_even(x: float, d: int) -> float:
    return float(np.round(x, d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_tiers_cover_every_current_segment(spark, data_root, folder):
    data_dir = str(data_root / folder)
    landed = _pdf(lr.land_segment_feeds(spark, data_dir))
    scores = _pdf(sr.score_segments(spark, data_dir))
    classified = _pdf(sr.classify_all_segments(spark, data_dir))
    assert len(classified) == len(landed)
    assert classified.reliable.sum() == landed.ok.sum() == len(scores)
    assert set(classified[~classified.reliable].risk_tier) <= {config.TIER_INSUFFICIENT}
    merged = classified[classified.reliable].merge(scores, on=["country", "segment_id"], suffixes=("", "_s"))
    assert (merged.risk_tier == merged.risk_tier_s).all()
    assert scores.score.dropna().between(0, 100).all()

    counts = _pdf(sr.tier_counts(spark, data_dir))
    want = classified.groupby(["country", "risk_tier"]).size()
    got = counts.set_index(["country", "risk_tier"]).segments
    assert got.sort_index().to_dict() == want.sort_index().to_dict()
    for r in counts.itertuples():
        assert r.pct_of_all == _half_even(100.0 * r.segments / len(landed), 2)

    style = _pdf(sr.tier_style(spark, data_dir)).set_index("risk_tier")
    assert style.segments.to_dict() == classified.risk_tier.value_counts().to_dict()
    for tier, row in style.iterrows():
        assert row.colour == config.TIER_COLOURS.get(tier, config.DEFAULT_COLOUR)
        assert row.weight == (8 if tier == config.TIER_HIGH else 6) and row.opacity == 0.85


@pytest.mark.parametrize("folder", FOLDERS)
def test_summary_top10_and_correlation(spark, data_root, folder):
    data_dir = str(data_root / folder)
    landed = _pdf(lr.land_segment_feeds(spark, data_dir))
    scores = _pdf(sr.score_segments(spark, data_dir))
    feats = _pdf(fr.build_segment_features(spark, data_dir))

    top = _pdf(sr.top10_scores(spark, data_dir))
    present = scores.dropna(subset=["score"]).sort_values(
        ["score", "country", "segment_id"], ascending=[False, True, True], kind="mergesort"
    ).head(10)
    assert list(zip(top.country, top.segment_id)) == list(zip(present.country, present.segment_id))
    assert list(top.position) == list(range(1, len(top) + 1))

    pairs = scores.merge(landed[["country", "segment_id", "rank_pct"]], on=["country", "segment_id"]).dropna(
        subset=["score", "rank_pct"]
    )
    corr = sr.corr_rank(spark, data_dir).first()
    assert corr.pairs == len(pairs)
    if len(pairs) >= 2 and pairs.score.std() > 0 and pairs.rank_pct.std() > 0:
        assert corr.correlation == pytest.approx(np.corrcoef(pairs.score, pairs.rank_pct)[0, 1], abs=1e-9)

    metrics = dict((r.metric, r.value) for r in sr.summary_metrics(spark, data_dir).collect())
    assert metrics["total_segments"] == len(landed)
    assert metrics["reliable_segments"] == landed.ok.sum()
    assert metrics["low_confidence_segments"] == (~landed.ok).sum()
    assert metrics["mean_speed_safety_score"] == pytest.approx(_half_even(scores.score.mean(), 2))
    assert metrics["max_speed_safety_score"] == scores.score.max()
    above = 100.0 * (feats.limit_gap > 0).sum() / len(feats)
    assert metrics["pct_segments_posted_above_recommendation"] == pytest.approx(_half_even(above, 1))
    tiers = _pdf(sr.classify_all_segments(spark, data_dir)).risk_tier.value_counts()
    for tier, n in tiers.items():
        assert metrics["risk_tier_count_" + tier.replace(" ", "_")] == n


@pytest.mark.parametrize("folder", FOLDERS)
def test_zone_and_class_profiles(spark, data_root, folder):
    data_dir = str(data_root / folder)
    scores = _pdf(sr.score_segments(spark, data_dir))
    zones = _pdf(sr.zone_risk_profile(spark, data_dir))
    assert zones.segments.sum() == len(scores)
    assert (zones.high + zones.medium + zones.low == zones.segments).all()

    review = _pdf(fr.limit_review_by_class(spark, data_dir))
    feats = _pdf(fr.build_segment_features(spark, data_dir))
    landed = _pdf(lr.land_segment_feeds(spark, data_dir))
    both = feats.merge(landed[["country", "segment_id", "road_class", "speed_limit"]], on=["country", "segment_id"])
    both = both[both.road_class.isin(list(config.SAFE_SYSTEM_RANGES))]
    want = both.groupby(["country", "road_class"]).agg(segments=("segment_id", "size"), above=("limit_gap", lambda s: (s > 0).sum()))
    got = review.set_index(["country", "road_class"])
    assert got.segments.sort_index().to_dict() == want.segments.sort_index().to_dict()
    assert got.above.sort_index().to_dict() == want.above.sort_index().to_dict()

    cover = _pdf(fr.density_coverage(spark, data_dir)).set_index("country")
    raw = _pdf(fr.zonal_density_mean(spark, data_dir))
    for country, grp in raw.groupby("country"):
        pct = _half_even(100.0 * grp.pop_density_raw.notna().sum() / len(grp), 1)
        assert cover.loc[country].coverage_pct == pytest.approx(pct)
        assert cover.loc[country].no_raster == (pct == 0)


def _within(pt, line, tol):
    """Distance in degrees from a point to a polyline, against a tolerance."""
    px, py = pt
    best = math.inf
    pts = line if len(line) > 1 else line * 2
    for (ax, ay), (bx, by) in zip(pts, pts[1:]):
        dx, dy = bx - ax, by - ay
        l2 = dx * dx + dy * dy
        t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / l2))
        best = min(best, math.hypot(px - (ax + t * dx), py - (ay + t * dy)))
    return best <= tol


@pytest.mark.parametrize("folder", FOLDERS)
def test_map_layers_and_feature_text(spark, data_root, folder):
    data_dir = str(data_root / folder)
    scored = _pdf(mr.map_layer_scored(spark, data_dir))
    landed = lr.land_segment_feeds(spark, data_dir)
    raw = {
        (r.country, r.segment_id): [(v.lon, v.lat) for v in r.geometry]
        for r in Workspace.of(spark, data_dir).landed().select("country", "segment_id", "geometry").collect()
        if r.geometry
    }
    grid, tol = config.SCORED_GRID_DEG, config.SCORED_SIMPLIFY_DEG
    for r in scored.itertuples():
        out = [(v["lon"], v["lat"]) for v in r.geometry]
        src = raw[(r.country, r.segment_id)]
        assert len(out) >= 2 and len(set(out)) >= 2
        for a, b in zip(out, out[1:]):
            assert a != b
        # End points kept, snapped to the nearest grid point (either one at an exact half).
        for got, want in ((out[0], src[0]), (out[-1], src[-1])):
            assert abs(got[0] - want[0]) <= grid / 2 + 1e-9 and abs(got[1] - want[1]) <= grid / 2 + 1e-9
            assert abs(got[0] / grid - round(got[0] / grid)) < 1e-6 and abs(got[1] / grid - round(got[1] / grid)) < 1e-6
        for v in src:
            assert _within(v, out, tol + grid + 1e-12)
        for x in ("speed_limit", "f85", "speed_gap", "road_length_km", "score"):
            val = getattr(r, x)
            assert val is None or pd.isna(val) or val == _half_even(val, 1)

    lines = {(r.country, r.segment_id): json.loads(r.feature) for r in mr.geojson_feature_lines(spark, data_dir).collect()}
    assert len(lines) == len(scored)
    for r in scored.itertuples():
        f = lines[(r.country, r.segment_id)]
        assert f["type"] == "Feature" and f["geometry"]["type"] == "LineString"
        assert [tuple(c) for c in f["geometry"]["coordinates"]] == [(v["lon"], v["lat"]) for v in r.geometry]
        assert f["properties"]["popup"] == r.popup and f["properties"]["risk_tier"] == r.risk_tier

    report = _pdf(mr.export_scored_layers(spark, data_dir))
    per_layer = landed.select(
        "country", F.when(F.col("ok"), "scored").otherwise("low_confidence").alias("layer")
    ).groupBy("country", "layer").count().toPandas()
    merged = report.merge(per_layer, on=["country", "layer"])
    assert len(merged) == len(per_layer)
    assert (merged.features + merged.dropped == merged["count"]).all()


def test_scoring_run_resumes_after_stops(spark, data_root):
    data_dir = str(data_root / "odd")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(rr.StopRequested):
        rr.scoring_run(spark, data_dir, root, stop_after="features")
    with pytest.raises(rr.StopRequested):
        rr.scoring_run(spark, data_dir, root, stop_after="scores")
    resumed = rr.scoring_run(spark, data_dir, root).select("country", "segment_id", "score", "risk_tier")
    direct = sr.score_segments(spark, data_dir)
    assert resumed.exceptAll(direct).count() == 0 and direct.exceptAll(resumed).count() == 0
    assert resumed.count() == resumed.select("country", "segment_id").distinct().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_score_spread_by_class(spark, data_root, folder):
    from limitwise.plans import audit_reports as ar

    data_dir = str(data_root / folder)
    scored = Workspace.of(spark, data_dir).scored().select("country", "road_class", "score", "risk_tier").toPandas()
    got = {(r.country, r.road_class): r for r in ar.score_by_class_country(spark, data_dir).collect()}
    groups = scored.groupby(["country", "road_class"], dropna=False)
    assert len(got) == groups.ngroups
    for (country, cls), grp in groups:
        r = got[(country, None if pd.isna(cls) else cls)]
        assert r.segments == len(grp)
        present = grp.score.dropna()
        if len(present):
            assert r.mean_score == pytest.approx(present.mean(), rel=1e-12)
            assert r.p50_score == pytest.approx(np.percentile(present, 50), rel=1e-12)
            assert r.p90_score == pytest.approx(np.percentile(present, 90), rel=1e-12)
        else:
            assert r.p50_score is None
        assert r.high_pct == _half_even(100.0 * (grp.risk_tier == config.TIER_HIGH).sum() / len(grp), 2)


@pytest.mark.parametrize("folder", FOLDERS)
def test_limit_review_candidates(spark, data_root, folder):
    from limitwise.plans import audit_reports as ar

    data_dir = str(data_root / folder)
    scored = Workspace.of(spark, data_dir).scored().select("country", "segment_id", "score", "risk_tier", "limit_gap").toPandas()
    want = scored[scored.risk_tier.isin(["High risk", "Medium risk"]) & (scored.limit_gap >= 20.0)]
    want = want.sort_values(["score", "country", "segment_id"], ascending=[False, True, True], kind="mergesort")
    got = ar.limit_review_candidates(spark, data_dir).orderBy("rank").toPandas()
    assert got["rank"].tolist() == list(range(1, len(want) + 1))
    assert list(zip(got.country, got.segment_id)) == list(zip(want.country, want.segment_id))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_distinct_ids_within_five_percent(spark, data_root, folder):
    from limitwise.sources import feeds

    data_dir = str(data_root / folder)
    exact = {
        "India": feeds.read_india(spark, data_dir).select("DISSOLVE_ID").distinct().dropna().count(),
        "Thailand": feeds.read_thailand(spark, data_dir).select("OBJECTID").distinct().dropna().count(),
    }
    for r in lr.approx_distinct_ids(spark, data_dir).collect():
        assert abs(r.distinct_ids - exact[r.country]) <= 0.05 * exact[r.country]
