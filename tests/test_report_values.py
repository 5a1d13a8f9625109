"""Values of profiling, correlation, residual, zone and low-confidence map reports, recomputed with pandas."""

from __future__ import annotations

import csv
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from limitwise import config
from limitwise.plans import feature_reports, landing_reports, map_reports, profile_reports, score_reports
from limitwise.plans.tables import Workspace
from limitwise.sources import feeds


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return str(data_root / request.param)


def test_schema_profile(spark, data_dir):
    got = profile_reports.schema_profile(spark, data_dir).orderBy("table_name", "position").collect()
    expected = []
    for name, country in ((feeds.INDIA_FEED, "India"), (feeds.THAILAND_FEED, "Thailand")):
        stored = spark.read.parquet(feeds.table_path(data_dir, name))
        kinds = [(c, t.replace("timestamp_ntz", "timestamp")) for c, t in stored.dtypes]
        expected += [(name, i, c, t, stored.count(), country) for i, (c, t) in enumerate(kinds, 1)]
    assert [tuple(row) for row in got] == expected


def test_approximate_quartiles_are_near_in_rank(spark, data_dir):
    exact = {(r.table_name, r.field): r for r in profile_reports.describe_fields(spark, data_dir).collect()}
    for row in profile_reports.approx_describe_fields(spark, data_dir).collect():
        same = exact.pop((row.table_name, row.field))
        assert row["count"] == same["count"] and np.allclose(*([r.mean, r.std, r.min, r.max] for r in (row, same)), equal_nan=True)
        if row.table_name == feeds.THAILAND_FEED and row.field in feeds.THAILAND_SCHEMA.fieldNames():
            values = feeds.read_thailand(spark, data_dir).select(F.col(row.field).cast("double")).toPandas()[row.field].dropna()
            for share, found in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
                below, to = (values < found).mean(), (values <= found).mean()
                assert found in set(values) and below - 0.01 <= share <= to + 0.01
    assert not exact


def test_gap_histogram(spark, data_dir):
    landed = landing_reports.land_segment_feeds(spark, data_dir).toPandas()
    gaps = (landed.f85 - landed.speed_limit).dropna()
    got = profile_reports.gap_histogram(spark, data_dir).orderBy("bin").toPandas()
    counts, edges = np.histogram(gaps, 60)
    assert got.bin.tolist() == list(range(1, 61)) and np.allclose(got.lo, edges[:-1]) and np.allclose(got.hi, edges[1:])
    # A value on an edge may fall on either side of it.
    assert got.segments.sum() == len(gaps) and np.abs(np.cumsum(got.segments) - np.cumsum(counts)).max() <= np.isclose(
        np.asarray(gaps)[:, None], edges[None, 1:-1]).sum(axis=0).max()


def test_correlation_by_country(spark, data_dir):
    rows = score_reports.score_segments(spark, data_dir).toPandas().merge(
        landing_reports.land_segment_feeds(spark, data_dir).toPandas(), on=["country", "segment_id"]
    )
    got = {r.country: r for r in score_reports.corr_by_country(spark, data_dir).collect()}
    assert got.keys() == set(rows.country)
    for country, part in rows.groupby("country"):
        pairs = part[["score", "rank_pct"]].dropna()
        assert got[country].pairs == len(pairs)
        assert got[country].correlation == pytest.approx(pairs.score.corr(pairs.rank_pct), abs=1e-9)


def test_zone_rates(spark, data_dir):
    got = {(r.country, r.zone_id): (r.helmet_rate, r.geometry) for r in feature_reports.zone_rates(spark, data_dir).collect()}
    india = spark.read.parquet(feeds.table_path(data_dir, feeds.INDIA_ZONES)).collect()
    thailand = spark.read.parquet(feeds.table_path(data_dir, feeds.THAILAND_ZONES)).filter("INCLUDE = 'Y'").collect()
    expected = {("India", z.zone_id): (z.AllRidersSPI, z.geometry) for z in india}
    for z in thailand:
        rate = z.overall_helmet_use_pct
        expected["Thailand", z.province_id] = (None if rate is None else rate / 100, z.geometry)
    assert got == expected


def test_low_confidence_layer(spark, data_dir):
    low = {(r.country, r.segment_id): r for r in Workspace.of(spark, data_dir).low_confidence().collect()}
    layer = {(r.country, r.segment_id): r for r in map_reports.map_layer_low(spark, data_dir).collect()}

    def snapped(line):
        return [(round(v.lon * 1e4), round(v.lat * 1e4)) for v in line or []]

    assert layer.keys() == {key for key, row in low.items() if len(set(snapped(row.geometry))) > 1}
    for key, row in layer.items():
        source, line = snapped(low[key].geometry), snapped(row.geometry)
        assert (line[0], line[-1]) == (source[0], source[-1]) and set(line) <= set(source)
        assert row.risk_tier == "Insufficient data" and row.road_class == low[key].road_class
        assert row.sample_size == low[key].sample_size
        assert row.road_length_km == pytest.approx(low[key].road_length_km, abs=0.0501)


def test_summary_is_written_as_csv(spark, data_dir):
    got = {r.metric: r.value for r in score_reports.summary_metrics(spark, data_dir).collect()}
    folder = Workspace.of(spark, data_dir).store.committed_path("summary_csv").removeprefix("file:")
    (path,) = Path(folder).glob("*.csv")
    with path.open() as file:
        rows = list(csv.DictReader(file))
    assert {row["metric"]: float(row["value"]) if row["value"] else None for row in rows} == got
    assert got["total_segments"] == landing_reports.land_segment_feeds(spark, data_dir).count()
