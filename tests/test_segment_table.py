"""The stored segment table: batches merge once, in any split, and a stop leaves it as it was."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from limitwise.plans import landing_reports
from limitwise.plans.tables import Workspace
from limitwise.sources.segment_table import SegmentTable

SCHEMA = "country string, segment_id string, delivered_at timestamp, f85 double, ok boolean"
COLUMNS = ["country", "segment_id", "first_delivered_at", "current_delivered_at", "deliveries", "current_f85", "ok"]


def rows_of(df, columns=COLUMNS):
    return sorted(map(tuple, df.select(columns).collect()), key=str)


def made_up_deliveries(seed):
    """Deliveries of 40 segments over 120 days, some repeated."""
    rng = random.Random(seed)
    start = datetime(2026, 1, 5)
    rows = [("India", f"s{rng.randrange(40)}", start + timedelta(days=rng.randrange(120)), rng.choice([None, 50.0, 61.5]), None) for _ in range(150)]
    # Copies of a delivery agree, as everything but the key follows from it.
    rows = [(c, s, t, float(hash((s, t.day)) % 90), t.day % 3 == 0) for c, s, t, _, _ in rows]
    return rows + rng.sample(rows, 30)


def expected(rows):
    found = {}
    for country, segment, at, f85, ok in set(rows):
        found.setdefault((country, segment), []).append((at, f85, ok))
    return sorted(
        ((*key, min(times)[0], max(times)[0], len(times), max(times)[1], max(times)[2]) for key, times in found.items()), key=str
    )


@pytest.mark.parametrize("newest_first", [False, True])
def test_batches_in_either_order_give_the_current_segments(spark, tmp_path, newest_first):
    rows = made_up_deliveries(3)
    months = sorted({row[2].month for row in rows}, reverse=newest_first)
    table = SegmentTable(spark, str(tmp_path / "table"))
    for i, month in enumerate(months):
        batch = spark.createDataFrame([row for row in rows if row[2].month == month], SCHEMA)
        assert table.merge(batch, f"{i:03d}")
        once = rows_of(table.read())
        assert not table.merge(batch, f"{i:03d}") and rows_of(table.read()) == once
    assert rows_of(table.read()) == expected(rows)
    history = table.history().orderBy("batch").collect()
    assert [row.batch for row in history] == [f"{i:03d}" for i in range(len(months))]
    assert sum(row.inserted for row in history) == history[-1].segments == len(expected(rows))
    assert history[-1].reliable == sum(row[-1] for row in expected(rows))


@pytest.mark.parametrize("step", ["segments-2", "counts-2"])
def test_a_stop_leaves_the_table_whole(spark, tmp_path, monkeypatch, step):
    rows = made_up_deliveries(4)
    early, late = ([row for row in rows if (row[2].month < 3) == first] for first in (True, False))
    table = SegmentTable(spark, str(tmp_path / "table"))
    table.merge(spark.createDataFrame(early, SCHEMA), "1")
    commit = table.store._commit

    def stop(name, attempt):
        if name == step:
            raise KeyboardInterrupt
        commit(name, attempt)

    monkeypatch.setattr(table.store, "_commit", stop)
    with pytest.raises(KeyboardInterrupt):
        table.merge(spark.createDataFrame(late, SCHEMA), "2")
    restarted = SegmentTable(spark, str(tmp_path / "table"))
    assert rows_of(restarted.read()) == expected(early if step == "segments-2" else rows)
    restarted.merge(spark.createDataFrame(late, SCHEMA), "2")
    assert rows_of(restarted.read()) == expected(rows)
    assert restarted.batches() == ["1", "2"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_monthly_refresh(spark, data_root, folder):
    data_dir = str(data_root / folder)
    got = {(r.country, r.month): r for r in landing_reports.monthly_segment_refresh(spark, data_dir).collect()}
    rows = landing_reports.deliveries(spark, data_dir).toPandas()
    rows["month"] = rows.delivered_at.dt.strftime("%Y-%m")
    assert {(c, m.strftime("%Y-%m")) for c, m in got} == set(zip(rows.country, rows.month, strict=True))
    for (country, month), row in got.items():
        known = rows[(rows.country == country) & (rows.month <= month.strftime("%Y-%m"))]
        first = known.groupby("segment_id").delivered_at.min()
        now = known[known.month == month.strftime("%Y-%m")]
        latest = known.sort_values("delivered_at").drop_duplicates("segment_id", keep="last")
        assert row.segments == len(first) and row.reliable == latest.ok.sum()
        assert row.inserted == (first >= now.delivered_at.min().replace(day=1, hour=0, minute=0, second=0, microsecond=0)).sum()
        assert row.updated == now[now.delivered_at > now.segment_id.map(first)].segment_id.nunique()
    table = SegmentTable(spark, f"{Workspace.of(spark, data_dir).store.root}/monthly-segment-table")
    assert rows_of(table.read(), COLUMNS[:-1]) == rows_of(landing_reports.upsert_segment_deliveries(spark, data_dir), COLUMNS[:-1])
