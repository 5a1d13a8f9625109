"""Field summaries kept month by month against all rows delivered so far."""

from __future__ import annotations

import numpy as np
import pytest

from limitwise.plans import profile_reports
from limitwise.sources import feeds


def delivered(spark, data_dir):
    """{(table, field): (months, values)} over every row, NaN where a value is missing."""
    found = {}
    for name in profile_reports.FEEDS:
        raw = feeds.read_table(spark, data_dir, name)
        rows = raw.select("delivered_at", *(c.cast("double").alias(f) for f, c in profile_reports._fields_of(raw).items())).toPandas()
        months = rows.delivered_at.dt.strftime("%Y-%m").to_numpy()
        found |= {(name, field): (months, rows[field].to_numpy(float)) for field in rows.columns[1:]}
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_summary_covers_all_rows_so_far(spark, data_root, folder):
    data_dir = str(data_root / folder)
    expected = delivered(spark, data_dir)
    got = profile_reports.monthly_field_summary(spark, data_dir).collect()
    assert len(got) == sum(len(set(months)) for months, _ in expected.values())
    for row in got:
        months, values = expected[row.table_name, row.field]
        known = values[months <= row.month.strftime("%Y-%m")]
        known = known[~np.isnan(known)]
        assert row["count"] == len(known)
        if not len(known):
            assert {row.mean, row.std, row.min, row.p25, row.p50, row.p75, row.max} == {None}
            continue
        assert np.allclose([row.mean, row.min, row.max], [known.mean(), known.min(), known.max()], rtol=1e-12)
        assert row.std is None if len(known) < 2 else np.isclose(row.std, known.std(ddof=1), rtol=1e-9, atol=1e-12)
        for share, found in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert found in known
            assert (known <= found).sum() >= (share - 0.01) * len(known) - 1
            assert (known < found).sum() <= (share + 0.01) * len(known) + 1


def test_later_months_are_added_to_the_stored_ones(spark, data_root, tmp_path, monkeypatch):
    source = str(data_root / "sf0.001")
    whole = profile_reports.monthly_field_summary(spark, source)
    store = profile_reports.Workspace.of(spark, source).store
    workspace = profile_reports.Workspace(spark, source, type(store)(spark, str(tmp_path / "stages")))
    monkeypatch.setattr(profile_reports.Workspace, "of", classmethod(lambda cls, *_: workspace))
    read = feeds.read_table
    with monkeypatch.context() as early:
        early.setattr(feeds, "read_table", lambda *a: read(*a).filter("delivered_at < timestamp'2026-06-01 00:00:00'"))
        first = profile_reports.monthly_field_summary(spark, source)
        exact = ["table_name", "month", "field", "count", "min", "max"]
        assert first.select(exact).exceptAll(whole.select(exact)).isEmpty()
    for _ in range(2):
        again = profile_reports.monthly_field_summary(spark, source)
        assert sorted(again.select(exact).collect(), key=str) == sorted(whole.select(exact).collect(), key=str)
    assert len(workspace.store.committed(profile_reports.SUMMARY_STAGE)) == 2
