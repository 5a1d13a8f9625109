"""The replayed scoring, against scoring a folder that holds only what had been delivered by then."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from limitwise.plans import history_reports, score_reports
from limitwise.plans.tables import Workspace
from limitwise.sources import feeds


@pytest.mark.parametrize("month", [date(2026, 5, 1), None])
def test_month_equals_scoring_its_deliveries(spark, data_root, tmp_path, month):
    source = data_root / "sf0.001"
    history = {(r.country, r.month): r for r in history_reports.score_history(spark, str(source)).collect()}
    months = sorted({m for _, m in history})
    month = month or months[-1]
    end = date(month.year + month.month // 12, month.month % 12 + 1, 1)
    for path in source.iterdir():
        if path.stem in (feeds.INDIA_FEED, feeds.THAILAND_FEED):
            spark.read.parquet(str(path)).filter(F.col("delivered_at") < F.lit(end)).write.parquet(str(tmp_path / path.name))
        else:
            os.symlink(path, tmp_path / path.name)
    scored = score_reports.score_segments(spark, str(tmp_path)).toPandas()
    landed = Workspace.of(spark, str(tmp_path)).landed().groupBy("country").count().collect()
    assert len(landed) == 2
    for country, segments in landed:
        row, own = history[country, month], scored[scored.country == country]
        tiers = own.risk_tier.value_counts()
        assert (row.segments, row.reliable) == (segments, len(own))
        assert (row.high, row.medium, row.low) == tuple(tiers.get(f"{t} risk", 0) for t in ("High", "Medium", "Low"))
        assert row.mean_score == pytest.approx(own.score.mean(), abs=1e-9)


def test_changed_tiers_are_counted(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    history = history_reports.score_history(spark, data_dir).collect()
    store, months = Workspace.of(spark, data_dir).store, sorted({r.month for r in history})
    tiers = [{(r.country, r.segment_id): r.risk_tier for r in store.read(f"scored_{m:%Y_%m}").filter("ok").collect()} for m in months]
    for row in history:
        at = months.index(row.month)
        before = tiers[at - 1] if at else {}
        assert row.retiered == sum(before.get(k, t) != t for k, t in tiers[at].items() if k[0] == row.country)
    assert any(r.retiered for r in history)
