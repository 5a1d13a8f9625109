"""Physical plans: nothing full-size funnels through one partition, and scans read only what they need."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from limitwise.operators import density, landing
from limitwise.operators.ranking import global_positions
from limitwise.plans import audit_reports as ar
from limitwise.plans import profile_reports as pr
from limitwise.plans import score_reports as sr
from limitwise.plans.tables import Workspace


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_children(plan: str) -> list[str]:
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line and i + 1 < len(lines)]


def _jobs(spark, data_dir):
    ws = Workspace.of(spark, data_dir)
    return {
        "landing": landing.land_feeds(ws.india_raw(), ws.thailand_raw()),
        "zonal_mean": density.zonal_mean(ws.reliable().select("country", "segment_id", "geometry"), ws.cells()),
        "scores": ws.scored(),
        "summary": sr.summary_metrics(spark, data_dir),
        "top10": sr.top10_scores(spark, data_dir),
        "redelivery": ar.redelivery_changes(spark, data_dir),
        "positions": global_positions(ws.landed().select("country", "segment_id"), [F.col("country"), F.col("segment_id")]),
    }


@pytest.mark.parametrize("name", ["landing", "zonal_mean", "scores", "summary", "top10", "redelivery", "positions"])
def test_single_partition_exchanges_only_carry_partial_aggregates(spark, data_root, name):
    df = _jobs(spark, str(data_root / "sf0.001"))[name]
    for child in _single_partition_children(_plan(df)):
        # Partial aggregates, or the ranking's table of one count per partition.
        per_partition = "output=[_pid" in child and "_n" in child
        assert "Aggregate" in child and ("partial_" in child or per_partition), child


def test_rank_decision_scans_three_columns(spark, data_root):
    ws = Workspace.of(spark, str(data_root / "sf0.001"))
    plan = _plan(landing.current_rank_factor(ws.india_raw(), "DISSOLVE_ID"))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas and all("geometry" not in s and "StreetImageLink" not in s for s in schemas)


@pytest.mark.parametrize("report", ["sample_histogram", "describe_fields"])
def test_percentiles_gather_no_values(spark, data_root, report, monkeypatch):
    """The passes over the values end in partial counts; no join multiplies or moves them."""
    from limitwise.operators import ranking

    plans = []
    joined = ranking._on_keys
    monkeypatch.setattr(ranking, "_on_keys", lambda *args: plans.append(joined(*args)) or plans[-1])
    getattr(pr, report)(spark, str(data_root / "sf0.001")).collect()
    assert plans
    for df in plans:
        assert "CartesianProduct" not in _plan(df) and "SortMergeJoin" not in _plan(df) and "Exchange hash" not in _plan(df)
