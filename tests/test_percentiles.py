"""Distributed exact percentiles equal a full sort per group, with odd groups included."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from limitwise.operators.profiling import describe, long_values
from limitwise.operators.ranking import exact_percentiles
from limitwise.plans import profile_reports as pr
from limitwise.sources import feeds

QS = [0.25, 0.5, 0.75, 0.99]


def _linear(values: list[float], q: float) -> float:
    xs = sorted(values)
    h = (len(xs) - 1) * q
    lo, hi = math.floor(h), math.ceil(h)
    return xs[lo] if lo == hi else (hi - h) * xs[lo] + (h - lo) * xs[hi]


def test_small_groups_with_nulls_nans_ties_and_one_value(spark):
    rows = [("a", v) for v in [3.0, 1.0, 2.0, 2.0, None, float("nan"), 10.0]]
    rows += [("b", 5.0)]                       # one value
    rows += [("c", None), ("c", float("nan"))]  # no value at all
    rows += [("d", float(v)) for v in range(1000, 0, -1)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r._q for r in exact_percentiles(df, ["g"], "v", QS).collect()}
    assert "c" not in got
    for g, vals in [("a", [3.0, 1.0, 2.0, 2.0, 10.0]), ("b", [5.0]), ("d", [float(v) for v in range(1, 1001)])]:
        want = [_linear(vals, q) for q in QS]
        assert got[g] == pytest.approx(want, rel=1e-12)
        assert got[g] == pytest.approx(list(np.percentile(vals, [100 * q for q in QS])), rel=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_describe_quartiles_equal_spark_exact_percentile(spark, data_root, folder):
    raw = feeds.read_thailand(spark, str(data_root / folder))
    long_df = long_values(raw, "th", {"F85": F.col("F85thPercentileSpeed"), "Len": F.col("RoadLength")})
    got = {r.field: (r.p25, r.p50, r.p75) for r in describe(long_df, ["table_name", "field"]).collect()}
    ref = long_df.groupBy("field").agg(F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
    for r in ref.collect():
        assert got[r.field] == pytest.approx(tuple(r.q), rel=1e-12)


def test_sample_histogram_covers_every_present_value(spark, data_root):
    data_dir = str(data_root / "odd")
    hist = pr.sample_histogram(spark, data_dir).orderBy("bin").collect()
    assert [r.bin for r in hist] == list(range(1, 51))
    present = pr.Workspace.of(spark, data_dir).landed().filter(F.col("sample_size").isNotNull()).count()
    assert sum(r.segments for r in hist) == present


@pytest.mark.parametrize("buckets", [2, 1024])
def test_null_group_keys(spark, buckets):
    # Made-up values for the test: a NULL group key among ordinary ones.
    rows = [(None, float(v)) for v in range(50)] + [("x", float(v) / 3) for v in range(200, 0, -1)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(3)
    got = {r.g: r._q for r in exact_percentiles(df, ["g"], "v", QS, buckets=buckets).collect()}
    assert got[None] == pytest.approx([_linear([float(v) for v in range(50)], q) for q in QS], rel=1e-12)
    assert got["x"] == pytest.approx([_linear([v / 3 for v in range(1, 201)], q) for q in QS], rel=1e-12)
