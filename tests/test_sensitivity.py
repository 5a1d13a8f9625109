"""The histogram-cutoff top sets agree with a full sort per weight set."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from limitwise import config
from limitwise.operators import sensitivity as sensitivity_ops
from limitwise.operators.sensitivity import weight_variants
from limitwise.plans import score_reports as sr
from limitwise.plans.tables import Workspace


def _top_sets(feats: pd.DataFrame, weight_sets: list[dict[str, float]]) -> tuple[list[set], int]:
    n = max(1, int(round(len(feats) * config.TOP_SHARE)))
    out = []
    for weights in weight_sets:
        total = sum(feats[c] * w for c, w in weights.items())
        score = (total * feats["confidence"] * 100).round(1)
        order = pd.DataFrame({"k": list(zip(feats.country, feats.segment_id)), "s": score,
                              "c": feats.country, "i": feats.segment_id})
        order["missing"] = order.s.isna()
        order = order.sort_values(["missing", "s", "c", "i"], ascending=[True, False, True, True], kind="mergesort")
        out.append(set(order.k.head(n)))
    return out, n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sensitivity_matches_full_sort(spark, data_root, folder):
    data_dir = str(data_root / folder)
    cols = ["country", "segment_id", *config.BASE_WEIGHTS, "confidence"]
    feats = Workspace.of(spark, data_dir).features().select(*cols).toPandas()
    feats = feats.astype({c: "float64" for c in cols[2:]})
    sets, n = _top_sets(feats, [dict(config.BASE_WEIGHTS)] + weight_variants())
    base = sets[0]

    top = {(r.country, r.segment_id) for r in sr.top_share(spark, data_dir).collect()}
    assert top == base and len(top) == n

    over = {r.variant: r.overlap for r in sr.variant_overlap(spark, data_dir).collect()}
    assert sorted(over) == list(range(1, len(sets)))
    assert over == {v: len(base & s) for v, s in enumerate(sets) if v > 0}

    want_flips = {}
    for s in sets[1:]:
        for key in base ^ s:
            want_flips[key] = want_flips.get(key, 0) + 1
    got_flips = {(r.country, r.segment_id): r.flips for r in sr.flip_counts(spark, data_dir).collect()}
    assert got_flips == want_flips

    summary = sr.sensitivity_summary(spark, data_dir).first()
    mean_pct = float(np.mean([100.0 * len(base & s) / n for s in sets[1:]]))
    assert summary.n_variants == 84 and summary.n_top == n
    assert summary.average_overlap_pct == pytest.approx(mean_pct, rel=1e-12)
    assert summary.robust == (mean_pct > config.ROBUST_OVERLAP_PCT)


def test_weight_grid_has_84_variants_summing_to_one():
    variants = weight_variants()
    assert len(variants) == 84
    assert all(abs(sum(v.values()) - 1.0) < 1e-9 and min(v.values()) >= 0 for v in variants)
    assert dict(config.BASE_WEIGHTS) not in variants


def test_thousands_of_ties_are_cut_by_counts_alone(spark, monkeypatch):
    """Made-up score keys, nearly all tied, found in ranges of 16 positions a pass."""
    monkeypatch.setattr(sensitivity_ops, "RANGES_PER_PASS", 16)
    rows = [("India" if i % 3 else "Thailand", f"{i * 7919 % 5000:05d}", [5 if i % 50 else 9, i % 2]) for i in range(5000)]
    keys = spark.createDataFrame(rows, "country string, segment_id string, keys array<int>").repartition(5)
    got = sensitivity_ops.select_cutoffs(keys, 1000)
    for variant, key, country, segment_id in got:
        ordered = sorted((-row[2][variant], row[0], row[1]) for row in rows)
        assert (-key, country, segment_id) == ordered[999]
