"""A restartable scoring run: features, scores and exports as committed stages.

Every stage ends in a hand-off committed atomically (see `HandoffStore`).
A restart after a stop at any point skips the committed stages and redoes
only the unfinished one; a half-written attempt is never read, so no
hand-off holds a row twice or a row of an aborted attempt.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwise import config
from limitwise.operators import layers, scoring, sensitivity
from limitwise.plans.tables import Workspace, _fingerprint
from limitwise.session import checkpoint_root
from limitwise.sources.handoff import HandoffStore

# Raise this when a change of the code changes scores; stages of older versions are then not reused.
METHOD_VERSION = 2


class StopRequested(RuntimeError):
    """Raised to stop a run after a given stage (used to exercise restarts)."""


def method() -> str:
    """Everything that decides the scores besides the input: the fixed parameters and the code's version."""
    parameters = {name: value for name, value in vars(config).items() if name.isupper()}
    return f"{METHOD_VERSION}|{sorted(parameters.items())!r}"


def run_folder(spark: SparkSession, data_dir: str) -> str:
    """The run's folder: fixed for a given input and method, so a restart finds its own stages only."""
    tag = hashlib.sha1(f"{data_dir}|{_fingerprint(spark, data_dir)}|{method()}".encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/scoring-runs/{tag}"


def scoring_run(spark: SparkSession, data_dir: str, root: str, stop_after: str | None = None) -> DataFrame:
    """Run (or resume) the stages under `root`; returns the committed scores."""
    ws = Workspace(spark, data_dir, HandoffStore(spark, root))
    store = ws.store

    feats = ws.features()  # committed as this run's features hand-off
    if stop_after == "features":
        raise StopRequested("features")

    if not store.is_complete("scores"):
        store.write("scores", scoring.score_segments(feats))
    if not store.is_complete("sensitivity_summary"):
        result = sensitivity.sensitivity(feats)
        summary = sensitivity.overlaps(result).agg(F.avg("overlap_pct").alias("a")).select(
            F.coalesce(F.col("a"), F.lit(100.0)).alias("average_overlap_pct"),
            F.lit(result.n_variants).cast("int").alias("n_variants"),
            F.lit(result.n_top).cast("long").alias("n_top"),
        )
        store.write("sensitivity_summary", summary.coalesce(1), fmt="json")
    if stop_after == "scores":
        raise StopRequested("scores")

    if not store.is_complete("exports"):
        layer = layers.scored_layer(store.read("scores"))
        lines = layer.select("country", layers.feature_text(layer).alias("value"))
        store.write_partitioned("exports", lines, ["country"], fmt="text")
    return store.read("scores")


def resume_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the scoring run, resuming its committed stages if it ran before."""
    scores = scoring_run(spark, data_dir, run_folder(spark, data_dir))
    return scores.select("country", "segment_id", "score", "risk_tier")
