"""Safety score and risk tiers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limitwise import config
from limitwise.functions import risk


def score_columns(weights: Mapping[str, float] = config.BASE_WEIGHTS):
    """The score Column for a set of weights over the feature columns."""
    comps = {name: F.col(name) for name in weights}
    return risk.score(comps, weights, F.col("confidence"))


def score_segments(features: DataFrame, weights: Mapping[str, float] = config.BASE_WEIGHTS) -> DataFrame:
    """Add score (0-100, one decimal) and risk_tier to the feature rows."""
    return features.withColumn("score", score_columns(weights)).withColumn("risk_tier", risk.risk_tier(F.col("score")))


def classify_all(scored: DataFrame, low: DataFrame) -> DataFrame:
    """One tier per current segment: scored tiers for reliable rows, 'Insufficient data' otherwise."""
    rel = scored.select("country", "segment_id", F.lit(True).alias("reliable"), "score", "risk_tier")
    lc = low.select(
        "country", "segment_id", F.lit(False).alias("reliable"),
        F.lit(None).cast("double").alias("score"), F.lit(config.TIER_INSUFFICIENT).alias("risk_tier"),
    )
    return rel.unionByName(lc)
