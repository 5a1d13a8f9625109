"""Scoring job and the reports over scores, tiers and ranking stability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limitwise import config
from limitwise.functions import risk
from limitwise.functions.numeric import round_half_even
from limitwise.operators import scoring, sensitivity
from limitwise.plans.feature_reports import RELIABLE_FEATURES_CTE
from limitwise.plans.tables import Workspace

SCORE_COLUMNS = ["country", "segment_id", "score", "risk_tier"]


def _sensitivity(ws: Workspace) -> sensitivity.Sensitivity:
    """Per-segment variant flags, written once, with the top-set size and variant count (memoised)."""
    if ws.sensitivity is None:
        ws.sensitivity = sensitivity.sensitivity(ws.features())
    return ws.sensitivity


def _corr_frame(scored: DataFrame, landed: DataFrame, keys: list[str]) -> DataFrame:
    pairs = scored.select("country", "segment_id", "score").join(
        landed.select("country", "segment_id", "rank_pct"), ["country", "segment_id"]
    ).filter(F.col("score").isNotNull() & F.col("rank_pct").isNotNull())
    agg = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.corr("score", "rank_pct").alias("_r"),
        F.stddev_pop("score").alias("_sx"),
        F.stddev_pop("rank_pct").alias("_sy"),
    )
    good = (F.col("pairs") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return agg.select(*keys, F.col("pairs").cast("long"), F.when(good, F.col("_r")).alias("correlation"))


def corr_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of score with the feeds' ranked percentile, reliable rows."""
    ws = Workspace.of(spark, data_dir)
    one = _corr_frame(ws.scored(), ws.landed(), [])
    return one.select("pairs", "correlation", (F.col("correlation") < config.WEAK_CORRELATION).alias("weak"))


def corr_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same correlation per country with reliable rows."""
    ws = Workspace.of(spark, data_dir)
    countries = ws.reliable().select("country").distinct()
    per = _corr_frame(ws.scored(), ws.landed(), ["country"])
    return countries.join(per, "country", "left").select(
        "country", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), "correlation"
    )


def sensitivity_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    result = _sensitivity(ws)
    n_top, n_variants = result.n_top, result.n_variants
    over = sensitivity.overlaps(result)
    corr = corr_rank(spark, data_dir).select(F.col("correlation").alias("correlation_with_ranked_percentile"))
    avg = over.agg(F.avg("overlap_pct").alias("a"))
    return avg.crossJoin(corr).select(
        F.coalesce(F.col("a"), F.lit(100.0)).alias("average_overlap_pct"),
        F.lit(n_variants).cast("int").alias("n_variants"),
        F.lit(n_top).cast("long").alias("n_top"),
        (F.coalesce(F.col("a"), F.lit(100.0)) > config.ROBUST_OVERLAP_PCT).alias("robust"),
        "correlation_with_ranked_percentile",
    )


def sensitivity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row stability summary; also committed as a one-row JSON hand-off."""
    ws = Workspace.of(spark, data_dir)
    if not ws.store.is_complete("sensitivity_summary"):
        ws.store.write("sensitivity_summary", sensitivity_frame(spark, data_dir).coalesce(1), fmt="json")
    return ws.store.read(
        "sensitivity_summary", fmt="json",
        schema="average_overlap_pct double, n_variants int, n_top bigint, robust boolean, correlation_with_ranked_percentile double",
    )


def score_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring job: score and tier of every reliable segment, committed as the scored table.

    The one-row sensitivity summary is committed beside it.
    """
    ws = Workspace.of(spark, data_dir)
    if not ws.store.is_complete("scored"):
        ws.store.write("scored", ws.scored())
    sensitivity_summary(spark, data_dir)
    return ws.store.read("scored").select(*SCORE_COLUMNS)


def score_without_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores when neither zone layers nor a density raster exist: exposure = urban flag."""
    return Workspace.of(spark, data_dir).scored(False, False).select(*SCORE_COLUMNS)


def classify_all_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tier per current segment; low-confidence rows are 'Insufficient data'."""
    ws = Workspace.of(spark, data_dir)
    return scoring.classify_all(ws.scored(), ws.low_confidence())


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments per (country, tier) and their share of all current segments."""
    classified = classify_all_segments(spark, data_dir)
    counts = classified.groupBy("country", "risk_tier").agg(F.count(F.lit(1)).alias("segments"))
    total = classified.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "country", "risk_tier", F.col("segments").cast("long"),
        round_half_even(100.0 * F.col("segments") / F.col("_total"), 2).alias("pct_of_all"),
    )


def top10_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-scoring reliable segments, ties by country then id."""
    scored = Workspace.of(spark, data_dir).scored().filter(F.col("score").isNotNull())
    top = scored.orderBy(F.desc("score"), "country", "segment_id").limit(10)
    # At most ten rows: numbering them with a global window is bounded.
    w = Window.orderBy(F.desc("score"), "country", "segment_id")
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "country", "segment_id", "score", "risk_tier", "road_class", "speed_limit", "f85",
    )


def top_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline top 20 % of reliable segments by score (NULL last, ties by key)."""
    ws = Workspace.of(spark, data_dir)
    members = _sensitivity(ws).rows.filter(F.col("member")[0]).select("country", "segment_id")
    return members.join(ws.scored().select("country", "segment_id", "score"), ["country", "segment_id"])


def variant_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each weight variant, the share of the baseline top set it keeps."""
    ws = Workspace.of(spark, data_dir)
    return sensitivity.overlaps(_sensitivity(ws))


def flip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment, in how many variants its top-set membership differs from the baseline."""
    return sensitivity.flips(_sensitivity(Workspace.of(spark, data_dir)))


def zone_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per helmet-use zone: segments, mean score and tier counts."""
    scored = Workspace.of(spark, data_dir).scored()
    return scored.groupBy("country", "zone_id").agg(
        F.max("helmet_rate").alias("helmet_rate"),
        F.count(F.lit(1)).alias("segments"),
        F.avg("score").alias("mean_score"),
        F.count_if(F.col("risk_tier") == config.TIER_HIGH).alias("high"),
        F.count_if(F.col("risk_tier") == config.TIER_MEDIUM).alias("medium"),
        F.count_if(F.col("risk_tier") == config.TIER_LOW).alias("low"),
    ).select(
        "country", F.col("zone_id").cast("int"), "helmet_rate", F.col("segments").cast("long"), "mean_score",
        F.col("high").cast("long"), F.col("medium").cast("long"), F.col("low").cast("long"),
    )


def tier_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map colour, line weight and opacity of every tier present, with its count."""
    classified = classify_all_segments(spark, data_dir)
    counts = classified.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("segments"))
    return counts.select(
        "risk_tier",
        risk.tier_colour(F.col("risk_tier")).alias("colour"),
        risk.tier_weight(F.col("risk_tier")).cast("int").alias("weight"),
        F.lit(config.LINE_OPACITY).alias("opacity"),
        F.col("segments").cast("long"),
    )


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published summary table (metric, value), written as a CSV file with a header."""
    store = Workspace.of(spark, data_dir).store
    if not store.is_complete("summary_csv"):
        store.write("summary_csv", _summary(spark, data_dir).coalesce(1), fmt="csv", header="true")
    return store.read("summary_csv", fmt="csv", schema="metric string, value double", header="true")


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    scored = ws.scored()
    landed = ws.landed()
    counts = landed.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("ok")).alias("reliable"),
        F.count_if(~F.col("ok")).alias("low"),
    )
    stats = scored.agg(
        F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
        F.avg("speed_gap").alias("mean_gap"),
        F.avg("limit_gap").alias("mean_limit_gap"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("limit_gap") > 0).alias("above"),
    )
    sens = sensitivity_summary(spark, data_dir)
    one = counts.crossJoin(stats).crossJoin(sens)
    fixed = [
        ("total_segments", F.col("total").cast("double")),
        ("reliable_segments", F.col("reliable").cast("double")),
        ("low_confidence_segments", F.col("low").cast("double")),
        ("mean_speed_safety_score", round_half_even(F.col("mean_score"), 2)),
        ("max_speed_safety_score", F.col("max_score")),
        ("mean_speed_gap_kmh", round_half_even(F.col("mean_gap"), 2)),
        ("correlation_speed_safety_score_vs_ranked_percentile", round_half_even(F.col("correlation_with_ranked_percentile"), 4)),
        ("sensitivity_avg_top20pct_overlap_pct", round_half_even(F.col("average_overlap_pct"), 2)),
        ("mean_speed_limit_gap_kmh", round_half_even(F.col("mean_limit_gap"), 2)),
        ("pct_segments_posted_above_recommendation", round_half_even(100.0 * F.col("above") / F.col("n"), 1)),
    ]
    fixed_rows = one.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), v.cast("double").alias("value")) for m, v in fixed])).alias("r")
    ).select("r.metric", "r.value")
    tiers = scoring.classify_all(scored, ws.low_confidence()).groupBy("risk_tier").agg(F.count(F.lit(1)).alias("c"))
    tier_rows = tiers.crossJoin(counts.select("total")).select(
        F.explode(F.array(
            F.struct(F.concat(F.lit("risk_tier_count_"), F.regexp_replace("risk_tier", " ", "_")).alias("metric"),
                     F.col("c").cast("double").alias("value")),
            F.struct(F.concat(F.lit("risk_tier_pct_"), F.regexp_replace("risk_tier", " ", "_")).alias("metric"),
                     round_half_even(100.0 * F.col("c") / F.col("total"), 2).alias("value")),
        )).alias("r")
    ).select("r.metric", "r.value")
    return fixed_rows.unionByName(tier_rows)


# DuckDB statement of the score without exposure layers (exposure = urban
# flag), an independent check of the score and tier expressions.
URBAN_ONLY_SCORES_SQL = RELIABLE_FEATURES_CTE + """
, s AS (
  SELECT country, segment_id,
    round_even(((((speed_gap_norm * 0.30) + (road_mismatch * 0.25)) + ((band * urban_flag) * 0.30)) + (urban_flag * 0.15))
               * confidence * 100.0 * 10.0, 0) / 10.0 AS score
  FROM normed
)
SELECT country, segment_id, score,
  CASE WHEN score >= 70 THEN 'High risk' WHEN score >= 40 THEN 'Medium risk' ELSE 'Low risk' END AS risk_tier
FROM s
"""
