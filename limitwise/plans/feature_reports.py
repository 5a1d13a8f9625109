"""Per-segment feature reports over the reliable segments.

All read the committed features hand-off and project the report's columns,
so each report is a single scan of that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwise import config
from limitwise.functions import risk
from limitwise.operators import features as feature_ops
from limitwise.plans.landing_reports import CURRENT_SEGMENTS_CTE
from limitwise.plans.tables import Workspace


def _features(spark: SparkSession, data_dir: str, zones: bool = True, density: bool = True) -> DataFrame:
    return Workspace.of(spark, data_dir).features(zones, density)


def build_segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature job: every risk feature of the reliable segments, as the features hand-off.

    The hand-off is committed under the shared stage folder; the
    low-confidence table is committed beside it.
    """
    ws = Workspace.of(spark, data_dir)
    feats = ws.features()
    if not ws.store.is_complete("low_confidence"):
        ws.store.write("low_confidence", ws.low_confidence())
    return feats.select(*feature_ops.FEATURE_COLUMNS)


def _keyed(spark: SparkSession, data_dir: str, *cols, zones: bool = True, density: bool = True) -> DataFrame:
    return _features(spark, data_dir, zones, density).select("country", "segment_id", *cols)


def speed_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed(spark, data_dir, "speed_gap", zones=False, density=False)


def speed_gap_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed(spark, data_dir, "speed_gap_norm", zones=False, density=False)


def road_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed(spark, data_dir, "road_mismatch", zones=False, density=False)


def urban_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed(spark, data_dir, "urban_flag", zones=False, density=False)


def confidence_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed(spark, data_dir, "confidence", zones=False, density=False)


def fatality_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed(spark, data_dir, "band", zones=False, density=False)


def bio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed(spark, data_dir, "bio_risk")


def recommended_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed(spark, data_dir, "recommended", "limit_gap")


def street_link(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed(spark, data_dir, "url", zones=False, density=False)


def helmet_risk_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed(spark, data_dir, "helmet_risk_norm")


def density_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed(spark, data_dir, "pop_density_raw", "pop_density_norm")


def zonal_density_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace.of(spark, data_dir).densities().select("country", "segment_id", "pop_density_raw", "cells")


def vru_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed(spark, data_dir, "vru_exposure")


def weighted_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unclipped null-aware blend of the three exposure components."""
    comps = feature_ops.vru_components(True, True)
    return _features(spark, data_dir).select("country", "segment_id", risk.weighted_blend(comps).alias("blend"))


def vru_two_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure with helmet zones but no density raster."""
    return _keyed(spark, data_dir, "vru_exposure", zones=True, density=False)


def vru_urban_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure with neither zones nor raster: the urban flag alone."""
    return _keyed(spark, data_dir, "vru_exposure", zones=False, density=False)


def zone_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace.of(spark, data_dir).zones()


def zone_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone strictly containing each reliable segment's line point (lowest id), else NULL."""
    within = F.col("matched") == "within"
    return Workspace.of(spark, data_dir).placements().select(
        "country", "segment_id",
        F.when(within, F.col("zone_id")).alias("zone_id"),
        F.when(within, F.col("helmet_rate")).alias("helmet_rate"),
    )


def zone_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace.of(spark, data_dir).placements().select("country", "segment_id", "zone_id", "helmet_rate", "matched")


def class_limit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """India secondary roads posted at 55 km/h, counted per mismatch value."""
    feats = _features(spark, data_dir, zones=False, density=False)
    picked = feats.filter(
        (F.col("country") == "India") & (F.col("road_class") == "secondary") & (F.col("speed_limit") == 55)
    )
    return picked.groupBy("road_mismatch").agg(F.count(F.lit(1)).alias("segments"))


def density_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reliable segments per country with a density value, before mean fill."""
    agg = Workspace.of(spark, data_dir).densities().groupBy("country").agg(
        F.count(F.lit(1)).alias("n"), F.count("pop_density_raw").alias("covered")
    )
    pct = F.rint(100.0 * F.col("covered") / F.col("n") * 10.0) / 10.0
    return agg.select("country", pct.alias("coverage_pct"), (pct == 0).alias("no_raster"))


def limit_review_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and ranged road class: posted versus recommended limits."""
    feats = _features(spark, data_dir).filter(F.col("road_class").isin(list(config.SAFE_SYSTEM_RANGES)))
    agg = feats.groupBy("country", "road_class").agg(
        F.count(F.lit(1)).alias("segments"),
        F.avg("speed_limit").alias("mean_posted"),
        F.avg("recommended").alias("mean_recommended"),
        F.count_if(F.col("limit_gap") > 0).alias("above"),
    )
    return agg.select(
        "country", "road_class", F.col("segments").cast("long"), "mean_posted", "mean_recommended",
        F.col("above").cast("long"), (100.0 * F.col("above") / F.col("segments")).alias("above_pct"),
    )


# DuckDB statements of the row-local features over reliable rows, as
# independent checks of the Spark expressions.
RELIABLE_FEATURES_CTE = CURRENT_SEGMENTS_CTE + """
, rel AS (
  SELECT *,
    CASE WHEN f85 - speed_limit < 0 THEN 0.0 ELSE f85 - speed_limit END AS speed_gap,
    CASE road_class WHEN 'motorway' THEN 110.0 WHEN 'trunk' THEN 90.0 WHEN 'primary' THEN 70.0
      WHEN 'secondary' THEN 60.0 WHEN 'tertiary' THEN 50.0 WHEN 'residential' THEN 30.0
      WHEN 'living_street' THEN 20.0 WHEN 'unclassified' THEN 40.0 END AS class_max,
    CASE WHEN urban_pc > 0.5 THEN 1.0 ELSE 0.0 END AS urban_flag,
    CASE WHEN speed_limit <= 20 THEN 0.05 WHEN speed_limit <= 30 THEN 0.10 WHEN speed_limit <= 40 THEN 0.30
      WHEN speed_limit <= 50 THEN 0.80 WHEN speed_limit <= 60 THEN 0.90 WHEN speed_limit > 60 THEN 1.00 END AS band,
    CASE WHEN road_length_km > 10 THEN 0.5 ELSE 1.0 END AS confidence
  FROM landed WHERE ok
), feat AS (
  SELECT *,
    CASE WHEN (CASE WHEN speed_limit - class_max < 0 THEN 0.0 ELSE speed_limit - class_max END) / class_max > 1 THEN 1.0
         ELSE (CASE WHEN speed_limit - class_max < 0 THEN 0.0 ELSE speed_limit - class_max END) / class_max END AS road_mismatch,
    coalesce(speed_gap, 0.0) AS gap_filled
  FROM rel
), gstats AS (SELECT min(gap_filled) AS lo, max(gap_filled) AS hi FROM feat
), normed AS (
  SELECT feat.*, CASE WHEN hi > lo THEN (gap_filled - lo) / (hi - lo) ELSE 0.0 END AS speed_gap_norm
  FROM feat, gstats
)
"""

SPEED_GAP_SQL = RELIABLE_FEATURES_CTE + "SELECT country, segment_id, speed_gap FROM normed"
SPEED_GAP_NORM_SQL = RELIABLE_FEATURES_CTE + "SELECT country, segment_id, speed_gap_norm FROM normed"
ROAD_MISMATCH_SQL = RELIABLE_FEATURES_CTE + "SELECT country, segment_id, road_mismatch FROM normed"
URBAN_FLAG_SQL = RELIABLE_FEATURES_CTE + "SELECT country, segment_id, urban_flag FROM normed"
CONFIDENCE_WEIGHT_SQL = RELIABLE_FEATURES_CTE + "SELECT country, segment_id, confidence FROM normed"
FATALITY_BAND_SQL = RELIABLE_FEATURES_CTE + "SELECT country, segment_id, band FROM normed"
URBAN_ONLY_EXPOSURE_SQL = RELIABLE_FEATURES_CTE + "SELECT country, segment_id, urban_flag AS vru_exposure FROM normed"
SECONDARY_AT_55_SQL = RELIABLE_FEATURES_CTE + """
SELECT road_mismatch, CAST(count(*) AS BIGINT) AS segments FROM normed
WHERE country = 'India' AND road_class = 'secondary' AND speed_limit = 55 GROUP BY road_mismatch
"""
