"""Reports of the streaming intake: current segments, reliability counts, daily volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwise.plans.tables import Workspace
from limitwise.streaming import deliveries


def _ingested(spark: SparkSession, data_dir: str) -> str:
    """Folder of the intake stream's tables, brought up to date with the input."""
    ws = Workspace.of(spark, data_dir)
    return deliveries.ingest(spark, data_dir, f"{ws.store.root}/stream")


def stream_segment_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current segment table kept up to date from both feeds read as streams."""
    return deliveries.current_segments(spark, _ingested(spark, data_dir)).select(
        "country", "segment_id", "first_delivered_at", "current_delivered_at",
        F.col("deliveries").cast("long"), "current_f85",
    )


def stream_reliability_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliable / low-confidence current segments per country, from the streamed feeds."""
    return deliveries.reliability_counts(spark, _ingested(spark, data_dir)).select(
        "country", "ok", F.col("segments").cast("long")
    )


def stream_delivery_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily landing volumes per country from the streamed feeds, late rows in their own day."""
    return deliveries.daily_windows(spark, _ingested(spark, data_dir)).select(
        "country", "day", F.col("rows").cast("long"), F.col("ids").cast("long"), F.col("late").cast("long")
    )


# DuckDB statements of what the streamed tables hold once all input has arrived.
STREAM_RELIABILITY_SQL = """
WITH d AS (
  SELECT 'India' AS country, DISSOLVE_ID AS segment_id, delivered_at,
         coalesce(ExcludeFromSpeedSPI = 0 AND Sample_Size_Total >= 1000, false) AS ok
  FROM road_segments_in
  UNION ALL
  SELECT 'Thailand', CAST(OBJECTID AS VARCHAR), delivered_at,
         coalesce(AnalysisStatus = 'Valid' AND SampleSizeTotal >= 1000, false)
  FROM road_segments_th
), cur AS (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY country, segment_id ORDER BY delivered_at DESC) = 1
)
SELECT country, ok, CAST(count(*) AS BIGINT) AS segments FROM cur GROUP BY country, ok
"""

STREAM_WINDOWS_SQL = """
WITH d AS (
  SELECT DISTINCT 'India' AS country, DISSOLVE_ID AS segment_id, delivered_at, measured_to FROM road_segments_in
  UNION
  SELECT DISTINCT 'Thailand', CAST(OBJECTID AS VARCHAR), delivered_at, measured_to FROM road_segments_th
)
SELECT country, CAST(delivered_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT segment_id) AS BIGINT) AS ids,
       CAST(count(*) FILTER (WHERE delivered_at > measured_to + INTERVAL 30 DAY) AS BIGINT) AS late
FROM d GROUP BY country, CAST(delivered_at AS DATE)
"""
