"""Reports over the raw feeds and the landing job.

Each function takes the session and the folder holding the input tables and
returns a DataFrame with the report's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwise import config
from limitwise.functions import geometry as geo
from limitwise.functions.numeric import parse_decimal
from limitwise.operators import landing
from limitwise.plans.tables import Workspace
from limitwise.sources import feeds
from limitwise.sources.segment_table import SegmentTable

LANDED_COLUMNS = landing.UNIFIED_COLUMNS


def land_segment_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing job: current delivery per segment, harmonised, flagged and stacked.

    Writes the landed table and, beside it, the reliable and the
    low-confidence tables (the latter with its flag); returns the landed rows.
    """
    ws = Workspace.of(spark, data_dir)
    landed = ws.landed()
    store = ws.store
    if not store.is_complete("reliable"):
        store.write("reliable", landing.reliable(landed))
    if not store.is_complete("low_confidence"):
        store.write("low_confidence", landing.low_confidence(landed))
    return landed.select(*LANDED_COLUMNS)


def harmonise_india(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every India feed row in the unified schema, repeats and re-deliveries kept."""
    out = landing.harmonise_india(feeds.read_india(spark, data_dir))
    return out.select(
        "segment_id", "road_class", "speed_limit", "f85", "sample_size", "road_length_km",
        "urban_pc", "exclude_flag", "rank_pct", "delivered_at",
    )


def harmonise_thailand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Thailand feed row in the unified schema, repeats and re-deliveries kept."""
    out = landing.harmonise_thailand(feeds.read_thailand(spark, data_dir))
    return out.select(
        "segment_id", "road_class", "speed_limit", "f85", "sample_size", "road_length_km",
        "urban_pc", "analysis_status", "rank_pct", "delivered_at",
    )


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered rows of both feeds as (country, segment_id, delivered_at, f85, ok)."""
    ws = Workspace.of(spark, data_dir)
    return landing.unified_deliveries(ws.india_raw(), ws.thailand_raw()).select("country", "segment_id", "delivered_at", "f85", "ok")


def upsert_segment_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored segment table after merging every delivery of both feeds."""
    table = SegmentTable(spark, f"{Workspace.of(spark, data_dir).store.root}/segment-table")
    table.merge(deliveries(spark, data_dir), "all")
    return table.read().select(
        "country", "segment_id", "first_delivered_at", "current_delivered_at", "deliveries", "current_f85"
    )


def monthly_segment_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries into the stored segment table month by month; what each month did per country.

    Months are those of delivery in UTC. A stopped run goes on with the first
    month that isn't in the table.
    """
    store = Workspace.of(spark, data_dir).store
    if not store.is_complete("deliveries_by_month"):
        day = F.date_from_unix_date(F.floor(F.unix_seconds("delivered_at") / 86_400).cast("int"))
        rows = deliveries(spark, data_dir).withColumn("month", F.year(day) * 100 + F.month(day))
        store.write_partitioned("deliveries_by_month", rows, ["month"])
    delivered = store.read_partitioned("deliveries_by_month")
    table = SegmentTable(spark, f"{store.root}/monthly-segment-table")
    for row in delivered.select("month").distinct().orderBy("month").collect():
        table.merge(delivered.filter(F.col("month") == row["month"]), str(row["month"]))
    month = F.to_date(F.concat("batch", F.lit("01")), "yyyyMMdd")
    return table.history().filter("touched").select("country", month.alias("month"), "inserted", "updated", "segments", "reliable")


def detect_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which country each feed covers, from the bounds of all its vertices."""
    from limitwise.operators.profiling import feed_bounds, country_from_bounds

    parts = []
    for name in (feeds.INDIA_FEED, feeds.THAILAND_FEED):
        raw = feeds.read_table(spark, data_dir, name)
        parts.append(country_from_bounds(feed_bounds(raw, name)))
    return parts[0].unionByName(parts[1])


def parse_speed_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct posted-limit text of the India feed and the number it gives."""
    raw = feeds.read_india(spark, data_dir)
    counts = raw.groupBy(F.col("SpeedLimit").alias("limit_text")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("limit_text", parse_decimal(F.col("limit_text")).alias("speed_limit"), "rows")


def rescale_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, whether the ranked percentile arrives as a fraction (factor 100)."""
    ws = Workspace.of(spark, data_dir)
    india = landing.current_rank_factor(ws.india_raw(), "DISSOLVE_ID")
    thailand = landing.current_rank_factor(ws.thailand_raw(), "OBJECTID")
    return india.select(F.lit("India").alias("country"), "*").unionByName(
        thailand.select(F.lit("Thailand").alias("country"), "*")
    ).select("country", "max_raw", "factor", "non_null")


def low_confidence_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current segments failing the reliability rule, with the fields that decided it."""
    ws = Workspace.of(spark, data_dir)
    if not ws.store.is_complete("low_confidence"):
        ws.store.write("low_confidence", ws.low_confidence())
    low = ws.store.read("low_confidence")
    return low.select(
        "country", "segment_id", "sample_size", "exclude_flag", "analysis_status",
        F.lit(config.TIER_INSUFFICIENT).alias("risk_tier"),
    )


def id_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids of each feed and how many both share, as a guard before stacking."""
    ids_in = feeds.read_india(spark, data_dir).select(F.col("DISSOLVE_ID").alias("id")).where("id IS NOT NULL").distinct()
    ids_th = feeds.read_thailand(spark, data_dir).select(F.col("OBJECTID").cast("string").alias("id")).where("id IS NOT NULL").distinct()
    tagged = ids_in.select("id", F.lit(1).alias("a"), F.lit(0).alias("b")).unionByName(
        ids_th.select("id", F.lit(0).alias("a"), F.lit(1).alias("b"))
    )
    per_id = tagged.groupBy("id").agg(F.max("a").alias("a"), F.max("b").alias("b"))
    totals = per_id.agg(
        F.sum("a").cast("long").alias("ids_in"),
        F.sum("b").cast("long").alias("ids_th"),
        F.sum(F.col("a") * F.col("b")).cast("long").alias("common"),
    )
    smaller = F.least(F.coalesce(F.col("ids_in"), F.lit(0)), F.coalesce(F.col("ids_th"), F.lit(0)))
    return totals.select(
        F.coalesce(F.col("ids_in"), F.lit(0)).cast("long").alias("ids_in"),
        F.coalesce(F.col("ids_th"), F.lit(0)).cast("long").alias("ids_th"),
        F.coalesce(F.col("common"), F.lit(0)).cast("long").alias("common"),
        F.when(smaller > 0, 100.0 * F.col("common") / smaller).otherwise(F.lit(0.0)).alias("overlap_pct"),
    )


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct ids per feed, relative error ~1 %."""
    india = feeds.read_india(spark, data_dir).agg(F.approx_count_distinct("DISSOLVE_ID", rsd=0.01).alias("distinct_ids"))
    thailand = feeds.read_thailand(spark, data_dir).agg(F.approx_count_distinct("OBJECTID", rsd=0.01).alias("distinct_ids"))
    return india.select(F.lit("India").alias("country"), F.col("distinct_ids").cast("long")).unionByName(
        thailand.select(F.lit("Thailand").alias("country"), F.col("distinct_ids").cast("long"))
    )


def layer_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries that get map layers, with their position in text order."""
    from pyspark.sql import Window

    countries = Workspace.of(spark, data_dir).landed().select("country").distinct()
    # At most one row per country: a global window over this tiny set is fine.
    return countries.select(F.row_number().over(Window.orderBy("country")).cast("int").alias("position"), "country")


def line_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """A point lying on each reliable segment's line."""
    rel = Workspace.of(spark, data_dir).reliable()
    point = geo.line_point(F.col("geometry"))
    return rel.select("country", "segment_id", point["lon"].alias("lon"), point["lat"].alias("lat"))


def project_utm(spark: SparkSession, data_dir: str) -> DataFrame:
    """First vertex of every reliable segment in its country's UTM grid (metres)."""
    from limitwise.functions import utm

    rel = Workspace.of(spark, data_dir).reliable()
    first = F.get(F.col("geometry"), 0)
    pts = rel.select("country", "segment_id", first["lon"].alias("lon"), first["lat"].alias("lat"))
    out = utm.project_columns(pts, "lon", "lat", utm.country_meridian(F.col("country")))
    return out.select("country", "segment_id", "x", "y")


# DuckDB statement of the landed segments, used as an independent check of
# the Spark landing job: latest delivery per id, unified names, flags.
CURRENT_SEGMENTS_CTE = r"""
WITH ind AS (
  SELECT * FROM road_segments_in
  QUALIFY row_number() OVER (PARTITION BY DISSOLVE_ID ORDER BY delivered_at DESC) = 1
), tha AS (
  SELECT * FROM road_segments_th
  QUALIFY row_number() OVER (PARTITION BY OBJECTID ORDER BY delivered_at DESC) = 1
), ind_rank AS (
  SELECT max(CASE WHEN NOT isnan(RankedPercentile) THEN RankedPercentile END) AS m FROM ind
), tha_rank AS (
  SELECT max(CASE WHEN NOT isnan(RankedPercentile) THEN RankedPercentile END) AS m FROM tha
), landed AS (
  SELECT 'India' AS country, DISSOLVE_ID AS segment_id, class AS road_class,
    CASE WHEN regexp_full_match(regexp_replace(SpeedLimit, '^\s+|\s+$', '', 'g'),
                                '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(regexp_replace(SpeedLimit, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS speed_limit,
    CASE WHEN isnan(F85thPercentileSpeed) THEN NULL ELSE F85thPercentileSpeed END AS f85,
    CAST(Sample_Size_Total AS DOUBLE) AS sample_size,
    (CASE WHEN isnan(Shape_Length) THEN NULL ELSE Shape_Length END) / 1000.0 AS road_length_km,
    CASE WHEN isnan(UrbanPC) THEN NULL ELSE UrbanPC END AS urban_pc,
    (CASE WHEN isnan(RankedPercentile) THEN NULL ELSE RankedPercentile END)
      * (CASE WHEN (SELECT m FROM ind_rank) <= 1.0 THEN 100.0 ELSE 1.0 END) AS rank_pct,
    coalesce(ExcludeFromSpeedSPI = 0 AND Sample_Size_Total >= 1000, false) AS ok,
    delivered_at,
    ExcludeFromSpeedSPI AS exclude_flag, CAST(NULL AS VARCHAR) AS analysis_status,
    CASE WHEN isnan(PercentOverLimit) THEN NULL ELSE PercentOverLimit END AS percent_over,
    StreetImageLink AS link, geometry
  FROM ind
  UNION ALL
  SELECT 'Thailand', CAST(OBJECTID AS VARCHAR), RoadClass,
    CASE WHEN isnan(SpeedLimit) THEN NULL ELSE SpeedLimit END,
    CASE WHEN isnan(F85thPercentileSpeed) THEN NULL ELSE F85thPercentileSpeed END,
    CAST(SampleSizeTotal AS DOUBLE),
    (CASE WHEN isnan(Shape_Length) THEN NULL ELSE Shape_Length END) / 1000.0,
    CASE WHEN LandUse = 'URBAN' THEN 1.0 ELSE 0.0 END,
    (CASE WHEN isnan(RankedPercentile) THEN NULL ELSE RankedPercentile END)
      * (CASE WHEN (SELECT m FROM tha_rank) <= 1.0 THEN 100.0 ELSE 1.0 END),
    coalesce(AnalysisStatus = 'Valid' AND SampleSizeTotal >= 1000, false),
    delivered_at,
    CAST(NULL AS INTEGER), AnalysisStatus,
    CASE WHEN isnan(PercentOverLimit) THEN NULL ELSE PercentOverLimit END,
    StreetImageLink, geometry
  FROM tha
)
"""

LANDED_SEGMENTS_SQL = CURRENT_SEGMENTS_CTE + """
SELECT country, segment_id, road_class, speed_limit, f85, sample_size, road_length_km, urban_pc, rank_pct, ok, delivered_at
FROM landed
"""

LOW_CONFIDENCE_SQL = CURRENT_SEGMENTS_CTE + """
SELECT country, segment_id, sample_size, exclude_flag, analysis_status, 'Insufficient data' AS risk_tier
FROM landed WHERE NOT ok
"""

DELIVERY_TABLE_SQL = """
WITH d AS (
  SELECT 'India' AS country, DISSOLVE_ID AS segment_id, delivered_at,
         CASE WHEN isnan(F85thPercentileSpeed) THEN NULL ELSE F85thPercentileSpeed END AS f85
  FROM road_segments_in
  UNION ALL
  SELECT 'Thailand', CAST(OBJECTID AS VARCHAR), delivered_at,
         CASE WHEN isnan(F85thPercentileSpeed) THEN NULL ELSE F85thPercentileSpeed END
  FROM road_segments_th
)
SELECT country, segment_id, min(delivered_at) AS first_delivered_at, max(delivered_at) AS current_delivered_at,
       CAST(count(DISTINCT delivered_at) AS BIGINT) AS deliveries, arg_max({'f': f85}, delivered_at).f AS current_f85
FROM d GROUP BY country, segment_id
"""

PARSED_LIMITS_SQL = r"""
SELECT SpeedLimit AS limit_text,
  CASE WHEN regexp_full_match(regexp_replace(SpeedLimit, '^\s+|\s+$', '', 'g'),
                              '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(regexp_replace(SpeedLimit, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS speed_limit,
  CAST(count(*) AS BIGINT) AS rows
FROM road_segments_in GROUP BY SpeedLimit
"""

ID_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT DISSOLVE_ID AS id FROM road_segments_in WHERE DISSOLVE_ID IS NOT NULL),
     b AS (SELECT DISTINCT CAST(OBJECTID AS VARCHAR) AS id FROM road_segments_th WHERE OBJECTID IS NOT NULL),
     c AS (SELECT count(*) AS n FROM a JOIN b USING (id))
SELECT CAST((SELECT count(*) FROM a) AS BIGINT) AS ids_in, CAST((SELECT count(*) FROM b) AS BIGINT) AS ids_th,
       CAST((SELECT n FROM c) AS BIGINT) AS common,
       CASE WHEN least((SELECT count(*) FROM a), (SELECT count(*) FROM b)) > 0
            THEN 100.0 * (SELECT n FROM c) / least((SELECT count(*) FROM a), (SELECT count(*) FROM b)) ELSE 0.0 END AS overlap_pct
"""

# DuckDB statements of the per-row harmonisation of each feed: every row kept,
# the rank rescale decided over all rows of the feed.
HARMONISED_INDIA_SQL = r"""
WITH r AS (SELECT max(CASE WHEN NOT isnan(RankedPercentile) THEN RankedPercentile END) AS m FROM road_segments_in)
SELECT DISSOLVE_ID AS segment_id, class AS road_class,
  CASE WHEN regexp_full_match(regexp_replace(SpeedLimit, '^\s+|\s+$', '', 'g'),
                              '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(regexp_replace(SpeedLimit, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS speed_limit,
  CASE WHEN isnan(F85thPercentileSpeed) THEN NULL ELSE F85thPercentileSpeed END AS f85,
  CAST(Sample_Size_Total AS DOUBLE) AS sample_size,
  (CASE WHEN isnan(Shape_Length) THEN NULL ELSE Shape_Length END) / 1000.0 AS road_length_km,
  CASE WHEN isnan(UrbanPC) THEN NULL ELSE UrbanPC END AS urban_pc,
  ExcludeFromSpeedSPI AS exclude_flag,
  (CASE WHEN isnan(RankedPercentile) THEN NULL ELSE RankedPercentile END)
    * (CASE WHEN (SELECT m FROM r) <= 1.0 THEN 100.0 ELSE 1.0 END) AS rank_pct,
  delivered_at
FROM road_segments_in
"""

HARMONISED_THAILAND_SQL = """
WITH r AS (SELECT max(CASE WHEN NOT isnan(RankedPercentile) THEN RankedPercentile END) AS m FROM road_segments_th)
SELECT CAST(OBJECTID AS VARCHAR) AS segment_id, RoadClass AS road_class,
  CASE WHEN isnan(SpeedLimit) THEN NULL ELSE SpeedLimit END AS speed_limit,
  CASE WHEN isnan(F85thPercentileSpeed) THEN NULL ELSE F85thPercentileSpeed END AS f85,
  CAST(SampleSizeTotal AS DOUBLE) AS sample_size,
  (CASE WHEN isnan(Shape_Length) THEN NULL ELSE Shape_Length END) / 1000.0 AS road_length_km,
  CASE WHEN LandUse = 'URBAN' THEN 1.0 ELSE 0.0 END AS urban_pc,
  AnalysisStatus AS analysis_status,
  (CASE WHEN isnan(RankedPercentile) THEN NULL ELSE RankedPercentile END)
    * (CASE WHEN (SELECT m FROM r) <= 1.0 THEN 100.0 ELSE 1.0 END) AS rank_pct,
  delivered_at
FROM road_segments_th
"""

# DuckDB statement of the rank rescale decision over the current rows of each feed.
RANK_RESCALE_SQL = """
WITH cur AS (
  SELECT 'India' AS country, RankedPercentile AS r FROM road_segments_in
  QUALIFY row_number() OVER (PARTITION BY DISSOLVE_ID ORDER BY delivered_at DESC) = 1
  UNION ALL
  SELECT 'Thailand', RankedPercentile FROM road_segments_th
  QUALIFY row_number() OVER (PARTITION BY OBJECTID ORDER BY delivered_at DESC) = 1
), v AS (SELECT country, CASE WHEN isnan(r) THEN NULL ELSE r END AS r FROM cur)
SELECT country, max(r) AS max_raw, CASE WHEN max(r) <= 1.0 THEN 100.0 ELSE 1.0 END AS factor,
       CAST(count(r) AS BIGINT) AS non_null
FROM v GROUP BY country
"""

# DuckDB statement of the country detection from the vertex bounds of each feed.
DETECTED_COUNTRY_SQL = """
WITH v AS (
  SELECT 'road_segments_in' AS table_name, unnest(geometry) AS p FROM road_segments_in
  UNION ALL
  SELECT 'road_segments_th', unnest(geometry) FROM road_segments_th
), b AS (
  SELECT table_name, min(p.lon) AS min_lon, max(p.lon) AS max_lon, min(p.lat) AS min_lat, max(p.lat) AS max_lat
  FROM v GROUP BY table_name
)
SELECT table_name, min_lon, max_lon, min_lat, max_lat,
  CASE
    WHEN min_lon >= 68 AND max_lon <= 97 AND min_lat >= 8 AND max_lat <= 37 THEN 'India'
    WHEN min_lon >= 97 AND max_lon <= 106 AND min_lat >= 5 AND max_lat <= 21 THEN 'Thailand'
    WHEN (min_lon + max_lon) / 2 BETWEEN 68 AND 97 AND (min_lat + max_lat) / 2 BETWEEN 8 AND 37 THEN 'India'
    WHEN (min_lon + max_lon) / 2 BETWEEN 97 AND 106 AND (min_lat + max_lat) / 2 BETWEEN 5 AND 21 THEN 'Thailand'
  END AS country
FROM b
"""

# DuckDB statement of the sorted list of countries that get map layers.
LAYER_COUNTRIES_SQL = """
WITH c AS (
  SELECT DISTINCT 'India' AS country FROM road_segments_in
  UNION SELECT DISTINCT 'Thailand' FROM road_segments_th
)
SELECT CAST(row_number() OVER (ORDER BY country) AS INTEGER) AS position, country FROM c
"""
