"""Exploration reports over the raw feeds and the landed segments."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwise import config
from limitwise.functions import geometry as geo
from limitwise.functions.numeric import nan_to_null, parse_decimal
from limitwise.operators import profiling, summaries
from limitwise.operators.ranking import exact_percentiles
from limitwise.plans.landing_reports import CURRENT_SEGMENTS_CTE
from limitwise.plans.tables import Workspace
from limitwise.sources import feeds

# Stored month summaries are named for the last month they hold.
SUMMARY_STAGE = "field-summary-"
FEEDS = (feeds.INDIA_FEED, feeds.THAILAND_FEED)

# Key numeric fields summarised per feed, in report order.
DESCRIBED_FIELDS = [
    "F85thPercentileSpeed",
    "SpeedLimit",
    "Sample_Size_Total",
    "SampleSize_avg",
    "RoadLength",
    "UrbanPC",
    "PercentOverLimit",
    "RankedPercentile",
]


def _fields_of(raw: DataFrame) -> dict:
    out = {}
    for name in DESCRIBED_FIELDS:
        if name not in raw.columns:
            continue
        col = F.col(name)
        if name == "SpeedLimit" and dict(raw.dtypes)[name] == "string":
            col = parse_decimal(col)
        out[name] = col
    return out


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types of each raw feed as stored, its row count and detected country.

    The columns come from the files' own schema (footer metadata), so a feed
    that drifted from its declared schema shows here as it is.
    """
    parts = []
    for name in FEEDS:
        stored = spark.read.parquet(feeds.table_path(data_dir, name))
        raw = feeds.read_table(spark, data_dir, name)
        country = profiling.country_from_bounds(profiling.feed_bounds(raw, name))
        parts.append(profiling.schema_profile(spark, stored, name, country))
    return parts[0].unionByName(parts[1])


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN in doubles) per column of each raw feed."""
    parts = [profiling.null_counts(feeds.read_table(spark, data_dir, name), name) for name in FEEDS]
    return parts[0].unionByName(parts[1])


def _describe(spark: SparkSession, data_dir: str, approximate: bool) -> DataFrame:
    longs = []
    for name in FEEDS:
        raw = feeds.read_table(spark, data_dir, name)
        longs.append(profiling.long_values(raw, name, _fields_of(raw)))
    return profiling.describe(longs[0].unionByName(longs[1]), ["table_name", "field"], approximate=approximate)


def describe_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, exact quartiles, max of the key fields of each feed."""
    return _describe(spark, data_dir, approximate=False)


def approx_describe_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """As describe_fields with quartiles from a bounded-memory sketch (rank error 0.01 %)."""
    return _describe(spark, data_dir, approximate=True)


def monthly_field_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description of the key fields of each feed after every month of delivery (UTC).

    Each month's own summary is stored. Only months after the last stored one
    are read from the feeds, so a month must be complete when it is added;
    adding it again changes nothing.
    """
    store = Workspace.of(spark, data_dir).store
    last = max(store.committed(SUMMARY_STAGE), default=None)
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("delivered_at") / 86_400).cast("int")), "month")
    values = None
    for name in FEEDS:
        raw = feeds.read_table(spark, data_dir, name)
        if last:
            after = datetime(int(last[:4]) + int(last[4:]) // 12, int(last[4:]) % 12 + 1, 1, tzinfo=UTC)
            raw = raw.filter(F.col("delivered_at") >= F.timestamp_seconds(F.lit(int(after.timestamp()))))
        pairs = F.array(*(F.struct(F.lit(field).alias("field"), nan_to_null(value.cast("double")).alias("value"))
                          for field, value in _fields_of(raw).items()))
        rows = raw.select(F.lit(name).alias("table_name"), month.alias("month"), F.inline(pairs))
        values = rows if values is None else values.unionByName(rows)
    new = summaries.summarise(values, ["table_name", "month", "field"]).persist()
    try:
        newest = new.agg(F.date_format(F.max("month"), "yyyyMM")).first()[0]
        if newest:
            store.write(f"{SUMMARY_STAGE}{newest}", new)
    finally:
        new.unpersist()
    stored = [store.read(f"{SUMMARY_STAGE}{stage}") for stage in store.committed(SUMMARY_STAGE)] or [new]
    return summaries.running_description(reduce(DataFrame.unionByName, stored), ["table_name", "field"], "month").select(
        "table_name", "month", "field", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def _raw_gap(landed: DataFrame) -> F.Column:
    return F.col("f85") - F.col("speed_limit")


def anomaly_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments driven > 20 km/h over the limit while reporting no vehicle over it."""
    landed = Workspace.of(spark, data_dir).landed()
    flagged = landed.filter((_raw_gap(landed) > config.ANOMALY_GAP_KMH) & (F.col("percent_over") == 0))
    return flagged.select(
        "country", "segment_id", "road_class", "speed_limit", "f85", F.col("percent_over").alias("percent_over")
    )


def anomaly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and share of current segments carrying the anomaly."""
    landed = Workspace.of(spark, data_dir).landed()
    flag = (_raw_gap(landed) > config.ANOMALY_GAP_KMH) & (F.col("percent_over") == 0)
    agg = landed.agg(F.count_if(F.coalesce(flag, F.lit(False))).alias("flagged"), F.count(F.lit(1)).alias("total"))
    return agg.select(
        F.col("flagged").cast("long"), F.col("total").cast("long"),
        F.when(F.col("total") > 0, 100.0 * F.col("flagged") / F.col("total")).alias("pct"),
    )


def long_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and share of current segments longer than 10 km (from shape length)."""
    landed = Workspace.of(spark, data_dir).landed()
    agg = landed.agg(
        F.count_if(F.coalesce(F.col("road_length_km") > config.LONG_SEGMENT_KM, F.lit(False))).alias("long"),
        F.count(F.lit(1)).alias("total"),
    )
    return agg.select(
        F.col("long").cast("long"), F.col("total").cast("long"),
        F.when(F.col("total") > 0, 100.0 * F.col("long") / F.col("total")).alias("pct"),
    )


def gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw speed gap (F85 minus limit) of current segments in 60 equal bins."""
    landed = Workspace.of(spark, data_dir).landed()
    values = landed.select(_raw_gap(landed).alias("value")).filter(F.col("value").isNotNull())
    stats = values.agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    return profiling.equal_width_histogram(spark, values, 60, F.col("_lo"), F.col("_hi"), stats)


def sample_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample sizes clipped at their 99th percentile, in 50 equal bins."""
    landed = Workspace.of(spark, data_dir).landed()
    present = landed.select(F.col("sample_size").alias("value")).filter(F.col("value").isNotNull())
    p99 = exact_percentiles(present.withColumn("_all", F.lit(0)), ["_all"], "value", [0.99])
    stats = present.agg(F.min("value").alias("_lo")).crossJoin(p99.select(F.col("_q")[0].alias("_hi")))
    clipped = present.crossJoin(F.broadcast(stats.select("_hi"))).select(
        F.least(F.col("value"), F.col("_hi")).alias("value")
    )
    return profiling.equal_width_histogram(spark, clipped, 50, F.col("_lo"), F.col("_hi"), stats)


def layer_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box and centre of all current segment lines per country."""
    landed = Workspace.of(spark, data_dir).landed()
    x0, x1, y0, y1 = geo.line_bounds(F.col("geometry"))
    per_row = landed.select("country", x0.alias("a"), x1.alias("b"), y0.alias("c"), y1.alias("d")).filter(
        F.col("a").isNotNull()
    )
    agg = per_row.groupBy("country").agg(
        F.min("a").alias("min_lon"), F.max("b").alias("max_lon"), F.min("c").alias("min_lat"), F.max("d").alias("max_lat")
    )
    return agg.select(
        "*",
        ((F.col("min_lon") + F.col("max_lon")) / 2.0).alias("centre_lon"),
        ((F.col("min_lat") + F.col("max_lat")) / 2.0).alias("centre_lat"),
    )


def delivery_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and measurement month: distinct rows, longest lag, rows landing > 30 days late."""
    india = feeds.read_india(spark, data_dir).select(
        F.lit("India").alias("country"), F.col("DISSOLVE_ID").alias("id"), "measured_to", "delivered_at"
    )
    thailand = feeds.read_thailand(spark, data_dir).select(
        F.lit("Thailand").alias("country"), F.col("OBJECTID").cast("string").alias("id"), "measured_to", "delivered_at"
    )
    rows = india.unionByName(thailand).dropDuplicates(["country", "id", "delivered_at"])
    lag = (F.unix_micros("delivered_at") - F.unix_micros("measured_to")) / 86_400_000_000.0
    return rows.withColumn("lag_days", lag).groupBy("country", "measured_to").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("lag_days").alias("max_lag_days"),
        F.count_if(F.col("lag_days") > 30).alias("late"),
    ).select("country", "measured_to", F.col("rows").cast("long"), "max_lag_days", F.col("late").cast("long"))


# DuckDB statements of the exact exploration reports, as independent checks.

ANOMALY_FLAG_SQL = CURRENT_SEGMENTS_CTE + """
SELECT country, segment_id, road_class, speed_limit, f85, percent_over FROM landed
WHERE f85 - speed_limit > 20 AND percent_over = 0
"""

ANOMALY_SHARE_SQL = CURRENT_SEGMENTS_CTE + """
SELECT CAST(count(*) FILTER (WHERE f85 - speed_limit > 20 AND percent_over = 0) AS BIGINT) AS flagged,
       CAST(count(*) AS BIGINT) AS total,
       100.0 * count(*) FILTER (WHERE f85 - speed_limit > 20 AND percent_over = 0) / count(*) AS pct
FROM landed
"""

LONG_SHARE_SQL = CURRENT_SEGMENTS_CTE + """
SELECT CAST(count(*) FILTER (WHERE road_length_km > 10) AS BIGINT) AS long, CAST(count(*) AS BIGINT) AS total,
       100.0 * count(*) FILTER (WHERE road_length_km > 10) / count(*) AS pct
FROM landed
"""

LAYER_BOUNDS_SQL = CURRENT_SEGMENTS_CTE + """
, v AS (SELECT country, unnest(geometry) AS p FROM landed WHERE geometry IS NOT NULL)
SELECT country, min(p.lon) AS min_lon, max(p.lon) AS max_lon, min(p.lat) AS min_lat, max(p.lat) AS max_lat,
       (min(p.lon) + max(p.lon)) / 2 AS centre_lon, (min(p.lat) + max(p.lat)) / 2 AS centre_lat
FROM v GROUP BY country
"""

DELIVERY_LAG_SQL = """
WITH r AS (
  SELECT DISTINCT 'India' AS country, DISSOLVE_ID AS id, measured_to, delivered_at FROM road_segments_in
  UNION
  SELECT DISTINCT 'Thailand', CAST(OBJECTID AS VARCHAR), measured_to, delivered_at FROM road_segments_th
), l AS (
  SELECT country, measured_to, (epoch_us(delivered_at) - epoch_us(measured_to)) / 86400000000.0 AS lag_days FROM r
)
SELECT country, measured_to, CAST(count(*) AS BIGINT) AS rows, max(lag_days) AS max_lag_days,
       CAST(count(*) FILTER (WHERE lag_days > 30) AS BIGINT) AS late
FROM l GROUP BY country, measured_to
"""


# DuckDB statement of the missing-value counts: (table, column, is it double),
# NULL counting as missing everywhere and NaN in double columns.
_FEED_COLUMNS = [
    ("road_segments_in", "DISSOLVE_ID", False), ("road_segments_in", "class", False),
    ("road_segments_in", "SpeedLimit", False), ("road_segments_in", "F85thPercentileSpeed", True),
    ("road_segments_in", "Sample_Size_Total", False), ("road_segments_in", "SampleSize_avg", True),
    ("road_segments_in", "ExcludeFromSpeedSPI", False), ("road_segments_in", "UrbanPC", True),
    ("road_segments_in", "RankedPercentile", True), ("road_segments_in", "Shape_Length", True),
    ("road_segments_in", "RoadLength", True), ("road_segments_in", "PercentOverLimit", True),
    ("road_segments_in", "StreetImageLink", False), ("road_segments_in", "geometry", False),
    ("road_segments_in", "measured_to", False), ("road_segments_in", "delivered_at", False),
    ("road_segments_th", "OBJECTID", False), ("road_segments_th", "RoadClass", False),
    ("road_segments_th", "SpeedLimit", True), ("road_segments_th", "F85thPercentileSpeed", True),
    ("road_segments_th", "SampleSizeTotal", False), ("road_segments_th", "SampleSize_avg", True),
    ("road_segments_th", "AnalysisStatus", False), ("road_segments_th", "LandUse", False),
    ("road_segments_th", "RankedPercentile", True), ("road_segments_th", "Shape_Length", True),
    ("road_segments_th", "RoadLength", True), ("road_segments_th", "PercentOverLimit", True),
    ("road_segments_th", "StreetImageLink", False), ("road_segments_th", "ProvinceCode", False),
    ("road_segments_th", "geometry", False), ("road_segments_th", "measured_to", False),
    ("road_segments_th", "delivered_at", False),
]
NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL{f' OR isnan(\"{c}\")' if d else ''}) AS BIGINT) AS missing FROM {t}"
    for t, c, d in _FEED_COLUMNS
)
