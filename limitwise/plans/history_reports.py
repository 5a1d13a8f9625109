"""How risk developed: the scoring replayed with what was known at the end of each month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwise import config
from limitwise.operators import density as density_ops
from limitwise.operators import features as feature_ops
from limitwise.operators import landing, scoring
from limitwise.operators import zones as zone_ops
from limitwise.plans.tables import Workspace

KEY = ["country", "segment_id"]
TIERS = {"high": config.TIER_HIGH, "medium": config.TIER_MEDIUM, "low": config.TIER_LOW}


def _month_of(time: Column) -> Column:
    """The first day of a time's month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int")), "month")


def _deliveries(ws: Workspace) -> DataFrame:
    """Every delivery of both feeds once, with its month and, where reliable, its zone's helmet rate and its density.

    A line's surroundings don't depend on the month, so each delivered line is
    placed once for all months. Deliveries go by their number of microseconds,
    as a segment's line may change between them.
    """
    india, thailand = ws.india_raw(), ws.thailand_raw()
    lines = india.select(F.lit("India").alias("country"), F.col("DISSOLVE_ID").alias("segment_id"), "delivered_at", "geometry").union(
        thailand.select(F.lit("Thailand"), F.col("OBJECTID").cast("string"), "delivered_at", "geometry")
    )
    delivery = F.concat_ws("@", "segment_id", F.unix_micros("delivered_at")).alias("delivery")
    rows = landing.unified_deliveries(india, thailand).select("*", delivery).dropDuplicates(["country", "delivery"])
    rows = ws.store.get_or_build("history_deliveries", lambda: rows.withColumn("month", _month_of(F.col("delivered_at"))))
    reliable = rows.filter("ok").select("country", "delivery")
    lines = lines.select("country", delivery, "geometry").dropDuplicates(["country", "delivery"]).join(reliable, ["country", "delivery"])
    lines = ws.store.get_or_build("history_lines", lambda: lines.withColumnRenamed("delivery", "segment_id"))
    placed = zone_ops.zone_nearest(feature_ops.line_points(lines), ws.zones()).drop("lon", "lat")
    surroundings = placed.join(density_ops.zonal_mean(lines, ws.cells()), KEY).withColumnRenamed("segment_id", "delivery")
    surroundings = ws.store.get_or_build("history_surroundings", lambda: surroundings)
    return ws.store.get_or_build("history_known", lambda: rows.join(surroundings, ["country", "delivery"], "left"))


def _score(current: DataFrame) -> DataFrame:
    """Current segments with their score and tier; both are NULL for those that aren't reliable."""
    scored = scoring.score_segments(feature_ops.surrounded_features(current.filter("ok"), has_zones=True, has_density=True))
    scored = scored.select(*KEY, "score", "risk_tier")
    return current.select(*KEY, "ok").join(scored, KEY, "left")


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments, tiers and mean score per country at the end of each month with a delivery, and how many changed their tier.

    Each month's scored table is written and kept; a stopped run goes on with
    the first month that has none.
    """
    ws = Workspace.of(spark, data_dir)
    known = _deliveries(ws)
    columns = [c for c in known.columns if c not in ("delivery", "month")]
    latest = F.max_by(F.struct(*(c for c in columns if c not in KEY)), "delivered_at").alias("latest")
    months = [row["month"] for row in known.select("month").distinct().orderBy("month").collect()]
    counts, before = [], None
    for month in months:
        current = known.filter(F.col("month") <= F.lit(month)).groupBy(*KEY).agg(latest).select(*KEY, "latest.*")
        scored = ws.store.get_or_build(f"scored_{month:%Y_%m}", lambda current=current: _score(current))
        earlier = (scored.limit(0) if before is None else before).filter("ok").select(*KEY, F.col("risk_tier").alias("tier_before"))
        counts.append(scored.join(earlier, KEY, "left").groupBy("country").agg(
            F.lit(month).alias("month"),
            F.count(F.lit(1)).alias("segments"),
            F.count_if("ok").alias("reliable"),
            *(F.count_if(F.col("ok") & (F.col("risk_tier") == tier)).alias(name) for name, tier in TIERS.items()),
            F.avg("score").alias("mean_score"),
            F.count_if(F.col("ok") & (F.col("risk_tier") != F.col("tier_before"))).alias("retiered"),
        ))
        before = scored
    return reduce(DataFrame.unionByName, counts)
