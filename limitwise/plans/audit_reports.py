"""Audit reports over the feeds and scores: province load, re-delivery changes, score spread, review list.

They watch what the review depends on: how unevenly the Thailand feed covers
its provinces (one province carries a large share of the rows), what a later
delivery changed about a segment, and how scores spread within each road
class and country; and they list the limits most worth reconsidering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwise import config
from limitwise.functions.numeric import round_half_even
from limitwise.operators import landing
from limitwise.operators.ranking import exact_percentiles, global_positions
from limitwise.plans.tables import Workspace
from limitwise.sources import feeds

# A re-delivery whose F85 moved by more than this (km/h) is reported.
F85_CHANGE_KMH = 5.0


def province_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Thailand province code (NULL its own group): rows delivered, current segments, reliable share.

    rows counts every delivered row under its own province code; segments and
    reliable count current segments under the province of their current
    delivery. province_name comes from the province layer (NULL when the
    code is unknown). Both counts are partial aggregates before the shuffle,
    so the hot province costs no more than any other.
    """
    ws = Workspace.of(spark, data_dir)
    rows = ws.thailand_raw().groupBy(F.col("ProvinceCode").alias("province_id")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    current = ws.landed().filter(F.col("country") == "Thailand").groupBy("province_id").agg(
        F.count(F.lit(1)).alias("segments"), F.count_if("ok").alias("reliable")
    )
    names = feeds.read_table(spark, data_dir, feeds.THAILAND_ZONES).select(
        F.col("province_id"), F.col("province_name")
    )
    joined = rows.join(current, rows["province_id"].eqNullSafe(current["province_id"]), "full").select(
        F.coalesce(rows["province_id"], current["province_id"]).alias("province_id"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("segments", F.lit(0)).alias("segments"),
        F.coalesce("reliable", F.lit(0)).alias("reliable"),
    )
    return joined.join(F.broadcast(names), "province_id", "left").select(
        F.col("province_id").cast("int"),
        "province_name",
        F.col("rows").cast("long"),
        F.col("segments").cast("long"),
        F.col("reliable").cast("long"),
        F.when(F.col("segments") > 0, round_half_even(100.0 * F.col("reliable") / F.col("segments"), 1)).alias(
            "reliable_pct"
        ),
    )


def redelivery_changes(spark: SparkSession, data_dir: str, f85_change_kmh: float = F85_CHANGE_KMH) -> DataFrame:
    """Segments whose latest delivery changed reliability, posted limit or F85 against the one before.

    The two latest distinct delivery times per segment are found by two
    grouped aggregates (the latest; then the latest earlier than it), joined
    on the segment key, so a segment delivered very often is split by AQE's
    skew handling rather than sorted in one task. Copies of a delivery share
    its time and values. A change is: ok differs, the limit differs (NULL
    against a value counts), or F85 moved by more than `f85_change_kmh`.
    """
    ws = Workspace.of(spark, data_dir)
    rows = landing.unified_deliveries(ws.india_raw(), ws.thailand_raw())
    key = ["country", "segment_id"]
    values = F.struct("delivered_at", "ok", "speed_limit", "f85")
    latest = rows.groupBy(*key).agg(F.max_by(values, "delivered_at").alias("cur"))
    earlier = rows.join(latest.select(*key, F.col("cur.delivered_at").alias("_cur_at")), key).filter(
        F.col("delivered_at") < F.col("_cur_at")
    )
    previous = earlier.groupBy(*key).agg(F.max_by(values, "delivered_at").alias("prev"))
    pairs = latest.join(previous, key)
    f85_change = F.col("cur.f85") - F.col("prev.f85")
    changed = (
        (F.col("cur.ok") != F.col("prev.ok"))
        | ~F.col("cur.speed_limit").eqNullSafe(F.col("prev.speed_limit"))
        | (F.abs(f85_change) > F.lit(f85_change_kmh))
    )
    return pairs.filter(changed).select(
        *key,
        F.col("prev.delivered_at").alias("previous_delivered_at"),
        F.col("cur.delivered_at").alias("current_delivered_at"),
        F.col("prev.ok").alias("previous_ok"),
        F.col("cur.ok").alias("current_ok"),
        F.col("prev.speed_limit").alias("previous_limit"),
        F.col("cur.speed_limit").alias("current_limit"),
        F.col("prev.f85").alias("previous_f85"),
        F.col("cur.f85").alias("current_f85"),
        f85_change.alias("f85_change"),
    )


def score_by_class_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (country, road_class) of scored reliable segments: count, mean, median and p90 of the score, tier shares.

    Percentiles are exact (linear between order statistics) and found
    without gathering a class into one task. NULL scores count as segments
    but not in the score statistics; a NULL road class is its own group.
    """
    scored = Workspace.of(spark, data_dir).scored().select("country", "road_class", "score", "risk_tier")
    keys = ["country", "road_class"]
    stats = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("segments"),
        F.count("score").alias("scored"),
        F.avg("score").alias("mean_score"),
        F.count_if(F.col("risk_tier") == config.TIER_HIGH).alias("high"),
        F.count_if(F.col("risk_tier") == config.TIER_MEDIUM).alias("medium"),
    )
    spread = exact_percentiles(scored, keys, "score", [0.5, 0.9])
    joined = stats.join(spread, [stats[k].eqNullSafe(spread[k]) for k in keys], "left")
    return joined.select(
        *[stats[k] for k in keys],
        F.col("segments").cast("long"),
        F.col("mean_score"),
        F.col("_q")[0].alias("p50_score"),
        F.col("_q")[1].alias("p90_score"),
        round_half_even(100.0 * F.col("high") / F.col("segments"), 2).alias("high_pct"),
        round_half_even(100.0 * F.col("medium") / F.col("segments"), 2).alias("medium_pct"),
    )


# DuckDB statement of the province load, from the raw Thailand feed.
PROVINCE_LOAD_SQL = """
WITH cur AS (
  SELECT * FROM road_segments_th
  QUALIFY row_number() OVER (PARTITION BY OBJECTID ORDER BY delivered_at DESC) = 1
), r AS (
  SELECT ProvinceCode AS province_id, count(*) AS rows FROM road_segments_th GROUP BY 1
), c AS (
  SELECT ProvinceCode AS province_id, count(*) AS segments,
         count(*) FILTER (WHERE coalesce(AnalysisStatus = 'Valid' AND SampleSizeTotal >= 1000, false)) AS reliable
  FROM cur GROUP BY 1
), j AS (
  SELECT coalesce(r.province_id, c.province_id) AS province_id, coalesce(rows, 0) AS rows,
         coalesce(segments, 0) AS segments, coalesce(reliable, 0) AS reliable
  FROM r FULL JOIN c ON r.province_id IS NOT DISTINCT FROM c.province_id
)
SELECT CAST(j.province_id AS INTEGER) AS province_id, z.province_name, CAST(rows AS BIGINT) AS rows,
       CAST(segments AS BIGINT) AS segments, CAST(reliable AS BIGINT) AS reliable,
       CASE WHEN segments > 0 THEN round_even(100.0 * reliable / segments, 1) END AS reliable_pct
FROM j LEFT JOIN helmet_zones_th z ON z.province_id = j.province_id
"""

# DuckDB statement of the re-delivery changes, from the raw feeds.
REDELIVERY_CHANGES_SQL = r"""
WITH d AS (
  SELECT 'India' AS country, DISSOLVE_ID AS segment_id, delivered_at,
    coalesce(ExcludeFromSpeedSPI = 0 AND Sample_Size_Total >= 1000, false) AS ok,
    CASE WHEN regexp_full_match(regexp_replace(SpeedLimit, '^\s+|\s+$', '', 'g'),
                                '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(regexp_replace(SpeedLimit, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS speed_limit,
    CASE WHEN isnan(F85thPercentileSpeed) THEN NULL ELSE F85thPercentileSpeed END AS f85
  FROM road_segments_in
  UNION ALL
  SELECT 'Thailand', CAST(OBJECTID AS VARCHAR), delivered_at,
    coalesce(AnalysisStatus = 'Valid' AND SampleSizeTotal >= 1000, false),
    CASE WHEN isnan(SpeedLimit) THEN NULL ELSE SpeedLimit END,
    CASE WHEN isnan(F85thPercentileSpeed) THEN NULL ELSE F85thPercentileSpeed END
  FROM road_segments_th
), ranked AS (
  SELECT DISTINCT *, dense_rank() OVER (PARTITION BY country, segment_id ORDER BY delivered_at DESC) AS k FROM d
), cur AS (SELECT * FROM ranked WHERE k = 1), prev AS (SELECT * FROM ranked WHERE k = 2)
SELECT cur.country, cur.segment_id, prev.delivered_at AS previous_delivered_at, cur.delivered_at AS current_delivered_at,
  prev.ok AS previous_ok, cur.ok AS current_ok, prev.speed_limit AS previous_limit, cur.speed_limit AS current_limit,
  prev.f85 AS previous_f85, cur.f85 AS current_f85, cur.f85 - prev.f85 AS f85_change
FROM cur JOIN prev USING (country, segment_id)
WHERE cur.ok <> prev.ok OR cur.speed_limit IS DISTINCT FROM prev.speed_limit OR abs(cur.f85 - prev.f85) > 5.0
"""


# A posted limit this far above the recommended one (km/h) puts a risky segment on the review list.
REVIEW_GAP_KMH = 20.0
REVIEW_TIERS = (config.TIER_HIGH, config.TIER_MEDIUM)


def limit_review_candidates(spark: SparkSession, data_dir: str, gap_kmh: float = REVIEW_GAP_KMH) -> DataFrame:
    """The review list: Medium or High risk segments posted at least `gap_kmh` above their recommended limit.

    Ranked 1..N by score descending, ties by country then segment_id; the
    ranks come from range partitioning, so the list is never sorted in one
    task. Carries what a reviewer needs: class, posted and recommended limit,
    F85, score, tier and the street-imagery link.
    """
    scored = Workspace.of(spark, data_dir).scored()
    picked = scored.filter(F.col("risk_tier").isin(*REVIEW_TIERS) & (F.col("limit_gap") >= F.lit(gap_kmh))).select(
        "country", "segment_id", "road_class", "speed_limit", "recommended", "limit_gap", "f85", "score",
        "risk_tier", "url",
    )
    ranked = global_positions(picked, [F.col("score").desc(), F.col("country").asc(), F.col("segment_id").asc()], "rank")
    return ranked.select(
        "rank", "country", "segment_id", "road_class", "speed_limit", "recommended", "limit_gap", "f85", "score",
        "risk_tier", "url",
    )
