"""Reports that set roads against what lies around them: places, residents and population rasters."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwise import config
from limitwise.functions import risk
from limitwise.operators import density as density_ops
from limitwise.operators import scoring
from limitwise.operators import zones as zone_ops
from limitwise.operators.nearby import line_edges, near_totals, nearest_places
from limitwise.operators.settlements import settlements
from limitwise.operators.zone_lengths import lengths_by_zone
from limitwise.plans.tables import Workspace
from limitwise.sources import feeds

BOTH_RASTERS = (feeds.DENSITY_CELLS, feeds.THAILAND_DENSITY_CELLS)
WALKED_TO = ("school", "market", "bus_stop")
PLACE_DISTANCE_M = 100.0
# People per km² from which a raster cell counts as settled.
SETTLED_DENSITY = 300.0
log = logging.getLogger(__name__)


def place_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from each reliable segment to its closest school, market and bus stop, and how many lie along it."""
    segments = Workspace.of(spark, data_dir).reliable().select("country", "segment_id", "geometry")
    places = feeds.read_table(spark, data_dir, feeds.PLACES)
    found = nearest_places(segments, places, WALKED_TO, PLACE_DISTANCE_M)
    return found.select(
        "country", "segment_id", *(F.col(c).alias(f"{c}_m") for c in WALKED_TO), F.col("nearby").alias("places_100m")
    )


def _residents() -> Column:
    """People in a raster cell, from its density and latitude."""
    return F.col("density") * F.lit(config.DENSITY_CELL_KM2) * F.cos(F.radians("lat"))


def _judged_roads(roads: DataFrame) -> DataFrame:
    """(country, segment_id, mismatched): whether each road is posted above the Safe System maximum of its class."""
    mismatch = F.coalesce(risk.road_mismatch(F.col("speed_limit"), F.col("road_class")) > 0, F.lit(False))
    return roads.select("country", "segment_id", mismatch.alias("mismatched"))


def residents_near_mismatched_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents per survey zone beside any road, and beside roads posted above the Safe System maximum of their class.

    Each raster cell learns whether any, or any mismatched, road is near; it
    is counted once however many there are, and no table of cells and roads
    is stored.
    """
    ws = Workspace.of(spark, data_dir)
    roads = ws.reliable()
    edges = line_edges(roads).join(_judged_roads(roads), ["country", "segment_id"])
    cells = density_ops.usable_cells(ws.cells(BOTH_RASTERS), roads)
    cell = ["country", "cell_id", "lon", "lat", "density"]
    near = near_totals(edges, cells, config.DENSITY_BUFFER_M, "cell_id", cell, [("mismatched", "max")])
    beside = near.groupBy(*cell).agg(F.max("mismatched_max").alias("mismatched"))
    placed = zone_ops.zone_join(beside.withColumn("residents", _residents()), ws.all_zones())
    sums = placed.groupBy("country", "zone_id").agg(
        F.sum("residents").alias("residents"),
        F.sum(F.when(F.col("mismatched"), F.col("residents")).otherwise(0.0)).alias("residents_mismatched"),
    )
    share = F.when(F.col("residents") != 0, 100.0 * F.col("residents_mismatched") / F.col("residents"))
    return sums.withColumn("mismatched_pct", share)


def rescore_with_rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and tier of each reliable segment without any density raster and with those of both countries.

    Writes the new scored table. A country none of whose segments has a
    density, for one because its raster is absent, is reported in the log.
    """
    ws = Workspace.of(spark, data_dir)
    after = ws.store.get_or_build("scored_with_rasters", lambda: ws.scored(rasters=BOTH_RASTERS))
    covered = after.groupBy("country").agg(F.count("pop_density_raw").alias("covered"))
    for row in covered.filter("covered = 0").collect():
        log.warning("density coverage of %s is 0 %%; its segments take the mean of the others", row["country"])
    before = ws.scored(with_density=False)
    return after.select(
        "country", "segment_id", "pop_density_raw", F.col("score").alias("score_after"), F.col("risk_tier").alias("tier_after")
    ).join(
        before.select("country", "segment_id", F.col("score").alias("score_before"), F.col("risk_tier").alias("tier_before")),
        ["country", "segment_id"],
    ).select("country", "segment_id", "pop_density_raw", "score_before", "tier_before", "score_after", "tier_after")


def settlement_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each settlement of the population rasters: its size, the roads through it, and those posted too high for their class."""
    ws = Workspace.of(spark, data_dir)
    roads = ws.reliable()
    settled = ws.store.get_or_build("settlement_cells", lambda: settlements(ws.cells(BOTH_RASTERS), SETTLED_DENSITY))
    sizes = settled.withColumn("density", F.col("density").cast("double")).groupBy("country", "settlement_id").agg(
        F.count(F.lit(1)).alias("cells"), F.sum(_residents()).alias("residents")
    )
    beside = density_ops.usable_cells(settled, roads).select("cell_id", "country", "x", "y")
    passed = beside.join(settled.select("cell_id", "settlement_id"), "cell_id")
    near = near_totals(line_edges(roads), passed, config.DENSITY_BUFFER_M, "cell_id", ["country", "settlement_id", "segment_id"])
    passing = near.distinct().join(_judged_roads(roads), ["country", "segment_id"])
    counts = passing.groupBy("country", "settlement_id").agg(
        F.count(F.lit(1)).alias("segments"), F.count_if("mismatched").alias("mismatched")
    )
    return sizes.join(counts, ["country", "settlement_id"], "left").fillna(0, ["segments", "mismatched"])


def road_km_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kilometres of road per survey zone and risk tier, lines being split at zone borders."""
    ws = Workspace.of(spark, data_dir)
    tiers = scoring.classify_all(ws.scored(), ws.low_confidence()).select("country", "segment_id", "risk_tier")
    lengths = lengths_by_zone(ws.landed().select("country", "segment_id", "geometry"), ws.all_zones())
    return lengths.join(tiers, ["country", "segment_id"]).groupBy("country", "zone_id", "risk_tier").agg(
        (F.sum("metres") / 1000).alias("km"), F.count(F.lit(1)).alias("segments")
    )
