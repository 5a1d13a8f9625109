"""Zonal mean of population-density cells within a buffer of each segment line.

Cells near a line are found and summed up tile by tile (see `nearby`), so
work grows with the length of the lines. A raster covers whole countries; its
cells are first reduced to the tiles that hold roads, before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limitwise import config
from limitwise.functions import geometry as geo
from limitwise.functions import utm
from limitwise.operators.nearby import line_edges, near_totals, project_rows

# Tiles in degrees. A country has at most some 100,000 of them, so they can be broadcast.
TILE_DEG = 0.1
# Beyond any buffer, and beyond what a long edge departs from its box in degrees.
TILE_MARGIN_DEG = 0.01


def road_tiles(segments: DataFrame) -> DataFrame:
    """Distinct (country, tx, ty): the tiles in or beside which a line has an edge."""
    edge = segments.filter(~geo.is_empty_line(F.col("geometry"))).select("country", F.explode(geo.edges(F.col("geometry"))).alias("e"))
    for tile, a, b in (("tx", "ax", "bx"), ("ty", "ay", "by")):
        ends = F.col("e")[a], F.col("e")[b]
        edge = edge.withColumn(tile, F.explode(F.sequence(
            F.floor((F.least(*ends) - TILE_MARGIN_DEG) / TILE_DEG), F.floor((F.greatest(*ends) + TILE_MARGIN_DEG) / TILE_DEG)
        )))
    return edge.select("country", "tx", "ty").distinct()


def usable_cells(cells: DataFrame, segments: DataFrame) -> DataFrame:
    """Cells with data in tiles that hold roads: (country, cell_id, lon, lat, x, y, density), x and y in UTM metres."""
    meridian = utm.country_meridian(F.col("country"))
    density = F.col("density")
    known = cells.filter((density != F.lit(config.DENSITY_NODATA)) & ~F.isnan(density) & meridian.isNotNull())
    tiled = known.withColumns({"tx": F.floor(F.col("lon") / TILE_DEG), "ty": F.floor(F.col("lat") / TILE_DEG)})
    beside = tiled.join(F.broadcast(road_tiles(segments)), ["country", "tx", "ty"], "left_semi")
    located = project_rows(beside.select("country", "cell_id", "lon", "lat", density.cast("double").alias("density")))
    return located.select("country", "cell_id", "lon", "lat", "x", "y", "density")


def zonal_mean(segments: DataFrame, cells: DataFrame, buffer_m: float = config.DENSITY_BUFFER_M) -> DataFrame:
    """Mean density of the cells whose centre lies within `buffer_m` of each line.

    segments: (country, segment_id, geometry). Returns one row per input
    segment: (country, segment_id, pop_density_raw, cells); NULL mean and 0
    cells when no cell counts (also for NULL/empty lines and countries
    without cells).
    """
    # Lines of a country without cells can meet none: leave them out of the join (one row per country).
    with_cells = cells.filter(F.col("density") != F.lit(config.DENSITY_NODATA)).select("country").distinct()
    lines = line_edges(segments.join(F.broadcast(with_cells), "country", "left_semi"))
    near = near_totals(
        lines, usable_cells(cells, segments), buffer_m, "cell_id", ["country", "segment_id"], [("density", "sum"), ("density", "count")]
    )
    means = near.groupBy("country", "segment_id").agg(
        (F.sum("density_sum") / F.sum("density_count")).alias("pop_density_raw"), F.sum("density_count").alias("cells")
    )
    keys = segments.select("country", "segment_id")
    return keys.join(means, ["country", "segment_id"], "left").select(
        "country", "segment_id", "pop_density_raw", F.coalesce(F.col("cells"), F.lit(0)).cast("long").alias("cells")
    )
