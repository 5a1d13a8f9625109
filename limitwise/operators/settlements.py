"""Settlements: groups of touching, densely populated raster cells.

A settlement may be as large as a country, so it is never gathered in one
place: cells are linked with their neighbours by an equi-join, and the links
contracted until each settlement is a single cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limitwise.operators.components import connected_components

# Cells lie on a grid of this many to the degree.
CELLS_PER_DEGREE = 1000
# Half of the eight neighbours: each touching pair is found from one of its cells only.
_NEIGHBOURS = ((1, 0), (-1, 1), (0, 1), (1, 1))


def touching_cells(cells: DataFrame) -> DataFrame:
    """(a, b): ids of each pair of cells of a country that share a side or a corner."""
    column, row = (F.floor(F.col(c) * CELLS_PER_DEGREE) for c in ("lon", "lat"))
    placed = cells.select("country", F.col("cell_id").alias("b"), column.alias("cx"), row.alias("cy"))
    beside = F.array(*(F.struct((F.col("cx") + dx).alias("cx"), (F.col("cy") + dy).alias("cy")) for dx, dy in _NEIGHBOURS))
    asking = placed.select("country", F.col("b").alias("a"), F.inline(beside))
    return asking.join(placed, ["country", "cx", "cy"]).select("a", "b")


def settlements(cells: DataFrame, min_density: float) -> DataFrame:
    """The cells with at least `min_density` people per km² and the settlement of each, named after its lowest cell id.

    cells: (country, cell_id, lon, lat, density), NaN where unknown. Returns
    these columns and `settlement_id`. A cell without dense neighbours is a
    settlement of its own.
    """
    dense = cells.filter((F.col("density") >= min_density) & ~F.isnan("density"))
    named = connected_components(touching_cells(dense)).select(F.col("node").alias("cell_id"), F.col("component").alias("settlement_id"))
    return dense.join(named, "cell_id", "left").select(
        "country", "cell_id", "lon", "lat", "density", F.coalesce("settlement_id", "cell_id").alias("settlement_id")
    )
