"""Lengths of lines within zones, lines being split where they meet a zone's border.

Lines meet borders by an equi-join on small squares. Most lines meet none: they
lie in one zone, or in none, as a whole, and a single point of them tells which.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limitwise.functions import geometry as geo
from limitwise.functions import utm
from limitwise.operators.zones import zone_join
from limitwise.session import stored

SQUARE_DEG = 0.05
# Borders this near to an edge, in degrees, count as touching it. A needless cut leaves the lengths as they are.
NEAR_DEG = 1e-9
# Shorter parts are rounding.
MIN_PART_M = 0.001
SEGMENT = ["country", "segment_id"]


def _squares(df: DataFrame, edge: str) -> DataFrame:
    """A row for each square that the box of the edge touches."""
    for square, a, b in (("sx", "ax", "bx"), ("sy", "ay", "by")):
        ends = F.col(edge)[a], F.col(edge)[b]
        df = df.withColumn(square, F.explode(F.sequence(
            F.floor((F.least(*ends) - NEAR_DEG) / SQUARE_DEG), F.floor((F.greatest(*ends) + NEAR_DEG) / SQUARE_DEG)
        )))
    return df


def _cuts(e: Column, border: Column) -> Column:
    """Where a border's edge meets the edge `e`, as shares of its way (0 to 1): none, one, or two where they run together."""
    dx, dy = e["bx"] - e["ax"], e["by"] - e["ay"]
    length = F.hypot(dx, dy)

    def off(x: Column, y: Column) -> Column:
        return (dx * (y - e["ay"]) - dy * (x - e["ax"])) / length

    def along(x: Column, y: Column) -> Column:
        return (dx * (x - e["ax"]) + dy * (y - e["ay"])) / (length * length)

    start, end = (border["ax"], border["ay"]), (border["bx"], border["by"])
    from_start, from_end = off(*start), off(*end)
    crossing = along(*start) + (along(*end) - along(*start)) * from_start / F.nullif(from_start - from_end, F.lit(0.0))
    found = F.array(
        F.when(from_start * from_end < 0, crossing),
        F.when(F.abs(from_start) <= NEAR_DEG, along(*start)),
        F.when(F.abs(from_end) <= NEAR_DEG, along(*end)),
        # An end of the edge that lies on the border, which other edges of the line may only touch.
        F.when(geo.segment_distance(border, e["ax"], e["ay"]) <= NEAR_DEG, F.lit(0.0)),
        F.when(geo.segment_distance(border, e["bx"], e["by"]) <= NEAR_DEG, F.lit(1.0)),
    )
    slack = NEAR_DEG / length
    return F.transform(F.filter(found, lambda t: (t >= -slack) & (t <= 1 + slack)), lambda t: F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0)))


def _parts(edges: Column, cuts: Column) -> Column:
    """The pieces (lon, lat, metres) of all edges between their cuts, each with its middle."""

    def pieces(edge: Column, at: Column) -> Column:
        own = F.transform(F.filter(cuts, lambda c: c["at"] == at), lambda c: c["cut"])
        stops = F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0.0), F.lit(1.0)), own)))
        e = edge["e"]

        def piece(a: Column, b: Column) -> Column:
            middle = (a + b) / 2
            return F.struct(
                (e["ax"] + (e["bx"] - e["ax"]) * middle).alias("lon"),
                (e["ay"] + (e["by"] - e["ay"]) * middle).alias("lat"),
                (edge["metres"] * (b - a)).alias("metres"),
            )

        return F.zip_with(F.slice(stops, 1, F.size(stops) - 1), F.slice(stops, 2, F.size(stops) - 1), piece)

    return F.flatten(F.transform(edges, pieces))


def lengths_by_zone(lines: DataFrame, zones: DataFrame) -> DataFrame:
    """Metres of each line in each zone: (country, segment_id, zone_id, metres).

    lines: (country, segment_id, geometry); zones: (country, zone_id,
    helmet_rate, geometry). Lines and borders are straight in degrees; an
    edge's length is that of the country's UTM grid, a part's its share of it.
    What lies in no zone, on a border or in a hole has a NULL zone_id; what
    lies in several belongs to the lowest id. Lines that are NULL or have no
    length have no row.
    """
    geometry, meridian = F.col("geometry"), utm.country_meridian(F.col("country"))
    projected = lines.filter(~geo.is_empty_line(geometry)).select(*SEGMENT, "geometry", utm.project_points(geometry, meridian).alias("_xy"))
    measured = F.zip_with(geo.edges(geometry), geo.edges(F.col("_xy"), "x", "y"), lambda e, p: F.struct(
        e.alias("e"), F.hypot(p["bx"] - p["ax"], p["by"] - p["ay"]).alias("metres")
    ))
    # Kept, as the edges are read twice and by conditions that would each project the lines again.
    edged = stored(projected.select(*SEGMENT, F.filter(measured, lambda m: m["metres"] > 0).alias("edges")), "line-lengths")
    known = edged.filter(F.size("edges") > 0)

    rings = zones.select("country", F.explode("geometry").alias("ring"))
    borders = _squares(rings.select("country", F.explode(geo.edges(F.col("ring"))).alias("border")), "border")
    edges = known.select(*SEGMENT, F.posexplode("edges").alias("at", "edge")).select(*SEGMENT, "at", F.col("edge.e").alias("e"))
    met = _squares(edges, "e").join(borders, ["country", "sx", "sy"])
    cuts = met.select(*SEGMENT, "at", F.explode(_cuts(F.col("e"), F.col("border"))).alias("cut"))
    cuts = cuts.groupBy(*SEGMENT).agg(F.collect_set(F.struct("at", "cut")).alias("cuts"))

    first = F.get("edges", 0)["e"]
    whole = F.array(F.struct(
        first["ax"].alias("lon"), first["ay"].alias("lat"), F.aggregate("edges", F.lit(0.0), lambda sum_, e: sum_ + e["metres"]).alias("metres")
    ))
    split = known.join(cuts, SEGMENT, "left").select(
        *SEGMENT, F.inline(F.when(F.col("cuts").isNull(), whole).otherwise(_parts(F.col("edges"), F.col("cuts"))))
    )
    placed = zone_join(split.filter(F.col("metres") >= MIN_PART_M), zones)
    return placed.groupBy(*SEGMENT, "zone_id").agg(F.sum("metres").alias("metres"))
