"""Helmet-use zones: loading, point-in-zone join and nearest-zone fallback.

Zone layers are small and fixed (districts, provinces), but the segment side
grows without bound. A zone layer that is provably small is sent to every task,
which tests its points against it in arrays. Larger ones are grouped per coarse
grid cell into one row holding the candidate zones sorted by id; each segment
point looks up its own cell by an equi-join and tests its candidates in-row. No
segment row is duplicated for the match itself.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from limitwise.functions import geometry as geo
from limitwise.functions import utm
from limitwise.functions.geometry import BOUNDARY_EPS

# Ship this module's helpers by value, so Python workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Grid cell size (degrees) for the zone lookup, and the largest zone side,
# counted in vertices, that is broadcast to every task.
ZONE_CELL_DEG = 0.5
BROADCAST_MAX_VERTICES = 2_000_000
# Nearest-zone search without a broadcast: finest grid cell (metres) and the
# number of levels, each doubling the cell, up to beyond a country's extent.
NEAREST_CELL_M = 1000.0
NEAREST_LEVELS = 14
# Pairs of a point and an edge that are tested at a time.
_PAIRS = 1 << 18


def zone_rates(india_zones: DataFrame, thailand_zones: DataFrame) -> DataFrame:
    """Both zone layers as one table (country, zone_id, helmet_rate 0-1, geometry).

    India: every zone, rate unscaled. Thailand: provinces with INCLUDE 'Y',
    percent divided by 100. NULL rates stay NULL.
    """
    india = india_zones.select(
        F.lit("India").alias("country"),
        F.col("zone_id").cast("int").alias("zone_id"),
        F.when(~F.isnan("AllRidersSPI"), F.col("AllRidersSPI")).alias("helmet_rate"),
        "geometry",
    )
    thailand = thailand_zones.filter(F.col("INCLUDE") == "Y").select(
        F.lit("Thailand").alias("country"),
        F.col("province_id").cast("int").alias("zone_id"),
        (F.when(~F.isnan("overall_helmet_use_pct"), F.col("overall_helmet_use_pct")) / 100.0).alias("helmet_rate"),
        "geometry",
    )
    return india.unionByName(thailand)


def zone_side_is_small(zones: DataFrame) -> bool:
    """Size check before broadcasting: total vertex count of the zone side."""
    total = zones.agg(
        F.sum(F.aggregate(F.col("geometry"), F.lit(0), lambda acc, r: acc + F.size(r))).alias("v")
    ).first()["v"]
    return (total or 0) <= BROADCAST_MAX_VERTICES


class _Zone(NamedTuple):
    """A zone as arrays; edges are the arrays (ax, ay, bx, by)."""

    zone_id: int
    helmet_rate: float | None
    rings: list[list[np.ndarray]]
    edges_xy: list[np.ndarray]


def _small_layer(zones: DataFrame) -> dict[str, list[_Zone]]:
    """The zones of each country by id, for layers that passed the size check."""
    meridian = utm.country_meridian(F.col("country"))
    known = zones.filter(F.col("geometry").isNotNull() & (F.size("geometry") > 0))
    rows = known.orderBy("country", "zone_id", "helmet_rate").select(
        "country", "zone_id", "helmet_rate",
        F.transform("geometry", lambda r: geo.edges(r)).alias("rings"),
        geo.polygon_edges(F.transform("geometry", lambda r: utm.project_points(r, meridian))).alias("edges_xy"),
    ).toArrow()

    def ends(edges: pa.StructArray) -> list[np.ndarray]:
        return [end.to_numpy(zero_copy_only=False) for end in edges.flatten()]

    layer: dict[str, list[_Zone]] = {}
    for country, zone_id, rate, rings, edges_xy in zip(*(rows[c] for c in rows.column_names)):
        zone = _Zone(zone_id.as_py(), rate.as_py(), [ends(ring.values) for ring in rings.values], ends(edges_xy.values))
        layer.setdefault(country.as_py(), []).append(zone)
    return layer


def _in_ring(ring: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each point lies within the ring (see `geometry.ring_crossings`), and whether on it."""
    ax, ay, bx, by = ring
    x, y = x[:, None], y[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        crossed = ((ay > y) != (by > y)) & (x < (bx - ax) * (y - ay) / (by - ay) + ax)
    beside = np.abs((bx - ax) * (y - ay) - (by - ay) * (x - ax)) <= BOUNDARY_EPS
    beside &= (x >= np.minimum(ax, bx)) & (x <= np.maximum(ax, bx)) & (y >= np.minimum(ay, by)) & (y <= np.maximum(ay, by))
    return np.count_nonzero(crossed, axis=1) % 2 == 1, beside.any(axis=1)


def _containing(layer: list[_Zone], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Position of the first zone that strictly contains each point, -1 where none does."""
    found = np.full(len(x), -1)
    for position, zone in enumerate(layer):
        ax, ay = (np.concatenate([ring[i] for ring in zone.rings]) for i in (0, 1))
        if not len(ax):
            continue
        boxed = (found < 0) & (x > ax.min()) & (x < ax.max()) & (y > ay.min()) & (y < ay.max())
        maybe = np.flatnonzero(boxed)
        at_once = max(_PAIRS // len(ax), 1)
        for start in range(0, len(maybe), at_once):
            at = maybe[start : start + at_once]
            within, on = _in_ring(zone.rings[0], x[at], y[at])
            inside = within & ~on
            for hole in zone.rings[1:]:
                inside &= ~np.logical_or(*_in_ring(hole, x[at], y[at]))
            found[at[inside]] = position
    return found


def _nearest(layer: list[_Zone], own: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Position of the zone nearest to each point in metres, the first of those equally near; `own` has distance 0."""
    best, least = np.full(len(x), -1), np.full(len(x), np.inf)
    for position, zone in enumerate(layer):
        ax, ay, bx, by = zone.edges_xy
        if not len(ax):
            continue
        dx, dy = bx - ax, by - ay
        length2 = np.where((dx == 0) & (dy == 0), 1.0, dx * dx + dy * dy)
        at_once = max(_PAIRS // len(ax), 1)
        for start in range(0, len(x), at_once):
            part = slice(start, start + at_once)
            px, py = x[part, None], y[part, None]
            t = np.clip(((px - ax) * dx + (py - ay) * dy) / length2, 0.0, 1.0)
            off_x, off_y = px - (ax + t * dx), py - (ay + t * dy)
            # Whole millimetres, as float noise would decide between zones sharing a border.
            distance = np.rint(np.sqrt((off_x * off_x + off_y * off_y).min(axis=1)) * 1000)
            distance[own[part] == position] = 0.0
            nearer = distance < least[part]
            least[part][nearer] = distance[nearer]
            best[part][nearer] = position
    return best


def _placed(points: DataFrame, zones: DataFrame, nearest: bool) -> DataFrame:
    """`zone_join`, or `zone_nearest` if `nearest`, against a small zone layer."""
    layer = _small_layer(zones)
    fields = [*points.schema, zones.schema["zone_id"], zones.schema["helmet_rate"]]
    schema = StructType([*fields, *([StructField("matched", StringType())] if nearest else [])])
    kinds = {"zone_id": pa.int32(), "helmet_rate": pa.float64()}
    kept = points.columns
    if nearest:
        points = utm.project_columns(points, "lon", "lat", utm.country_meridian(F.col("country")), "_px", "_py")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch[c].to_numpy(zero_copy_only=False).astype(float) for c in ("lon", "lat"))
            ids, rates = np.full(batch.num_rows, None), np.full(batch.num_rows, None)
            matched = np.full(batch.num_rows, None)
            for country, its_zones in layer.items():
                of_zone = {c: np.array([*(getattr(zone, c) for zone in its_zones), None], object) for c in kinds}
                at = np.flatnonzero(pc.fill_null(pc.equal(batch["country"], country), False).to_numpy(zero_copy_only=False))
                found = _containing(its_zones, x[at], y[at])
                if nearest:
                    matched[at[found >= 0]] = "within"
                    open_ = np.flatnonzero(np.equal(of_zone["helmet_rate"][found], None) & ~np.isnan(x[at]) & ~np.isnan(y[at]))
                    px, py = (batch[c].to_numpy(zero_copy_only=False)[at[open_]] for c in ("_px", "_py"))
                    closest = _nearest(its_zones, found[open_], px, py)
                    matched[at[open_[(found[open_] < 0) & (closest >= 0)]]] = "nearest"
                    found[open_] = closest
                ids[at], rates[at] = of_zone["zone_id"][found], of_zone["helmet_rate"][found]
            columns = [*(batch[c] for c in kept), pa.array(ids, kinds["zone_id"]), pa.array(rates, kinds["helmet_rate"])]
            yield pa.RecordBatch.from_arrays([*columns, *([pa.array(matched, pa.string())] if nearest else [])], names=schema.names)

    return points.mapInArrow(place, schema)


def _cell(col: str) -> F.Column:
    return F.floor(F.col(col) / ZONE_CELL_DEG).cast("long")


def zone_cells(zones: DataFrame) -> DataFrame:
    """Per (country, gx, gy) grid cell, the zones whose box touches it, sorted by id."""
    lons = F.flatten(F.transform("geometry", lambda r: F.transform(r, lambda v: v["lon"])))
    lats = F.flatten(F.transform("geometry", lambda r: F.transform(r, lambda v: v["lat"])))
    outer, holes = geo.polygon_ring_edges(F.col("geometry"))
    boxed = zones.filter(F.col("geometry").isNotNull() & (F.size("geometry") > 0)).select(
        "country", "zone_id", "helmet_rate",
        outer.alias("outer"), holes.alias("holes"),
        F.array_min(lons).alias("x0"), F.array_max(lons).alias("x1"),
        F.array_min(lats).alias("y0"), F.array_max(lats).alias("y1"),
    )
    exploded = boxed.select(
        "*",
        F.explode(F.sequence(_cell("x0"), _cell("x1"))).alias("gx"),
    ).select("*", F.explode(F.sequence(_cell("y0"), _cell("y1"))).alias("gy"))
    return exploded.groupBy("country", "gx", "gy").agg(
        F.array_sort(
            F.collect_list(F.struct("zone_id", "helmet_rate", "x0", "x1", "y0", "y1", "outer", "holes"))
        ).alias("candidates")
    )


def zone_join(points: DataFrame, zones: DataFrame, broadcast_zones: bool | None = None) -> DataFrame:
    """Attach the lowest-id zone strictly containing each point of `points`.

    points: (country, segment_id, lon, lat). Points on a border, in a hole,
    NULL points and points in no zone get NULL zone_id and helmet_rate.
    Returns the point columns plus zone_id and helmet_rate.
    """
    if broadcast_zones is None:
        broadcast_zones = zone_side_is_small(zones)
    if broadcast_zones:
        return _placed(points, zones, nearest=False)
    cells = zone_cells(zones)
    keyed = points.withColumns({"gx": _cell("lon"), "gy": _cell("lat")})
    joined = keyed.join(cells, ["country", "gx", "gy"], "left")
    px, py = F.col("lon"), F.col("lat")
    hits = F.filter(
        F.col("candidates"),
        lambda z: (px > z["x0"]) & (px < z["x1"]) & (py > z["y0"]) & (py < z["y1"])
        & geo.strictly_inside(z["outer"], z["holes"], px, py),
    )
    hit = joined.withColumn("_hit", F.get(hits, 0))
    return hit.select(
        *points.columns,
        F.col("_hit.zone_id").alias("zone_id"),
        F.col("_hit.helmet_rate").alias("helmet_rate"),
    )


def projected_zones(zones: DataFrame) -> DataFrame:
    """Zones with every ring in the country's metric grid, as a flat edge list."""
    meridian = utm.country_meridian(F.col("country"))
    return zones.select(
        "country", "zone_id", "helmet_rate",
        geo.polygon_edges(F.transform("geometry", lambda r: utm.project_points(r, meridian))).alias("edges_xy"),
    )


def _to_millimetres(distance: F.Column) -> F.Column:
    """A distance in metres without the float noise that would decide between zones sharing a border."""
    return F.round(distance, 3)


def _edge_cells(zones: DataFrame, cell_m: float, levels: int) -> DataFrame:
    """Every zone edge (UTM metres) registered in the grid cells it passes through, at every level.

    Rows (country, level, cx, cy, zone_id, helmet_rate, e). An edge is sampled
    every half cell and registered in the sampled cells and their eight
    neighbours, so each cell an edge crosses holds it.
    """
    edges = projected_zones(zones).select("country", "zone_id", "helmet_rate", F.explode("edges_xy").alias("e"))
    leveled = edges.select("*", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level"))
    size = F.lit(cell_m) * F.pow(F.lit(2.0), F.col("level"))
    e = F.col("e")
    length = F.sqrt((e["bx"] - e["ax"]) ** 2 + (e["by"] - e["ay"]) ** 2)
    k = F.greatest(F.ceil(length / (size / 2.0)), F.lit(1)).cast("int")
    samples = F.transform(F.sequence(F.lit(0), k), lambda i: F.struct(
        F.floor((e["ax"] + (e["bx"] - e["ax"]) * i / k) / size).cast("long").alias("cx"),
        F.floor((e["ay"] + (e["by"] - e["ay"]) * i / k) / size).cast("long").alias("cy"),
    ))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    cells = F.array_distinct(F.flatten(F.transform(F.array_distinct(samples), lambda c: F.transform(
        offsets, lambda o: F.struct((c["cx"] + o["dx"]).alias("cx"), (c["cy"] + o["dy"]).alias("cy"))
    ))))
    return leveled.select("country", "level", "zone_id", "helmet_rate", "e", F.explode(cells).alias("c")).select(
        "country", "level", F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy"), "zone_id", "helmet_rate", "e"
    )


def nearest_by_grid(
    points_xy: DataFrame, zones: DataFrame, cell_m: float = NEAREST_CELL_M, levels: int = NEAREST_LEVELS
) -> DataFrame:
    """Nearest zone of each point without broadcasting the zones.

    points_xy: (country, segment_id, _px, _py, own_zone) in UTM metres, own_zone
    the NULL-rate zone a point lies in (distance 0 to it) or NULL. Returns
    (country, segment_id, best) with best = struct(d, zone_id, helmet_rate),
    the smallest by (distance, zone_id); NULL when the country has no zone.

    Level L has cells of side cell_m·2^L. A point looks at the 3×3 cells
    around it; every edge closer than one cell lies in them, so a best
    distance below the cell side is final. Other points go up a level, whose
    block contains the finer one. Every step is an equi-join on grid cells.
    """
    edge_cells = _edge_cells(zones, cell_m, levels)
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    open_rows = points_xy
    found = []
    for level in range(levels):
        size = cell_m * 2.0 ** level
        block = open_rows.select(
            "country", "segment_id", "_px", "_py",
            F.explode(F.transform(offsets, lambda o: F.struct(
                (F.floor(F.col("_px") / size).cast("long") + o["dx"]).alias("cx"),
                (F.floor(F.col("_py") / size).cast("long") + o["dy"]).alias("cy"),
            ))).alias("c"),
        ).select("country", "segment_id", "_px", "_py", F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy"))
        cand = block.join(edge_cells.filter(F.col("level") == level).drop("level"), ["country", "cx", "cy"])
        by_edge = cand.select(
            "country", "segment_id", "zone_id", "helmet_rate",
            _to_millimetres(geo.segment_distance(F.col("e"), F.col("_px"), F.col("_py"))).alias("d"),
        )
        own = open_rows.filter(F.col("own_zone").isNotNull()).select(
            "country", "segment_id", F.col("own_zone").alias("zone_id"),
            F.lit(None).cast("double").alias("helmet_rate"), F.lit(0.0).alias("d"),
        )
        best = by_edge.unionByName(own).groupBy("country", "segment_id").agg(
            F.min(F.struct("d", "zone_id", "helmet_rate")).alias("best")
        )
        last = level == levels - 1
        done = best if last else best.filter(F.col("best.d") < F.lit(size))
        done = done.checkpoint(eager=True)
        found.append(done)
        if last:
            break
        open_rows = open_rows.join(done.select("country", "segment_id"), ["country", "segment_id"], "left_anti")
        open_rows = open_rows.checkpoint(eager=True)
        if open_rows.isEmpty():
            break
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result


def zone_nearest(points: DataFrame, zones: DataFrame, broadcast_zones: bool | None = None) -> DataFrame:
    """Zone per point with a nearest-zone fallback for points without a rate.

    Starts from `zone_join`. Rows with a NULL rate take their country's zone
    nearest to the point in metres of the country's UTM grid (0 inside, ties
    to the lowest zone_id); a point inside a NULL-rate zone gets that zone
    back. matched is 'within' when the point lies in a zone, else 'nearest'.
    NULL points keep NULL. Returns the point columns plus zone_id,
    helmet_rate and matched, one row per input row, without a shuffle of the
    point side when the zone side is broadcast. A zone side beyond the size
    check is searched by `nearest_by_grid` instead, for the points that need
    it only.
    """
    if broadcast_zones is None:
        broadcast_zones = zone_side_is_small(zones)
    if not broadcast_zones:
        return _zone_nearest_by_grid(points, zones)
    return _placed(points, zones, nearest=True)


def _zone_nearest_by_grid(points: DataFrame, zones: DataFrame) -> DataFrame:
    """`zone_nearest` for a zone side too large to broadcast."""
    keyed = zone_join(points, zones, broadcast_zones=False)
    meridian = utm.country_meridian(F.col("country"))
    need = F.col("helmet_rate").isNull() & F.col("lon").isNotNull()
    searching = utm.project_columns(keyed.filter(need), "lon", "lat", meridian, "_px", "_py").select(
        "country", "segment_id", "_px", "_py", F.col("zone_id").alias("own_zone")
    )
    nearest = nearest_by_grid(searching, zones)
    joined = keyed.join(nearest, ["country", "segment_id"], "left")
    return joined.select(
        *points.columns,
        F.when(need, F.col("best.zone_id")).otherwise(F.col("zone_id")).alias("zone_id"),
        F.when(need, F.col("best.helmet_rate")).otherwise(F.col("helmet_rate")).alias("helmet_rate"),
        F.when(F.col("zone_id").isNotNull(), F.lit("within"))
        .when(need & F.col("best.zone_id").isNotNull(), F.lit("nearest"))
        .alias("matched"),
    )
