"""Which points lie near which lines, and how near the closest one is.

Both sides grow with the data. `near_totals` meets all pairs within a fixed
distance: edges of lines and points are dealt to square tiles of the country's
UTM grid, every point to the one it lies in, and each tile measures its own
pairs in arrays. Pairs are summed up where they are found and never stored, so
dense surroundings cost little. `nearest_places` has no limit: it widens the
distance for lines without a place nearby; those still without one search a
pyramid of ever smaller squares and follow only those that may still hold the
closest place.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StringType, StructField, StructType

from limitwise.functions import geometry as geo
from limitwise.functions import utm
from limitwise.functions.utm import project_arrays
from limitwise.session import stored

# Ship this module's helpers by value, so Python workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(utm)

# Side of the smallest tiles in metres; wider searches use tiles of this many times their distance.
_TILE_M = 1000.0
_TILE_REACHES = 8
# Tile numbers of both axes share a long; their magnitude stays below half of this.
_TILES = 1 << 24
# Rows gathered before they are matched, and pairs measured at a time.
_ROWS = 60_000
_PAIRS = 1 << 18
# Searches for the closest place widen by this factor, so many times, before the pyramid takes over.
_WIDER = 4
_WIDENINGS = 3
# The least distance that widening starts from.
BESIDE_M = 100.0
# Squares of the pyramid: side of the smallest, in metres, growth from level to level, and number of levels.
_SQUARE_M = 250.0
_GROWTH = 4
_LEVELS = 8
# From this level on (16 km) a country has so few squares, 40,000 at most for each category, that they are broadcast.
_FEW_FROM = 3
# Half the diagonal of a square of side 1, and a little for rounding.
_HALF_DIAGONAL = 0.7072
_ROUNDING_M = 0.001
# A line is covered by circles up to this radius while squares are searched.
_DISC_M = 1000.0
SEGMENT = ["country", "segment_id"]
_ENDS = ("ax", "ay", "bx", "by")
_EDGE = StructType([StructField(c, DoubleType()) for c in _ENDS])


def _numbers(values: pa.StructArray, fields: Sequence[str]) -> list[np.ndarray]:
    """Fields of structs as arrays, NaN where the field or its struct is NULL."""
    of = dict(zip((field.name for field in values.type), values.flatten()))
    return [of[field].to_numpy(zero_copy_only=False).astype(float, copy=False) for field in fields]


def _projected_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines (country, segment_id, _meridian, geometry) as `line_edges` returns them, a batch at a time."""
    for batch in batches:
        vertices = pc.list_value_length(batch["geometry"]).to_numpy()
        lon, lat = _numbers(batch["geometry"].flatten(), ("lon", "lat"))
        x, y = project_arrays(lon, lat, np.repeat(batch["_meridian"].to_numpy(), vertices))
        # An edge runs from each vertex to the next; that of a single vertex stays there.
        last = np.cumsum(vertices) - 1
        to_next = np.ones(len(x), int)
        to_next[last] = 0
        begins = to_next == 1
        begins[last[vertices == 1]] = True
        a = np.flatnonzero(begins)
        b = a + to_next[a]
        edges = pa.StructArray.from_arrays([pa.array(v, from_pandas=True) for v in (x[a], y[a], x[b], y[b])], names=_ENDS)
        offsets = np.concatenate([[0], np.cumsum(np.maximum(vertices - 1, 1))]).astype(np.int32)
        edges_xy = pa.ListArray.from_arrays(pa.array(offsets), edges)
        yield pa.RecordBatch.from_arrays([batch["country"], batch["segment_id"], edges_xy], names=[*SEGMENT, "edges_xy"])


def line_edges(segments: DataFrame) -> DataFrame:
    """(country, segment_id, edges_xy): the edges of each line that has any, in its country's UTM grid."""
    meridian = utm.country_meridian(F.col("country"))
    lines = segments.filter(~geo.is_empty_line(F.col("geometry")) & meridian.isNotNull()).select(
        *SEGMENT, meridian.alias("_meridian"), "geometry"
    )
    return lines.mapInArrow(_projected_edges, StructType([*(lines.schema[c] for c in SEGMENT), StructField("edges_xy", ArrayType(_EDGE))]))


def project_rows(points: DataFrame) -> DataFrame:
    """`points` (country, lon, lat, ...) with x and y in metres of their country's UTM grid, NULL where unknown.

    Projected in arrays, a batch at a time. As Column expressions, a later
    filter on x or y would repeat the whole formula for each place it uses them.
    """
    columns = points.columns

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = [batch[c].to_numpy(zero_copy_only=False).astype(float) for c in ("lon", "lat", "_meridian")]
            xy = [pa.array(v, from_pandas=True) for v in project_arrays(*at)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), *xy], names=[*columns, "x", "y"])

    schema = StructType([*points.schema.fields, StructField("x", DoubleType()), StructField("y", DoubleType())])
    return points.withColumn("_meridian", utm.country_meridian(F.col("country"))).mapInArrow(project, schema)


def _tile_number(x: Column, y: Column, side: float) -> Column:
    return F.floor(x / side) * _TILES + F.floor(y / side)


def _edge_tiles(ends: Sequence[np.ndarray], radius_m: float, side: float) -> tuple[np.ndarray, np.ndarray]:
    """(edge, tile) once for each tile that may hold a point within `radius_m` of the edge, looked up around steps along it."""
    ax, ay, bx, by = ends
    step = side / 4
    steps = np.maximum(np.ceil(np.hypot(bx - ax, by - ay) / step), 1).astype(int)
    reach = radius_m + step / 2
    edge = np.repeat(np.arange(len(ax)), steps + 1)
    at = (np.arange(len(edge)) - np.repeat(np.cumsum(steps + 1) - steps - 1, steps + 1)) / steps[edge]
    x, y = ax[edge] + (bx - ax)[edge] * at, ay[edge] + (by - ay)[edge] * at
    west, east, south, north = (np.floor((v + off) / side).astype(int) for v in (x, y) for off in (-reach, reach))
    tiles = np.stack([column * _TILES + row for column in (west, east) for row in (south, north)], axis=1).ravel()
    edges = np.repeat(edge, 4)
    order = np.lexsort((tiles, edges))
    edges, tiles = edges[order], tiles[order]
    once = np.ones(len(edges), bool)
    once[1:] = (np.diff(edges) != 0) | (np.diff(tiles) != 0)
    return edges[once], tiles[once]


def _tiled_edges(lines: DataFrame, columns: Sequence[str], radius_m: float, side: float) -> DataFrame:
    """A row for each edge and tile near it: the columns of its line, _tile, _edge (true), _id and the edge's ends."""
    fields = [*(lines.schema[c] for c in columns), StructField("_tile", LongType()), StructField("_edge", BooleanType())]
    names = [*columns, "_tile", "_edge", "_id", *_ENDS]

    def tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(batch["edges_xy"]), 0).to_numpy())
            ends = _numbers(batch["edges_xy"].flatten(), _ENDS)
            known = np.isfinite(np.sum(ends, axis=0))
            line, ends = line[known], [end[known] for end in ends]
            edge, tile = _edge_tiles(ends, radius_m, side)
            of_line = [batch[c].take(pa.array(line[edge])) for c in (*columns, "_id")]
            values = [*of_line[:-1], pa.array(tile), pa.array(np.ones(len(edge), bool)), of_line[-1], *(pa.array(end[edge]) for end in ends)]
            yield pa.RecordBatch.from_arrays(values, names=names)

    rows = lines.select(*columns, F.col("segment_id").cast("string").alias("_id"), "edges_xy")
    return rows.mapInArrow(tiled, StructType([*fields, StructField("_id", StringType()), *_EDGE.fields]))


def _starts(rows: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Whether each row differs from the one before it in any of the columns."""
    starts = np.zeros(rows.num_rows, bool)
    starts[:1] = True
    for column in columns:
        values = rows[column]
        starts[1:] |= pc.fill_null(pc.not_equal(values[1:], values[:-1]), True).to_numpy()
    return starts


def _distances(e: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """`geometry.segment_distance` of arrays: from each point to the edge (ax, ay, bx, by) beside it."""
    ax, ay, bx, by = e
    dx, dy = bx - ax, by - ay
    length2 = dx * dx + dy * dy
    length2[length2 == 0] = 1.0
    t = np.clip(((x - ax) * dx + (y - ay) * dy) / length2, 0.0, 1.0)
    off_x, off_y = x - (ax + t * dx), y - (ay + t * dy)
    return np.sqrt(off_x * off_x + off_y * off_y)


def _near_in_tiles(rows: pa.Table, tile: Sequence[str], radius_m: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row of the line, row of the point, distance) of all near pairs, one for each line and point of a tile."""
    tile_starts = _starts(rows, tile)
    tiles = np.cumsum(tile_starts)
    new = tile_starts | _starts(rows, ["_edge", "_id"])
    is_edge = rows["_edge"].to_numpy()
    ends = [rows[c].to_numpy() for c in _ENDS]
    points, edges = np.flatnonzero(~is_edge & new), np.flatnonzero(is_edge)
    first = np.searchsorted(tiles[points], tiles[edges])
    count = np.searchsorted(tiles[points], tiles[edges], "right") - first
    edges, first, count = edges[count > 0], first[count > 0], count[count > 0]
    lines, measured = np.cumsum(new)[edges], np.cumsum(count)
    start = 0
    while start < len(edges):
        done = measured[start - 1] if start else 0
        stop = max(int(np.searchsorted(measured, done + _PAIRS, "right")), start + 1)
        stop = int(np.searchsorted(lines, lines[stop - 1], "right"))
        n = count[start:stop]
        edge = np.repeat(edges[start:stop], n)
        at = np.arange(len(edge)) + np.repeat(first[start:stop] - (measured[start:stop] - n - done), n)
        point = points[at]
        distance = _distances([end[edge] for end in ends], ends[0][point], ends[1][point])
        near = np.flatnonzero(distance <= radius_m)
        line = np.repeat(lines[start:stop], n)[near]
        pair = line * rows.num_rows + point[near]
        order = np.argsort(pair, kind="stable")
        once = np.flatnonzero(np.diff(pair[order], prepend=-1))
        if len(once):
            kept = near[order[once]]
            yield edge[kept], point[kept], np.minimum.reduceat(distance[near[order]], once)
        start = stop


def _without_last_line(rows: pa.Table, tile: Sequence[str]) -> tuple[pa.Table, pa.Table]:
    """The rows of finished lines, and those that later rows may still belong to: the last line and its tile's points."""
    tile_starts = _starts(rows, tile)
    last_tile = int(np.flatnonzero(tile_starts)[-1])
    is_edge = rows["_edge"].to_numpy()
    if not is_edge[-1]:
        return rows[:last_tile], rows[last_tile:]
    last_line = int(np.flatnonzero(tile_starts | _starts(rows, ["_edge", "_id"]))[-1])
    first_edge = last_tile + int(np.argmax(is_edge[last_tile:]))
    return rows[:last_line], pa.concat_tables([rows[last_tile:first_edge], rows[last_line:]])


def near_totals(
    lines: DataFrame,
    points: DataFrame,
    radius_m: float,
    point_id: str,
    keys: Sequence[str],
    totals: Sequence[tuple[str, str]] = (),
    on: Sequence[str] = ("country",),
) -> DataFrame:
    """Totals over all pairs of a line and a point within `radius_m` of it, partly summed up.

    lines: (country, segment_id, edges_xy, ...) as `line_edges` gives them;
    points: (country, x, y, ...) in the same UTM grids, told apart by
    `point_id`. Only rows equal in the columns `on` meet. keys: columns of
    either side to group by. totals: (column, 'sum', 'count', 'min' or 'max'),
    `distance` being a column too. Returns the keys and a column like
    `distance_min` for each total. A group may have several rows, which
    callers add up, but each pair counts in one of them only.
    """
    side = max(_TILE_M, _TILE_REACHES * radius_m)
    tile = [*on, "_tile"]
    wanted = {*keys, *(column for column, _ in totals)}
    edges = _tiled_edges(lines, [*on, *(c for c in lines.columns if c in wanted and c not in on)], radius_m, side)
    located = points.select(
        *on, _tile_number(F.col("x"), F.col("y"), side).alias("_tile"), F.lit(False).alias("_edge"),
        F.col(point_id).cast("string").alias("_id"), F.col("x").alias("ax"), F.col("y").alias("ay"),
        *(c for c in points.columns if c in wanted and c not in on),
    )
    both = located.unionByName(edges, allowMissingColumns=True).filter(F.col("_tile").isNotNull())
    of_line = [c for c in both.columns if c in wanted and c in lines.columns]
    of_point = [c for c in both.columns if c in wanted and c not in of_line]

    fields = [StructField(c, both.schema[c].dataType) for c in keys]
    for column, function in totals:
        value = DoubleType() if column == "distance" else both.schema[column].dataType
        fields.append(StructField(f"{column}_{function}", LongType() if function == "count" else value))
    names = [field.name for field in fields]

    def summed(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = rows.combine_chunks()
        for line, point, distance in _near_in_tiles(rows, tile, radius_m):
            columns = {c: rows[c].take(pa.array(line)) for c in of_line} | {c: rows[c].take(pa.array(point)) for c in of_point}
            pairs = pa.table(columns | {"distance": distance})
            yield from pairs.group_by(list(keys), use_threads=False).aggregate(list(totals)).select(names).to_batches()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, enough = [], _ROWS
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= enough:
                finished, rest = _without_last_line(pa.Table.from_batches(held), tile)
                yield from summed(finished)
                held, enough = rest.to_batches(), max(_ROWS, 2 * rest.num_rows)
        if held:
            yield from summed(pa.Table.from_batches(held))

    return both.repartition(*tile).sortWithinPartitions(*tile, "_edge", "_id").mapInArrow(match, StructType(fields))


def _square(column: str, level: int) -> Column:
    return F.floor(F.col(column) / (_SQUARE_M * _GROWTH**level))


def _pyramid(places: DataFrame) -> list[DataFrame]:
    """Per level, smallest squares first, the squares that hold a place of a category, with the most central such place."""
    levels, finer = [], places.select("country", "category", "x", "y")
    for level in range(_LEVELS):
        side = _SQUARE_M * _GROWTH**level
        square = [_square("x", level).alias("qx"), _square("y", level).alias("qy")]
        off = F.hypot(*(F.col(c) - (_square(c, level) + 0.5) * side for c in ("x", "y")))
        finer = finer.groupBy("country", "category", *square).agg(F.min(F.struct(off.alias("off"), "x", "y")).alias("_p"))
        finer = finer.select("country", "category", "qx", "qy", "_p.x", "_p.y")
        levels.append(finer)
    return levels


def _discs(edges_xy: Column) -> Column:
    """Circles (px, py, r) of at most _DISC_M that cover a line, their centres on it: one for most lines."""
    first = F.get(edges_xy, 0)
    reach = F.array_max(F.transform(edges_xy, lambda e: F.hypot(e["bx"] - first["ax"], e["by"] - first["ay"])))

    def along(e: Column) -> Column:
        length = F.hypot(e["bx"] - e["ax"], e["by"] - e["ay"])
        count = F.greatest(F.ceil(length / (2 * _DISC_M)), F.lit(1)).cast("int")
        return F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.struct(
            (e["ax"] + (e["bx"] - e["ax"]) * (i + 0.5) / count).alias("px"),
            (e["ay"] + (e["by"] - e["ay"]) * (i + 0.5) / count).alias("py"),
            (length / (2 * count)).alias("r"),
        ))

    whole = F.array(F.struct(first["ax"].alias("px"), first["ay"].alias("py"), reach.alias("r")))
    return F.when(reach <= _DISC_M, whole).otherwise(F.flatten(F.transform(edges_xy, along)))


def _closest_anywhere(wanted: DataFrame, lines: DataFrame, places: DataFrame) -> DataFrame:
    """(country, segment_id, category, distance) for the rows (country, segment_id, category, discs), however far.

    From the largest squares down, the known place of each square bounds the
    distance from above and the square itself from below; squares beyond the
    best bound are left. What is followed does not depend on how many places
    a square holds. Only the places of the last squares are measured exactly.
    """
    levels = _pyramid(places)
    best = Window.partitionBy(*SEGMENT, "category")

    def promising(found: DataFrame, x: Column, y: Column, half_diagonal: float) -> DataFrame:
        """The rows whose square around (x, y) may hold the closest place, given a place (x, y) in each."""
        most = F.min(F.hypot(F.col("x") - F.col("px"), F.col("y") - F.col("py"))).over(best)
        bounded = found.withColumns({"_most": most, "_least": F.hypot(x - F.col("px"), y - F.col("py")) - F.col("r") - half_diagonal})
        return bounded.filter(F.col("_least") <= F.col("_most")).drop("_most", "_least", "x", "y")

    parts = wanted.select(*SEGMENT, "category", F.inline("discs")).repartition(*SEGMENT)
    squares = parts.join(F.broadcast(levels[-1].drop("x", "y")), ["country", "category"])
    for level in reversed(range(_LEVELS - 1)):
        side = _SQUARE_M * _GROWTH**level
        inner = levels[level].withColumnsRenamed({"qx": "_qx", "qy": "_qy"}).withColumns(
            {"qx": F.floor(F.col("_qx") / _GROWTH), "qy": F.floor(F.col("_qy") / _GROWTH)}
        )
        entered = squares.join(F.broadcast(inner) if level >= _FEW_FROM else inner, ["country", "category", "qx", "qy"])
        entered = entered.drop("qx", "qy").withColumnsRenamed({"_qx": "qx", "_qy": "qy"})
        squares = promising(entered, *((F.col(c) + 0.5) * side for c in ("qx", "qy")), side * _HALF_DIAGONAL)
    held = places.select("country", "category", "x", "y", _square("x", 0).alias("qx"), _square("y", 0).alias("qy")).distinct()
    reached = squares.join(held, ["country", "category", "qx", "qy"]).withColumns({"_x": F.col("x"), "_y": F.col("y")})
    last = promising(reached, F.col("x"), F.col("y"), _ROUNDING_M).select(*SEGMENT, "category", "_x", "_y").distinct()
    distance = geo.min_edge_distance(F.col("edges_xy"), F.col("_x"), F.col("_y"))
    return last.join(lines, SEGMENT).groupBy(*SEGMENT, "category").agg(F.min(distance).alias("distance"))


def nearest_places(segments: DataFrame, places: DataFrame, categories: Sequence[str], near_m: float) -> DataFrame:
    """How near the closest place of each category is to each line, and how many places lie along it.

    segments: (country, segment_id, geometry); places: (place_id, country,
    category, lon, lat). Returns one row per segment: country, segment_id, a
    distance in metres named for each category (NULL where the country has no
    such place) and `nearby`, the number of places of all these categories
    within `near_m`. A line without vertices has NULL in all of them. Places
    of other categories, without a location or in other countries are ignored.
    """
    known = places.filter(F.col("category").isin(*categories) & F.col("lon").isNotNull() & F.col("lat").isNotNull())
    known = known.filter(~F.isnan("lon") & ~F.isnan("lat"))
    placed = stored(utm.project_columns(known, "lon", "lat", utm.country_meridian(F.col("country"))).select(
        "place_id", "country", "category", "x", "y"
    ), "places-placed")
    lines = stored(line_edges(segments), "line-edges")
    wanted = [*SEGMENT, "category"]
    closest = F.min("distance_min").alias("distance")
    beside = near_totals(lines, placed, near_m, "place_id", wanted, [("distance", "min"), ("distance", "count")])
    found = [stored(beside.groupBy(*wanted).agg(closest, F.sum("distance_count").alias("count")), "places-near")]
    missing = lines.withColumn("category", F.explode(F.array(*map(F.lit, categories)))).join(found[0], wanted, "left_anti")
    for widening in range(1, _WIDENINGS + 1):
        radius = max(near_m, BESIDE_M) * _WIDER**widening
        wider = near_totals(missing, placed, radius, "place_id", wanted, [("distance", "min")], on=("country", "category"))
        found.append(stored(wider.groupBy(*wanted).agg(closest, F.lit(0).cast("long").alias("count")), "places-near"))
        missing = stored(missing.join(found[-1], wanted, "left_anti"), "places-missing")
    if not missing.isEmpty():
        far = _closest_anywhere(missing.select(*wanted, _discs(F.col("edges_xy")).alias("discs")), lines, placed)
        found.append(far.withColumn("count", F.lit(0).cast("long")))
    by_line = reduce(DataFrame.unionByName, found).groupBy(*SEGMENT).agg(
        F.sum("count").alias("_nearby"), *(F.min(F.when(F.col("category") == c, F.col("distance"))).alias(c) for c in categories)
    )
    nearby = F.when(~geo.is_empty_line(F.col("geometry")), F.coalesce(F.col("_nearby"), F.lit(0)))
    return segments.select(*SEGMENT, "geometry").join(by_line, SEGMENT, "left").select(*SEGMENT, *categories, nearby.alias("nearby"))
