"""Map layers: simplified, snapped segment lines with rounded attributes.

Line simplification (Douglas–Peucker) is recursive and has no built-in
Spark form, so one Arrow UDF returns the indices of the kept vertices, for all
lines of a batch at once in numpy; selecting, snapping and merging the vertices
stays in Spark's array functions.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from limitwise import config
from limitwise.functions import geometry as geo
from limitwise.functions import risk
from limitwise.functions.numeric import round_half_even

# Ship this module's helpers with the UDF by value, so Python workers need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def kept_vertices(xs: np.ndarray, ys: np.ndarray, sizes: np.ndarray, tolerance: float) -> np.ndarray:
    """Whether Douglas–Peucker keeps each vertex of many lines, given end to end with their sizes.

    End points are always kept. All lines are parted together, one level of
    the recursion at a time.
    """
    last = np.cumsum(sizes)[sizes > 0] - 1
    a, b = last + 1 - sizes[sizes > 0], last
    keep = np.zeros(len(xs), bool)
    keep[a] = keep[b] = True
    while (inner := b - a > 1).any():
        a, b = a[inner], b[inner]
        count = b - a - 1
        starts = np.cumsum(count) - count
        part = np.repeat(np.arange(len(a)), count)
        at = np.arange(len(part)) + (a + 1 - starts)[part]
        dx, dy = xs[b] - xs[a], ys[b] - ys[a]
        length2 = dx * dx + dy * dy
        length2[length2 == 0] = 1.0
        px, py = xs[at] - xs[a][part], ys[at] - ys[a][part]
        t = np.clip((px * dx[part] + py * dy[part]) / length2[part], 0.0, 1.0)
        off = np.hypot(xs[at] - (xs[a][part] + t * dx[part]), ys[at] - (ys[a][part] + t * dy[part]))
        most = np.maximum.reduceat(off, starts)
        farthest = np.flatnonzero((off == most[part]) & (off > tolerance))
        split, first = np.unique(part[farthest], return_index=True)
        mid = at[farthest[first]]
        keep[mid] = True
        a, b = np.concatenate([a[split], mid]), np.concatenate([mid, b[split]])
    return keep


def douglas_peucker(xs: np.ndarray, ys: np.ndarray, tolerance: float) -> list[int]:
    """Indices of the vertices Douglas–Peucker keeps of one line; both end points always kept."""
    return np.flatnonzero(kept_vertices(xs, ys, np.array([len(xs)]), tolerance)).tolist()


def keep_loops(keep: np.ndarray, xs: np.ndarray, ys: np.ndarray, sizes: np.ndarray, grid: float) -> None:
    """Also keep the vertex farthest from the start in lines whose kept ones all fall on one grid point.

    A small closed loop, such as a roundabout, would else shrink to a point.
    """
    line = np.repeat(np.arange(len(sizes)), sizes)
    start = (np.cumsum(sizes) - sizes)[line]
    gx, gy = np.rint(xs / grid), np.rint(ys / grid)
    apart = (gx != gx[start]) | (gy != gy[start])
    shrunk = np.ones(len(sizes), bool)
    shrunk[line[keep & apart]] = False
    lost = np.flatnonzero(apart & shrunk[line])
    distance = np.nan_to_num(np.hypot(xs[lost] - xs[start[lost]], ys[lost] - ys[start[lost]]), nan=np.inf)
    # Farthest first within each line, the earliest of equals.
    order = np.lexsort((-distance, line[lost]))
    keep[lost[order[np.unique(line[lost], return_index=True)[1]]]] = True


def _kept_indices_udf(tolerance: float, grid: float):
    @arrow_udf(T.ArrayType(T.IntegerType()))
    def kept(lons: pa.Array, lats: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(lons), 0).to_numpy().astype(int)
        xs, ys = (v.flatten().to_numpy(zero_copy_only=False).astype(float) for v in (lons, lats))
        keep = kept_vertices(xs, ys, sizes, tolerance)
        keep_loops(keep, xs, ys, sizes, grid)
        line = np.repeat(np.arange(len(sizes)), sizes)
        index = np.arange(len(xs)) - (np.cumsum(sizes) - sizes)[line]
        offsets = np.concatenate([[0], np.cumsum(np.bincount(line[keep], minlength=len(sizes)))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(index[keep], pa.int32()), mask=pc.is_null(lons))

    return kept


def simplify_line(geom: Column, tolerance: float, grid: float) -> Column:
    """The line reduced to the vertices Douglas–Peucker keeps at `tolerance` degrees, two grid points at least."""
    lons = F.transform(geom, lambda v: v["lon"])
    lats = F.transform(geom, lambda v: v["lat"])
    idx = _kept_indices_udf(tolerance, grid)(lons, lats)
    return F.transform(idx, lambda i: F.get(geom, i))


def prepared_line(df: DataFrame, tolerance: float, grid: float) -> DataFrame:
    """Replace `geometry` by its simplified, snapped, de-duplicated form."""
    simplified = df.withColumn("_simple", simplify_line(F.col("geometry"), tolerance, grid))
    snapped = simplified.withColumn("_snapped", geo.snap_line(F.col("_simple"), grid))
    return snapped.withColumn("geometry", geo.merge_repeats(F.col("_snapped"))).drop("_simple", "_snapped")


def degenerate_flag(df: DataFrame, grid: float) -> DataFrame:
    return df.withColumn("_degenerate", geo.is_degenerate(F.col("geometry"), grid))


def scored_layer(scored: DataFrame) -> DataFrame:
    """Map rows of scored reliable segments whose line survives snapping."""
    kept = degenerate_flag(scored, config.SCORED_GRID_DEG).filter(~F.col("_degenerate"))
    lines = prepared_line(kept, config.SCORED_SIMPLIFY_DEG, config.SCORED_GRID_DEG)
    return lines.select(
        "country", "segment_id", "road_class",
        round_half_even(F.col("speed_limit"), 1).alias("speed_limit"),
        round_half_even(F.col("f85"), 1).alias("f85"),
        round_half_even(F.col("speed_gap"), 1).alias("speed_gap"),
        "recommended", "limit_gap", "risk_tier",
        round_half_even(F.col("score"), 1).alias("score"),
        round_half_even(F.col("road_length_km"), 1).alias("road_length_km"),
        round_half_even(F.col("sample_size"), 0).alias("sample_size"),
        risk.popup_html(F.col("url")).alias("popup"),
        "geometry",
    )


def low_layer(low: DataFrame) -> DataFrame:
    """Map rows of low-confidence segments: coarser lines and five fields."""
    kept = degenerate_flag(low, config.LOW_GRID_DEG).filter(~F.col("_degenerate"))
    lines = prepared_line(kept, config.LOW_SIMPLIFY_DEG, config.LOW_GRID_DEG)
    return lines.select(
        "country", "segment_id", "road_class",
        F.lit(config.TIER_INSUFFICIENT).alias("risk_tier"),
        round_half_even(F.col("road_length_km"), 1).alias("road_length_km"),
        round_half_even(F.col("sample_size"), 0).alias("sample_size"),
        "geometry",
    )


def degenerate_counts(reliable_rows: DataFrame, low_rows: DataFrame) -> DataFrame:
    """(country, layer, dropped) for lines that collapse on the layer's grid."""
    rel = degenerate_flag(reliable_rows, config.SCORED_GRID_DEG).select(
        "country", F.lit("scored").alias("layer"), "_degenerate"
    )
    low = degenerate_flag(low_rows, config.LOW_GRID_DEG).select(
        "country", F.lit("low_confidence").alias("layer"), "_degenerate"
    )
    both = rel.unionByName(low).filter("_degenerate")
    return both.groupBy("country", "layer").agg(F.count(F.lit(1)).alias("dropped"))


def feature_text(df: DataFrame) -> Column:
    """One GeoJSON Feature per row: LineString geometry and every other column as properties."""
    props = [c for c in df.columns if c != "geometry"]
    geometry = F.struct(
        F.lit("LineString").alias("type"),
        F.transform("geometry", lambda v: F.array(v["lon"], v["lat"])).alias("coordinates"),
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        geometry.alias("geometry"),
        F.struct(*[F.col(c) for c in props]).alias("properties"),
    )
    return F.to_json(feature, {"ignoreNullFields": "false"})
