"""WGS84 transverse Mercator (UTM, northern zones) as Spark Column expressions.

Krüger's series to sixth order in the third flattening n, as published by
Karney (2011, "Transverse Mercator with an accuracy of a few nanometers");
accurate far below a millimetre across the zones used here. The formulas take
Columns, or arrays when given numpy as `m`. The work is split into stages (conformal latitude, then ξ/η, then x/y) so that no stage
repeats a long sub-expression. Lines are converted faster in arrays.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limitwise import config

# Ship this module's helpers by value, so Python workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# WGS84 ellipsoid and UTM constants.
SEMI_MAJOR_M = 6378137.0
INVERSE_FLATTENING = 298.257223563
SCALE_K0 = 0.9996
FALSE_EASTING_M = 500000.0
FALSE_NORTHING_M = 0.0

_f = 1.0 / INVERSE_FLATTENING
N3 = _f / (2.0 - _f)
ECC = math.sqrt(_f * (2.0 - _f))
_n = N3
RECTIFYING_RADIUS = SEMI_MAJOR_M / (1.0 + _n) * (1.0 + _n**2 / 4.0 + _n**4 / 64.0 + _n**6 / 256.0)
ALPHA = [
    _n / 2 - 2 * _n**2 / 3 + 5 * _n**3 / 16 + 41 * _n**4 / 180 - 127 * _n**5 / 288 + 7891 * _n**6 / 37800,
    13 * _n**2 / 48 - 3 * _n**3 / 5 + 557 * _n**4 / 1440 + 281 * _n**5 / 630 - 1983433 * _n**6 / 1935360,
    61 * _n**3 / 240 - 103 * _n**4 / 140 + 15061 * _n**5 / 26880 + 167603 * _n**6 / 181440,
    49561 * _n**4 / 161280 - 179 * _n**5 / 168 + 6601661 * _n**6 / 7257600,
    34729 * _n**5 / 80640 - 3418889 * _n**6 / 1995840,
    212378941 * _n**6 / 319334400,
]
# Inverse series: rectifying to conformal (BETA), conformal to geodetic latitude (DELTA).
BETA = [
    _n / 2 - 2 * _n**2 / 3 + 37 * _n**3 / 96 - _n**4 / 360 - 81 * _n**5 / 512 + 96199 * _n**6 / 604800,
    _n**2 / 48 + _n**3 / 15 - 437 * _n**4 / 1440 + 46 * _n**5 / 105 - 1118711 * _n**6 / 3870720,
    17 * _n**3 / 480 - 37 * _n**4 / 840 - 209 * _n**5 / 4480 + 5569 * _n**6 / 90720,
    4397 * _n**4 / 161280 - 11 * _n**5 / 504 - 830251 * _n**6 / 7257600,
    4583 * _n**5 / 161280 - 108847 * _n**6 / 3991680,
    20648693 * _n**6 / 638668800,
]
DELTA = [
    2 * _n - 2 * _n**2 / 3 - 2 * _n**3 + 116 * _n**4 / 45 + 26 * _n**5 / 45 - 2854 * _n**6 / 675,
    7 * _n**2 / 3 - 8 * _n**3 / 5 - 227 * _n**4 / 45 + 2704 * _n**5 / 315 + 2323 * _n**6 / 945,
    56 * _n**3 / 15 - 136 * _n**4 / 35 - 1262 * _n**5 / 105 + 73814 * _n**6 / 2835,
    4279 * _n**4 / 630 - 332 * _n**5 / 35 - 399572 * _n**6 / 14175,
    4174 * _n**5 / 315 - 144838 * _n**6 / 6237,
    601676 * _n**6 / 22275,
]
SOUTH_FALSE_NORTHING_M = 10_000_000.0
DEGREE_DIGITS = 12


def central_meridian(zone: int) -> float:
    """Central meridian in degrees of a UTM zone number."""
    return -183.0 + 6.0 * zone


def country_meridian(country: Column) -> Column:
    """Central meridian of the country's metric grid; NULL for other countries."""
    pairs = []
    for name, zone in config.UTM_ZONES.items():
        pairs += [F.lit(name), F.lit(central_meridian(zone))]
    return F.try_element_at(F.create_map(*pairs), country)


def _conformal(lat, m=F):
    s = m.sin(m.radians(lat))
    return m.sinh(m.atanh(s) - ECC * m.atanh(ECC * s))


def _xi_eta(t, dlon, m=F):
    lam = m.radians(dlon)
    xi = m.atan2(t, m.cos(lam))
    eta = m.atanh(m.sin(lam) / m.sqrt(1.0 + t * t))
    return xi, eta


def _xy(xi, eta, m=F):
    ex = eta
    ny = xi
    for j, a in enumerate(ALPHA, start=1):
        ex = ex + a * m.cos(2 * j * xi) * m.sinh(2 * j * eta)
        ny = ny + a * m.sin(2 * j * xi) * m.cosh(2 * j * eta)
    k = SCALE_K0 * RECTIFYING_RADIUS
    return FALSE_EASTING_M + k * ex, FALSE_NORTHING_M + k * ny


def project_arrays(lon: np.ndarray, lat: np.ndarray, meridian: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """x and y in metres of points given as arrays; NaN where a coordinate is."""
    return _xy(*_xi_eta(_conformal(lat, np), lon - meridian, np), np)


def project_columns(df: DataFrame, lon: str, lat: str, meridian: Column, x: str = "x", y: str = "y") -> DataFrame:
    """Add x, y (metres) for the lon/lat columns, projected about `meridian`.

    Staged `select`s keep each expression short; NULL inputs give NULL.
    """
    tmp = "_utm_"
    staged = df.withColumns({f"{tmp}t": _conformal(F.col(lat)), f"{tmp}dl": F.col(lon) - meridian})
    xi, eta = _xi_eta(F.col(f"{tmp}t"), F.col(f"{tmp}dl"))
    staged = staged.withColumns({f"{tmp}xi": xi, f"{tmp}eta": eta})
    px, py = _xy(F.col(f"{tmp}xi"), F.col(f"{tmp}eta"))
    staged = staged.withColumns({x: px, y: py})
    return staged.drop(f"{tmp}t", f"{tmp}dl", f"{tmp}xi", f"{tmp}eta")


def project_points(points: Column, meridian: Column) -> Column:
    """Project every vertex of an array<struct<lon,lat>> to array<struct<x,y>>.

    Three `transform` passes, one per stage, so each vertex's intermediate
    values are computed once.
    """
    stage1 = F.transform(
        points,
        lambda v: F.struct(_conformal(v["lat"]).alias("t"), (v["lon"] - meridian).alias("dl")),
    )

    def to_xi_eta(v: Column) -> Column:
        xi, eta = _xi_eta(v["t"], v["dl"])
        return F.struct(xi.alias("xi"), eta.alias("eta"))

    stage2 = F.transform(stage1, to_xi_eta)

    def to_xy(v: Column) -> Column:
        px, py = _xy(v["xi"], v["eta"])
        return F.struct(px.alias("x"), py.alias("y"))

    return F.transform(stage2, to_xy)


def unproject_arrays(x: np.ndarray, y: np.ndarray, meridian: np.ndarray, false_northing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Longitude and latitude in degrees of points in metres, the inverse of `project_arrays`; NaN where a coordinate is.

    Rounded to far below a micrometre, so that coordinates of a few digits come back as they were.
    """
    k = SCALE_K0 * RECTIFYING_RADIUS
    xi, eta = (y - false_northing) / k, (x - FALSE_EASTING_M) / k
    rx, re = xi, eta
    for j, b in enumerate(BETA, start=1):
        rx = rx - b * np.sin(2 * j * xi) * np.cosh(2 * j * eta)
        re = re - b * np.cos(2 * j * xi) * np.sinh(2 * j * eta)
    chi = np.arcsin(np.sin(rx) / np.cosh(re))
    lat = chi
    for j, d in enumerate(DELTA, start=1):
        lat = lat + d * np.sin(2 * j * chi)
    lon = np.degrees(np.arctan2(np.sinh(re), np.cos(rx))) + meridian
    return np.round(lon, DEGREE_DIGITS), np.round(np.degrees(lat), DEGREE_DIGITS)


def _of_vertices(points: pa.Array, convert: Callable, names: Sequence[str], *of_line: pa.Array) -> pa.Array:
    """Lines whose vertices, two numbers each, are converted all at once; `of_line` holds further numbers of each line."""
    sizes = pc.fill_null(pc.list_value_length(points), 0).to_numpy().astype(int)
    at = [v.to_numpy(zero_copy_only=False).astype(float) for v in points.flatten().flatten()]
    given = [np.repeat(v.to_numpy(zero_copy_only=False).astype(float), sizes) for v in of_line]
    converted = pa.StructArray.from_arrays([pa.array(v, from_pandas=True) for v in convert(*at, *given)], names=names)
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, converted, mask=pc.is_null(points))


def project_lines(lines: Column, meridian: Column) -> Column:
    """As `project_points`, all lines of a batch in arrays. Faster, but not for use within a lambda."""

    @F.arrow_udf("array<struct<x:double,y:double>>")
    def projected(points: pa.Array, about: pa.Array) -> pa.Array:
        return _of_vertices(points, project_arrays, ["x", "y"], about)

    return projected(lines, meridian)


def unproject_points(points: Column, meridian: Column, false_northing: Column) -> Column:
    """Inverse of `project_points`: array<struct<x,y>> metres to array<struct<lon,lat>> degrees.

    `false_northing` is 0 for northern zones and 10,000,000 m for southern
    ones. All lines of a batch are converted in arrays.
    """

    @F.arrow_udf("array<struct<lon:double,lat:double>>")
    def unprojected(points: pa.Array, about: pa.Array, northing: pa.Array) -> pa.Array:
        return _of_vertices(points, unproject_arrays, ["lon", "lat"], about, northing)

    return unprojected(points, meridian, false_northing)
