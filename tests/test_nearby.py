"""Places near lines against plain distances, on the sample tables and on lines made up for the tests."""

from __future__ import annotations

from math import hypot, isclose

from pyspark.sql import functions as F

from limitwise.functions import utm
from limitwise.operators.nearby import line_edges, near_totals, nearest_places, project_rows

CATEGORIES = ["school", "market"]


def distance(line, x, y):
    """From a point to the nearest edge; a lone vertex is an edge of no length."""
    least = float("inf")
    for (ax, ay), (bx, by) in zip(line, line[1:] or line, strict=False):
        dx, dy = bx - ax, by - ay
        t = min(max(((x - ax) * dx + (y - ay) * dy) / (dx * dx + dy * dy), 0), 1) if dx or dy else 0
        least = min(least, hypot(x - ax - t * dx, y - ay - t * dy))
    return least


def brute_force(segments, places):
    meridian = utm.country_meridian(F.col("country"))
    lines = segments.select("country", "segment_id", utm.project_points(F.col("geometry"), meridian).alias("line")).collect()
    points = utm.project_columns(places.filter("lon is not null"), "lon", "lat", meridian).collect()
    expected = {}
    for row in lines:
        line = [(v.x, v.y) for v in row.line or []]
        if not line:
            expected[row.country, row.segment_id] = (None, None, None)
            continue
        found = [(p.category, distance(line, p.x, p.y)) for p in points if p.country == row.country and p.category in CATEGORIES]
        nearest = [min((d for c, d in found if c == category), default=None) for category in CATEGORIES]
        expected[row.country, row.segment_id] = (*nearest, sum(d <= 100 for _, d in found))
    return expected


def agree(got, expected):
    rows = {(r.country, r.segment_id): (r.school, r.market, r.nearby) for r in got.collect()}
    assert rows.keys() == expected.keys()
    for key, values in expected.items():
        for value, found in zip(values, rows[key], strict=True):
            assert (value is None) == (found is None) and (value is None or isclose(value, found, abs_tol=1e-6)), (key, values, rows[key])


def test_nearest_places_equal_brute_force(spark, data_root):
    folder = data_root / "sf0.01"
    raw = spark.read.parquet(str(folder / "road_segments_in.parquet")).limit(250)
    segments = raw.dropDuplicates(["DISSOLVE_ID"]).select(F.lit("India").alias("country"), F.col("DISSOLVE_ID").alias("segment_id"), "geometry")
    places = spark.read.parquet(str(folder / "places.parquet")).filter("place_id % 7 = 0")
    segments = spark.createDataFrame(segments.collect(), segments.schema)
    agree(nearest_places(segments, places, CATEGORIES, 100.0), brute_force(segments, places))


def test_far_and_odd_lines(spark):
    lines = {
        "near": [(77.0, 20.0), (77.001, 20.0)],
        "far": [(70.0, 10.0), (70.0, 10.0)],
        "lone": [(77.0005, 20.0004)],
        "long": [(77.2, 20.0), (78.4, 20.9), (79.0, 20.1)],
        "empty": [],
        "none": None,
    }
    rows = [("India", name, line) for name, line in lines.items()] + [("Thailand", "near", [(100.0, 15.0), (100.1, 15.0)])]
    segments = spark.createDataFrame(rows, "country string, segment_id string, geometry array<struct<lon:double,lat:double>>")
    points = [("school", 77.0005, 20.0003), ("school", 77.0005, 20.0003), ("market", 83.0, 25.0), ("market", 78.4, 20.95), ("temple", 77.0, 20.0)]
    points += [("school", 79.5 + i / 300, 12 + i % 9 / 100) for i in range(60)]
    rows = [(i, "India", *point) for i, point in enumerate(points)] + [(900, "India", "school", None, None), (901, "Thailand", "school", 99.0, 9.0)]
    places = spark.createDataFrame(rows, "place_id long, country string, category string, lon double, lat double")
    agree(nearest_places(segments, places, CATEGORIES, 100.0), brute_force(segments, places))


def test_no_places(spark):
    segments = spark.createDataFrame(
        [("India", "a", [(77.0, 20.0)])], "country string, segment_id string, geometry array<struct<lon:double,lat:double>>"
    )
    places = spark.createDataFrame([], "place_id long, country string, category string, lon double, lat double")
    assert nearest_places(segments, places, CATEGORIES, 100.0).collect() == [("India", "a", None, None, 0)]


def test_near_totals_work_out_each_line_once(spark):
    """A point beside several edges of a line counts once, and lines are projected once, not for every mention of them."""
    rows = [("India", "bent", [(77.0, 20.0), (77.01, 20.0), (77.01, 20.01)]), ("India", "lone", [(77.0101, 20.0)]), ("India", "far", [(78.0, 20.0)])]
    segments = spark.createDataFrame(rows, "country string, segment_id string, geometry array<struct<lon:double,lat:double>>")
    points = spark.createDataFrame([(i, "India", 77.01 + i / 10_000, 20.0001) for i in range(-5, 20)], "id long, country string, lon double, lat double")
    points = utm.project_columns(points, "lon", "lat", utm.country_meridian(F.col("country"))).select("id", "country", "x", "y").localCheckpoint()
    near = near_totals(line_edges(segments), points, 100.0, "id", ["segment_id"], [("id", "sum"), ("id", "count")])
    totals = near.groupBy("segment_id").agg(F.sum("id_sum"), F.sum("id_count")).collect()
    assert {tuple(row) for row in totals} == {("bent", sum(range(-5, 10)), 15), ("lone", sum(range(-5, 11)), 16)}
    assert near._jdf.queryExecution().optimizedPlan().toString().count("SINH(ATANH") <= 1


def test_filters_do_not_repeat_the_projection_of_points(spark):
    points = spark.createDataFrame(
        [("India", 75.1, 18.2), ("Thailand", 100.5, 13.7), ("India", None, 18.2), ("Elsewhere", 10.0, 50.0)], "country string, lon double, lat double"
    )
    located = project_rows(points)
    expected = utm.project_columns(points, "lon", "lat", utm.country_meridian(F.col("country"))).collect()
    for row, other in zip(located.collect(), expected, strict=True):
        for got, wanted in ((row.x, other.x), (row.y, other.y)):
            assert got is None if wanted is None else isclose(got, wanted, abs_tol=1e-6)
    plan = located.filter(F.floor(F.col("x") / 1000).isNotNull())._jdf.queryExecution().optimizedPlan().toString()
    assert "SINH" not in plan.upper()
