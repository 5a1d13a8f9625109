"""Large GeoJSON collections, read in byte ranges, on files made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from limitwise.functions import utm
from limitwise.sources import feeds
from limitwise.sources.geojson import features_by_file, read_collections


def feature(i, geometry):
    return {"type": "Feature", "properties": {"DISSOLVE_ID": f"s{i}", "SpeedLimit": "50", "F85thPercentileSpeed": i / 2}, "geometry": geometry}


def line(*points):
    return {"type": "LineString", "coordinates": list(points)}


GOOD = [line([77.0, 20.0], [77.1, 20.1]), None, line([77.0, 20.0]), line([77, 20, 5], [78, 21, 6])]
DAMAGED = [line(), line([1.0]), line(["a", 2]), {"type": "LineString", "coordinates": "bad"}, {"type": "Point", "coordinates": [1, 2]}]


@pytest.mark.parametrize("indent", [None, 2])
def test_damaged_features_are_kept_apart(spark, tmp_path, indent):
    features = [feature(i, geometry) for i, geometry in enumerate(GOOD + DAMAGED + GOOD)]
    (tmp_path / "a.json").write_text(json.dumps({"type": "FeatureCollection", "features": features}, indent=indent))
    whole = json.dumps({"type": "FeatureCollection", "features": [feature(90, None), feature(91, None)]})
    (tmp_path / "cut.json").write_text(whole[:-20])
    (tmp_path / "none.json").write_text('{"type": "FeatureCollection", "features": []}')
    got = read_collections(spark, str(tmp_path), feeds.INDIA_FEED)
    rows = {r.row.DISSOLVE_ID: r for r in got.filter("file like '%a.json'").collect()}
    assert {key for key, r in rows.items() if r.refused} == {f"s{i}" for i in range(4, 9)}
    assert all(rows[f"s{i}"].row.F85thPercentileSpeed == i / 2 for i in range(13))
    assert [(v.lon, v.lat) for v in rows["s12"].row.geometry] == [(77.0, 20.0), (78.0, 21.0)] and rows["s1"].row.geometry is None
    counts = {r.file.rsplit("/", 1)[1]: (r.kept, r.refused) for r in features_by_file(got).collect()}
    assert counts == {"a.json": (8, 5), "cut.json": (1, 1)}


def test_one_file_is_read_by_several_tasks(spark, tmp_path):
    features = [feature(i, line([500000.0 + i, 2000000.0])) for i in range(3000)]
    crs = {"type": "name", "properties": {"name": "urn:ogc:def:crs:EPSG::32643"}}
    (tmp_path / "a.json").write_text(json.dumps({"type": "FeatureCollection", "features": features, "crs": crs}))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        got = read_collections(spark, str(tmp_path), feeds.INDIA_FEED)
        assert got.filter("refused is null").selectExpr("row.DISSOLVE_ID").distinct().count() == got.count() == 3000
        assert spark.read.option("lineSep", '"Feature"').text(str(tmp_path)).rdd.getNumPartitions() > 5
        assert got.selectExpr("round(row.geometry[0].lon, 1) as lon").distinct().collect() == [(75.0,)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_features_of_one_file_stay_in_several_tasks(spark, tmp_path):
    features = [feature(i, line([500000.0 + i, 2000000.0])) for i in range(3000)]
    crs = {"type": "name", "properties": {"name": "EPSG:32643"}}
    (tmp_path / "a.json").write_text(json.dumps({"type": "FeatureCollection", "crs": crs, "features": features}))
    settings = {"spark.sql.files.maxPartitionBytes": "50000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        got = read_collections(spark, str(tmp_path), feeds.INDIA_FEED)
        assert got.select(F.spark_partition_id()).distinct().count() > 5
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_projected_lines_come_back_as_they_were(spark):
    points = [(77.012345, 20.654321), (72.6, 15.600001), (80.912345, 21.98)]
    rows = [([{"lon": x, "lat": y} for x, y in points],), ([],), (None,)]
    df = spark.createDataFrame(rows, "line array<struct<lon:double,lat:double>>")
    back = utm.unproject_points(utm.project_lines(F.col("line"), F.lit(75.0)), F.lit(75.0), F.lit(0.0))
    got = [r[0] for r in df.select(back).collect()]
    assert [(v.lon, v.lat) for v in got[0]] == points and got[1:] == [[], None]
