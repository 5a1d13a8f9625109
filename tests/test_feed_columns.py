"""Column names of feeds as exports deliver them, on small feeds made up for the tests."""

from __future__ import annotations

import pytest

from limitwise.operators import landing
from limitwise.sources import feeds

THAI = [c for c in feeds.THAILAND_SCHEMA.fieldNames() if c not in ("AnalysisStatus", "LandUse", "ProvinceCode")]


def thai_feed(spark, names, **values):
    """One delivery with the given column names; `values` go by declared name."""
    given = {"OBJECTID": "7", "RoadClass": "trunk", "SpeedLimit": " 60 ", "F85thPercentileSpeed": 71.0, "SampleSizeTotal": 1500,
             "RankedPercentile": 40.0, "Shape_Length": 250.0} | values
    types = {c: feeds.THAILAND_SCHEMA[c].dataType.simpleString() for c in THAI} | {"OBJECTID": "string", "SpeedLimit": "string"}
    schema = ", ".join(f"`{names.get(c, c)}` {types[c]}" for c in THAI)
    return spark.createDataFrame([tuple(given.get(c) for c in THAI)], schema)


def test_the_first_name_present_is_read(spark):
    raw = thai_feed(spark, {"SampleSizeTotal": "Sample_Size_Total"}).selectExpr("*", "'old' as class", "9L as SampleSizeTotal")
    row = feeds.resolve_columns(raw, feeds.THAILAND_FEED).first()
    assert (row.RoadClass, row.SampleSizeTotal, row.OBJECTID, row.SpeedLimit) == ("trunk", 1500, 7, 60.0)
    assert (row.LandUse, row.ProvinceCode) == (None, None) and "AnalysisStatus" not in row


def test_a_later_name_does_not_fill_missing_values(spark):
    raw = thai_feed(spark, {}, RoadClass=None).selectExpr("*", "'primary' as class")
    assert feeds.resolve_columns(raw, feeds.THAILAND_FEED).first().RoadClass is None


@pytest.mark.parametrize(("column", "field"), [
    ("OBJECTID", "segment id"), ("RoadClass", "road class"), ("SampleSizeTotal", "sample size"), ("delivered_at", "delivered_at"),
])
def test_a_feed_without_a_needed_field_is_refused(spark, column, field):
    with pytest.raises(ValueError, match=field):
        feeds.resolve_columns(thai_feed(spark, {column: "other"}), feeds.THAILAND_FEED)


def test_feeds_stored_under_other_names_are_read(spark, small_dir, tmp_path):
    raw = feeds.read_india(spark, small_dir)
    renamed = raw.withColumnsRenamed({"class": "RoadClass", "DISSOLVE_ID": "OBJECTID"}).drop("ExcludeFromSpeedSPI", "UrbanPC")
    renamed.write.parquet(str(tmp_path / f"{feeds.INDIA_FEED}.parquet"))
    got = feeds.read_india(spark, str(tmp_path))
    same = [c for c in got.columns if c != "UrbanPC"]
    assert got.select(same).exceptAll(raw.select(same)).isEmpty() and got.count() == raw.count()
    landed = landing.land_feeds(got, feeds.read_thailand(spark, small_dir))
    india = landed.filter("country = 'India'")
    assert india.filter("ok").count() == india.filter("sample_size >= 1000").count() > 0
    assert landed.filter("country = 'Thailand' and ok and analysis_status != 'Valid'").isEmpty()
