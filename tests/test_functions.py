"""Row-level feature expressions on small hand-written rows, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from limitwise.functions import risk
from limitwise.functions.numeric import parse_decimal, round_half_even


def _one(spark, schema, rows, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_parse_decimal_accepts_only_plain_numbers(spark):
    texts = ["50", " 50 ", "50.0", "+5", "-3.5e1", ".5", "5.", "50 km/h", "50d", "n/a", "", None, "nan", "1_0", "inf"]
    got = _one(spark, "t string", [(t,) for t in texts], parse_decimal(F.col("t")))
    assert got == [50.0, 50.0, 50.0, 5.0, -35.0, 0.5, 5.0, None, None, None, None, None, None, None, None]


def test_fatality_band_edges(spark):
    limits = [0.0, 20.0, 20.5, 30.0, 40.0, 50.0, 60.0, 61.0, None]
    got = _one(spark, "x double", [(v,) for v in limits], risk.fatality_band(F.col("x")))
    assert got == [0.05, 0.05, 0.10, 0.10, 0.30, 0.80, 0.90, 1.00, None]


def test_road_mismatch_unknown_classes_stay_null(spark):
    rows = [(130.0, "motorway"), (55.0, "secondary"), (80.0, "secondary"), (200.0, "residential"),
            (50.0, "Secondary"), (50.0, " residential "), (50.0, "track"), (None, "primary"), (50.0, None)]
    got = _one(spark, "limit double, c string", rows, risk.road_mismatch(F.col("limit"), F.col("c")))
    assert got[0] == pytest.approx(20.0 / 110.0)
    assert got[1] == 0.0
    assert got[2] == pytest.approx(20.0 / 60.0)
    assert got[3] == 1.0
    assert got[4:] == [None] * 5


def test_recommended_limit_rounds_halves_to_even(spark):
    # secondary 40-60: vru 0.75 -> 45 -> 40; tertiary 30-50: vru 0.75 -> 35 -> 40;
    # residential 10-30: vru 0.25 -> 25 -> 20; living_street at vru 1 -> 5 -> 0.
    rows = [("secondary", 0.75), ("tertiary", 0.75), ("residential", 0.25), ("living_street", 1.0),
            ("service", 0.5), ("primary", None)]
    got = _one(spark, "c string, v double", rows, risk.recommended_limit(F.col("c"), F.col("v")))
    assert got == [40.0, 40.0, 20.0, 0.0, None, None]


def test_score_and_tier(spark):
    comps = {n: F.col(n) for n in ["speed_gap_norm", "road_mismatch", "bio_risk", "vru_exposure"]}
    weights = {"speed_gap_norm": 0.30, "road_mismatch": 0.25, "bio_risk": 0.30, "vru_exposure": 0.15}
    rows = [(1.0, 1.0, 1.0, 1.0, 1.0), (1.0, 1.0, 1.0, 1.0, 0.5), (0.0, 0.0, 0.0, 0.0, 1.0), (None, 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "speed_gap_norm double, road_mismatch double, bio_risk double, vru_exposure double, confidence double")
    out = df.select(risk.score(comps, weights, F.col("confidence")).alias("s")).select("s", risk.risk_tier(F.col("s")).alias("t")).collect()
    assert [r.s for r in out] == [100.0, 50.0, 0.0, None]
    assert [r.t for r in out] == ["High risk", "Medium risk", "Low risk", "Low risk"]


def test_round_half_even(spark):
    got = _one(spark, "x double", [(2.5,), (3.5,), (0.25,), (-2.5,)], round_half_even(F.col("x"), 0))
    assert got == [2.0, 4.0, 0.0, -2.0]


def test_blend_renormalises_over_present_components(spark):
    # Made-up component values mirroring the exposure blend cases.
    rows = [(0.3, None), (0.3, 0.7), (None, None)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = [r[0] for r in df.select(risk.weighted_blend([(F.col("a"), 0.24), (F.col("b"), 0.40)])).collect()]
    assert got[0] == pytest.approx(0.3)
    assert got[1] == pytest.approx((0.3 * 0.24 + 0.7 * 0.40) / 0.64)
    assert got[2] is None


def test_blend_partial_column_and_weights(spark):
    rows = [(0.5, None), (0.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = [r[0] for r in df.select(risk.weighted_blend([(F.col("a"), 0.5), (F.col("b"), 0.5)])).collect()]
    assert got == pytest.approx([0.5, 0.5])


def test_blend_without_components_is_an_error():
    with pytest.raises(ValueError):
        risk.weighted_blend([])


def test_two_component_exposure_is_40_60(spark):
    rows = [(1.0, 0.0), (0.0, 1.0), (1.0, None)]
    df = spark.createDataFrame(rows, "u double, h double")
    got = [r[0] for r in df.select(risk.vru_exposure([(F.col("u"), 0.24), (F.col("h"), 0.36)])).collect()]
    assert got == pytest.approx([0.40, 0.60, 1.0])


def test_imagery_url(spark):
    rows = [("78.1,19.3,78.3,19.5",), (" 78.1 , 19.0 ,78.1, 19.0",), ("bad",), ("1,2,3",), ("1,2,3,4,",), (None,), ("1,x,3,4",)]
    got = _one(spark, "t string", rows, risk.imagery_url(F.col("t")))
    lat = (19.3 + 19.5) / 2
    lon = (78.1 + 78.3) / 2
    assert got[0] == f"https://www.mapillary.com/app/?lat={lat!r}&lng={lon!r}&z=16"
    assert got[1] == "https://www.mapillary.com/app/?lat=19.0&lng=78.1&z=16"
    assert got[2:] == [None] * 5


def test_country_detection_fails_outside_both_boxes(spark):
    from limitwise.operators.profiling import country_from_bounds, feed_bounds

    # Made-up lines for the test: one in Europe, one in India's box, and a feed with no vertex.
    schema = "geometry array<struct<lon:double,lat:double>>"
    europe = spark.createDataFrame([([(10.0, 50.0), (10.1, 50.1)],)], schema)
    india = spark.createDataFrame([([(73.0, 19.0), (73.1, 19.1)],), (None,), ([],)], schema)
    empty = spark.createDataFrame([(None,)], schema)
    assert country_from_bounds(feed_bounds(india, "t")).first()["country"] == "India"
    for df in (europe, empty):
        with pytest.raises(Exception, match="cannot determine the country of feed t"):
            country_from_bounds(feed_bounds(df, "t")).collect()


def test_imagery_url_checks_its_text_once(spark):
    df = spark.createDataFrame([(" 100.5, 13.25,100.7 ,13.75",), ("1,2,3",), ("1,2,3,4d",), ("1,2,3,4,5",), (None,)], "link string")
    urls = df.select(risk.imagery_url(F.col("link")).alias("url"))
    assert urls._jdf.queryExecution().analyzed().toString().upper().count("RLIKE") == 1
    got = [row["url"] for row in urls.collect()]
    assert "13.5&lng=100.6&" in got[0] and got[1:] == [None] * 4
