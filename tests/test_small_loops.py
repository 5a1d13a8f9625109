"""Small closed loops, such as roundabouts, stay valid lines on the map."""

from __future__ import annotations

from pyspark.sql import functions as F

from limitwise.operators import layers


def test_a_roundabout_keeps_two_points(spark):
    # A made-up loop about 10 m across, well below the simplification tolerance.
    loop = [(77.0, 13.0), (77.0001, 13.0), (77.0001, 13.0001), (77.0, 13.0001), (77.0, 13.0)]
    line = "geometry array<struct<lon:double,lat:double>>"
    df = spark.createDataFrame([(loop,), (loop[:2],), (None,)], line)
    sizes = [row[0] for row in layers.prepared_line(df, 0.0003, 0.00001).select(F.size("geometry")).collect()]
    assert sizes[0] == 3 and sizes[1] == 2
