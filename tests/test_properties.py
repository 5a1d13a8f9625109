"""Property tests: Column functions against plain Python on random batches of inputs."""

from __future__ import annotations

import math
import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from limitwise.functions import risk
from limitwise.functions.numeric import parse_decimal, round_half_even

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
PLAIN_NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")

# Texts built from the characters posted limits are made of, plus letters and blanks.
limit_texts = st.text(alphabet="0123456789+-.eE kmhd/na_", max_size=8)


@SETTINGS
@given(st.lists(st.one_of(st.none(), limit_texts), min_size=1, max_size=40))
def test_parse_decimal_accepts_exactly_plain_numbers(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal(F.col("t"))).collect()]
    for text, value in zip(texts, got):
        stripped = None if text is None else text.strip()
        if stripped is None or not PLAIN_NUMBER.fullmatch(stripped):
            assert value is None, (text, value)
        else:
            want = float(stripped)
            assert value == want or (math.isinf(want) and value in (None, want)), (text, value)


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=100_000), min_size=1, max_size=40))
def test_round_half_even_matches_numpy(spark, thousandths):
    values = [v / 1000.0 for v in thousandths]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_half_even(F.col("v"), 1)).collect()]
    assert got == [float(np.round(v, 1)) for v in values]


unit = st.one_of(st.none(), st.floats(min_value=0.0, max_value=1.0, allow_nan=False))


@SETTINGS
@given(st.lists(st.tuples(unit, unit, unit), min_size=1, max_size=40))
def test_blend_is_the_weighted_mean_of_present_components(spark, rows):
    weights = [0.24, 0.36, 0.40]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    blend = risk.weighted_blend([(F.col("a"), weights[0]), (F.col("b"), weights[1]), (F.col("c"), weights[2])])
    got = [r[0] for r in df.select(blend).collect()]
    for row, value in zip(rows, got):
        present = [(x, w) for x, w in zip(row, weights) if x is not None]
        if not present:
            assert value is None
        else:
            want = sum(x * w for x, w in present) / sum(w for _, w in present)
            assert math.isclose(value, want, rel_tol=1e-12, abs_tol=1e-15)
            assert min(x for x, _ in present) - 1e-12 <= value <= max(x for x, _ in present) + 1e-12
