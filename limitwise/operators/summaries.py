"""Summaries of numeric fields that add up: those of several months give that of all their rows.

Moments are kept as count, mean and sum of squared deviations; quartiles come
from mergeable KLL sketches, whose rank error does not grow with the number
of merges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values a sketch keeps on each of its levels; the rank error is then about 0.1 %.
SKETCH_VALUES = 4000
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def summarise(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per group: keys, count, mean, squares, min, max, sketch of `value`, NULL ignored.

    `squares` is the sum of squared deviations from the mean.
    """
    value = F.col("value")
    return values.groupBy(*keys).agg(
        F.count(value).alias("count"), F.avg(value).alias("mean"), (F.var_pop(value) * F.count(value)).alias("squares"),
        F.min(value).alias("min"), F.max(value).alias("max"), F.kll_sketch_agg_double(value, F.lit(SKETCH_VALUES)).alias("sketch"),
    )


def running_description(summaries: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """For each summary, the description of its rows and those of all earlier ones with the same keys.

    Returns keys, order, count, mean, std, min, p25, p50, p75, max. Without any
    value so far the count is 0 and the rest NULL.
    """
    so_far = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Deviations are taken from the first mean, so that large values cost no precision.
    based = summaries.withColumn("_base", F.first("mean", ignorenulls=True).over(so_far.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)))
    off = F.col("mean") - F.col("_base")
    total = based.select(
        *keys, order, "_base", F.sum("count").over(so_far).alias("count"), F.sum(F.col("count") * off).over(so_far).alias("_off"),
        F.sum(F.col("squares") + F.col("count") * off * off).over(so_far).alias("_squares"),
        F.min("min").over(so_far).alias("min"), F.max("max").over(so_far).alias("max"),
        F.kll_merge_agg_double("sketch").over(so_far).alias("_sketch"),
    )
    n, some = F.col("count"), F.col("count") > 0
    return total.select(
        *keys, order, "count", F.when(some, F.col("_base") + F.col("_off") / n).alias("mean"),
        F.when(n > 1, F.sqrt(F.greatest(F.col("_squares") - F.col("_off") * F.col("_off") / n, F.lit(0.0)) / (n - 1))).alias("std"),
        "min", *(F.when(some, F.kll_sketch_get_quantile_double("_sketch", F.lit(q))).alias(name) for name, q in QUARTILES.items()), "max",
    )
