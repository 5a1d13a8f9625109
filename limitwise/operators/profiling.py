"""Profiling operators: bounds, schema, missing values, field summaries, histograms.

Most are single-pass aggregates (partial on the map side) over the input, or
a long-form unpivot followed by one grouped aggregate; exact quartiles add a
distributed ranking of the values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from limitwise import config
from limitwise.functions import geometry as geo
from limitwise.operators.ranking import exact_percentiles


def feed_bounds(raw: DataFrame, table_name: str, geom: str = "geometry") -> DataFrame:
    """One row: min/max lon and lat over every vertex of every line of the table."""
    x0, x1, y0, y1 = geo.line_bounds(F.col(geom))
    per_row = raw.select(x0.alias("a"), x1.alias("b"), y0.alias("c"), y1.alias("d"))
    return per_row.agg(
        F.min("a").alias("min_lon"), F.max("b").alias("max_lon"),
        F.min("c").alias("min_lat"), F.max("d").alias("max_lat"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def country_of_bounds(min_lon: Column, max_lon: Column, min_lat: Column, max_lat: Column, table: Column) -> Column:
    """First country box containing the bounds, else the one containing their centre, else an error."""
    cx = (min_lon + max_lon) / 2.0
    cy = (min_lat + max_lat) / 2.0
    expr = None
    for name, (lo_x, hi_x), (lo_y, hi_y) in config.COUNTRY_BOXES:
        cond = (min_lon >= lo_x) & (max_lon <= hi_x) & (min_lat >= lo_y) & (max_lat <= hi_y)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    for name, (lo_x, hi_x), (lo_y, hi_y) in config.COUNTRY_BOXES:
        cond = (cx >= lo_x) & (cx <= hi_x) & (cy >= lo_y) & (cy <= hi_y)
        expr = expr.when(cond, F.lit(name))
    failure = F.raise_error(F.concat(F.lit("cannot determine the country of feed "), table)).cast("string")
    return expr.otherwise(failure)


def country_from_bounds(bounds: DataFrame) -> DataFrame:
    """The bounds row with the detected country; evaluating it fails when none fits."""
    return bounds.withColumn(
        "country",
        country_of_bounds(F.col("min_lon"), F.col("max_lon"), F.col("min_lat"), F.col("max_lat"), F.col("table_name")),
    )


def type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def schema_profile(spark: SparkSession, raw: DataFrame, table_name: str, country: DataFrame) -> DataFrame:
    """(table_name, position, column_name, data_type, rows, country) per stored column."""
    columns = spark.createDataFrame(
        [(table_name, i + 1, f.name, type_name(f.dataType)) for i, f in enumerate(raw.schema.fields)],
        "table_name string, position int, column_name string, data_type string",
    )
    rows = raw.agg(F.count(F.lit(1)).alias("rows"))
    return columns.crossJoin(rows).crossJoin(country.select("country"))


def null_counts(raw: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, missing): NULL, or NaN in floating columns, per column."""
    aggs = []
    for f in raw.schema.fields:
        col = F.col(f"`{f.name}`")
        missing = col.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(col)
        aggs.append(F.sum(F.when(missing, 1).otherwise(0)).cast("long").alias(f.name))
    wide = raw.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").alias("missing")) for f in raw.schema.fields])
    return wide.select(F.explode(pairs).alias("p")).select(
        F.lit(table_name).alias("table_name"), "p.column_name", F.coalesce("p.missing", F.lit(0)).cast("long").alias("missing")
    )


def long_values(df: DataFrame, table_name: str, fields: dict[str, Column]) -> DataFrame:
    """Unpivot numeric fields to (table_name, field, value), NaN and NULL dropped."""
    pairs = F.array(*[F.struct(F.lit(name).alias("field"), col.cast("double").alias("value")) for name, col in fields.items()])
    out = df.select(F.explode(pairs).alias("p")).select(F.lit(table_name).alias("table_name"), "p.field", "p.value")
    return out.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def describe(long_df: DataFrame, keys: Sequence[str], approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear, or approximate), max of `value` per key.

    Exact quartiles come from distributed order statistics
    (`exact_percentiles`), so no group is held in one task; the approximate
    ones from a mergeable sketch in one aggregation pass.
    """
    moments = [
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]
    if approximate:
        agg = long_df.groupBy(*keys).agg(*moments, F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    else:
        # One row per group: the moments double as the percentile search's bounds.
        grouped = long_df.groupBy(*keys).agg(*moments)
        rows = grouped.collect()
        stats = [{**r.asDict(), "_n": r["count"], "_a": r["min"], "_b": r["max"]} for r in rows]
        quart = exact_percentiles(long_df, keys, "value", [0.25, 0.5, 0.75], group_stats=stats)
        agg = long_df.sparkSession.createDataFrame(rows, grouped.schema).join(quart, list(keys), "left")
    return agg.select(
        *keys, "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        "max",
    )


def equal_width_histogram(spark: SparkSession, values: DataFrame, bins: int, lo: Column, hi: Column, stats: DataFrame) -> DataFrame:
    """Counts of `value` in `bins` equal bins between the stats row's lo and hi.

    Bin k (1-based) spans [lo + (k-1)w, lo + k w), the last bin is closed, so
    the top value falls in bin `bins`; a zero-width range puts every value in
    the last bin. Every bin 1..bins is returned, empty ones with 0.
    """
    span = hi - lo

    def edge(k: Column) -> Column:
        return lo + k * span / bins

    raw_idx = F.floor((F.col("value") - lo) * F.lit(float(bins)) / span).cast("int")
    idx0 = F.when(span > 0, F.least(F.greatest(raw_idx, F.lit(0)), F.lit(bins - 1))).otherwise(F.lit(bins - 1))
    keyed = values.crossJoin(F.broadcast(stats)).withColumn("_i", idx0)
    adjusted = F.when((span > 0) & (F.col("value") < edge(F.col("_i"))) & (F.col("_i") > 0), F.col("_i") - 1).when(
        (span > 0) & (F.col("_i") < bins - 1) & (F.col("value") >= edge(F.col("_i") + 1)), F.col("_i") + 1
    ).otherwise(F.col("_i"))
    counts = keyed.select((adjusted + 1).alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("segments"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(stats))
    framed = all_bins.select(
        "bin",
        edge(F.col("bin") - 1).alias("lo"),
        F.when(F.col("bin") == bins, hi).otherwise(edge(F.col("bin"))).alias("hi"),
    )
    return framed.join(counts, "bin", "left").select(
        F.col("bin").cast("int"), "lo", "hi", F.coalesce("segments", F.lit(0)).cast("long").alias("segments")
    )
