"""Exact global ranks without funnelling rows through one task.

`global_positions` range-partitions the rows by the sort order, sorts within
each partition, tags rows with their partition and offset, checkpoints the
result (so the tags are stable if tasks are re-run), and adds each
partition's start offset from a table of per-partition counts (one row per
partition, so it is small and bounded by the partition count, not the data).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limitwise.session import checkpoint_root

_LOW_BITS = 33


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """`df` with a 1..N long column `name` following `order` (ties must be broken by it)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftrightunsigned(F.col("_mid"), _LOW_BITS)
    counts = tagged.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single ordered window over it is bounded by the partition count.
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_start")
    ).select("_pid", F.coalesce("_start", F.lit(0)).alias("_start"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    return (
        tagged.withColumn("_pid", part)
        .join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_start") + local + 1).cast("long"))
        .drop("_pid", "_start", "_mid")
    )


HISTOGRAM_BUCKETS = 1024


def _on_keys(values: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """`values` joined to a per-group `table` on `keys`, NULL keys matching NULL keys.

    The table has a row for each group and rank, which the driver made itself;
    sending it to the values keeps those of a large group where they are.
    """
    renamed = table.select(*[F.col(c).alias(f"_t_{c}") if c in keys else F.col(c) for c in table.columns])
    cond = [values[k].eqNullSafe(renamed[f"_t_{k}"]) for k in keys]
    return values.join(F.broadcast(renamed), cond).drop(*[f"_t_{k}" for k in keys])


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Sequence[float],
    buckets: int = HISTOGRAM_BUCKETS,
    group_stats: list | None = None,
) -> DataFrame:
    """Exact percentiles of `value` per key group, linear between order statistics.

    Returns the keys plus `_q`, an array with one value per quantile; groups
    without values give no row. For n values in ascending order x[0..n-1]
    and quantile q, h = (n-1)q and the result weighs x[floor h] and
    x[ceil h] as Spark's exact percentile does.

    Each needed order statistic is found by narrowing a value interval:
    one pass counts the interval's values in `buckets` equal-width buckets
    per (group, rank) with map-side partial aggregation, and the bucket
    holding the rank becomes the next interval (its own min and max, so
    the values in it are exactly the bucket's), until the interval is one
    value. No pass sorts or gathers the data; the driver sees one row per
    (group, rank) per pass.

    group_stats: the groups' (keys..., _n, _a, _b) = count, min, max rows when
    the caller has them already; saves one pass.
    """
    spark = df.sparkSession
    keys = list(keys)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    stats = group_stats
    if stats is None:
        stats = vals.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_a"), F.max("_v").alias("_b")
        ).collect()
    stats = [r for r in stats if r["_n"]]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vals.schema.fields if f.name in keys)
    target_schema = f"{schema}, _k long, _a double, _b double, _before long"

    active: list[tuple] = []
    answers: dict[tuple, float] = {}
    for r in stats:
        group = tuple(r[k] for k in keys)
        ranks = set()
        for q in quantiles:
            h = (r["_n"] - 1) * float(q)
            ranks |= {math.floor(h), math.ceil(h)}
        if r["_a"] == r["_b"]:
            answers.update({(group, k): r["_a"] for k in ranks})
        else:
            active.extend((*group, k, r["_a"], r["_b"], 0) for k in sorted(ranks))
    while active:
        targets = spark.createDataFrame(active, target_schema)
        cand = _on_keys(vals, targets, keys).filter((F.col("_v") >= F.col("_a")) & (F.col("_v") <= F.col("_b")))
        idx = F.floor((F.col("_v") - F.col("_a")) / (F.col("_b") - F.col("_a")) * F.lit(float(buckets))).cast("int")
        hist = cand.groupBy(*keys, "_k", "_before", F.least(idx, F.lit(buckets - 1)).alias("_bucket")).agg(
            F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
        )
        # One window partition per (group, rank): at most `buckets` rows each.
        w = Window.partitionBy(*keys, "_k").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cum = hist.withColumn("_start", F.col("_before") + F.sum("_c").over(w) - F.col("_c"))
        chosen = cum.filter((F.col("_start") <= F.col("_k")) & (F.col("_k") < F.col("_start") + F.col("_c"))).collect()
        active = []
        for r in chosen:
            group = tuple(r[k] for k in keys)
            if r["_lo"] == r["_hi"]:
                answers[(group, r["_k"])] = r["_lo"]
            else:
                active.append((*group, r["_k"], r["_lo"], r["_hi"], r["_start"]))

    out = []
    for r in stats:
        group = tuple(r[k] for k in keys)
        row = []
        for q in quantiles:
            h = (r["_n"] - 1) * float(q)
            lo, hi = math.floor(h), math.ceil(h)
            x_lo, x_hi = answers[(group, lo)], answers[(group, hi)]
            row.append(x_lo if lo == hi else (hi - h) * x_lo + (h - lo) * x_hi)
        out.append((*group, row))
    return spark.createDataFrame(out, f"{schema}, _q array<double>")
