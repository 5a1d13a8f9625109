"""Weight sensitivity of the top-share ranking.

Scores under every weight variant are computed in-row as an array of
integer keys (no variant × segment join). The top set of a variant is the
rows above a cutoff score plus, among the rows at that score, those up to a
cutoff (country, segment_id) in tie order. Both are found without sorting
the table:

1. counts per (variant, score): scores have at most 1,001 values plus NULL,
   so this aggregate is tiny; the cutoff score, how many tied rows there are
   and how many of them to take follow from a running sum per variant;
2. rows get a global position in tie order, and the last tied row of each
   variant is found by counting its tied rows in ever smaller ranges of
   positions, so no tie group is ever gathered, however large.

Membership is then a row-local comparison against one (cutoff score,
country, segment_id) triple per variant. The per-segment flags are written
once under the checkpoint folder, so the reports over them read a column.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limitwise import config
from limitwise.functions.numeric import round_half_even
from limitwise.operators.ranking import global_positions
from limitwise.session import new_run_folder

RANGES_PER_PASS = 4096
NULL_SCORE_KEY = -1


def weight_variants(
    base: dict[str, float] = config.BASE_WEIGHTS,
    step: float = config.GRID_STEP,
    max_delta: float = config.GRID_MAX_DELTA,
) -> list[dict[str, float]]:
    """All weight sets within ±max_delta (grid `step`) summing to 1, none negative, baseline excluded.

    Every weight but the last moves freely; the last takes up what keeps the
    sum. Variants follow the moves in ascending order, first weight first.
    """
    reach = round(max_delta / step)
    free = np.indices((2 * reach + 1,) * (len(base) - 1)).reshape(len(base) - 1, -1).T - reach
    moves = np.column_stack([free, -free.sum(axis=1)])
    weights = np.round(np.array(list(base.values())) + step * moves, 2)
    allowed = moves.any(axis=1) & (np.abs(moves[:, -1]) <= reach) & (weights.min(axis=1) >= 0)
    return [dict(zip(base, row, strict=True)) for row in weights[allowed].tolist()]


def top_size(n_rows: Column, share: float = config.TOP_SHARE) -> Column:
    """max(1, round(share * N)), halves to even."""
    return F.greatest(F.lit(1), F.rint(n_rows * share).cast("long"))


def _score(weights: dict[str, float]) -> Column:
    total = None
    for name, w in weights.items():
        term = F.col(name) * F.lit(float(w))
        total = term if total is None else total + term
    return round_half_even(total * F.col("confidence") * F.lit(100.0), 1)


def score_keys(weight_sets: list[dict[str, float]]) -> Column:
    """Array of integer score keys (score × 10, NULL → -1), one per weight set."""
    keys = [F.coalesce(F.rint(_score(w) * 10.0).cast("int"), F.lit(NULL_SCORE_KEY)) for w in weight_sets]
    return F.array(*keys)


def _exploded(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(*cols, F.posexplode("keys").alias("variant", "key"))


def _cut_rows(keys_df: DataFrame, n_top: int) -> list:
    """Per variant: cutoff key, tied rows at it, and how many of them (k) are in the top set."""
    hist = _exploded(keys_df).groupBy("variant", "key").agg(F.count(F.lit(1)).alias("c"))
    # One window partition per variant: at most 1,002 distinct scores each.
    w = Window.partitionBy("variant").orderBy(F.desc("key")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("cum", F.sum("c").over(w)).withColumn("before", F.col("cum") - F.col("c"))
    return cum.filter((F.col("before") < n_top) & (F.col("cum") >= n_top)).select(
        "variant", "key", "c", (F.lit(n_top) - F.col("before")).alias("k")
    ).collect()


def _last_tied(keys_df: DataFrame, cuts: list) -> dict[int, tuple[str, str]]:
    """(country, segment_id) of the last tied row that each variant takes.

    Rows get their global position in tie order once. A variant's row is then
    found by counting its tied rows in equal ranges of positions and going on
    in the range that holds it, so only counts are gathered, however many
    rows are tied.
    """
    spark = keys_df.sparkSession
    keyed = global_positions(keys_df, [F.col("country").asc(), F.col("segment_id").asc()], "pos")
    tied_in = F.array_compact(F.array(*[
        F.when(F.col("keys")[r["variant"]] == F.lit(r["key"]), F.lit(r["variant"])) for r in cuts
    ]))
    tied = keyed.select("pos", F.explode(tied_in).alias("variant"))
    # variant -> (tied rows still to take, first position of the range)
    state = {r["variant"]: (r["k"], 1) for r in cuts}
    width = keyed.count()
    while width > 1:
        step = -(-width // RANGES_PER_PASS)
        bounds = spark.createDataFrame([(v, k, lo) for v, (k, lo) in state.items()], "variant int, k long, lo long")
        in_range = tied.join(F.broadcast(bounds), "variant").filter(
            (F.col("pos") >= F.col("lo")) & (F.col("pos") < F.col("lo") + width)
        )
        per_range = in_range.groupBy(
            "variant", "k", "lo", F.floor((F.col("pos") - F.col("lo")) / step).alias("at")
        ).agg(F.count(F.lit(1)).alias("c"))
        # One window partition per variant: at most RANGES_PER_PASS rows each.
        up_to = Window.partitionBy("variant").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        holding = per_range.withColumn("before", F.sum("c").over(up_to) - F.col("c")).filter(
            (F.col("before") < F.col("k")) & (F.col("before") + F.col("c") >= F.col("k"))
        )
        state = {r["variant"]: (r["k"] - r["before"], r["lo"] + r["at"] * step) for r in holding.collect()}
        width = step
    spots = spark.createDataFrame([(v, lo) for v, (_, lo) in state.items()], "variant int, pos long")
    rows = keyed.join(F.broadcast(spots), "pos").select("variant", "country", "segment_id").collect()
    return {r["variant"]: (r["country"], r["segment_id"]) for r in rows}


def select_cutoffs(keys_df: DataFrame, n_top: int) -> list[tuple[int, int, str, str]]:
    """(variant, cutoff key, country, segment_id) per variant: the last top-set row in tie order.

    keys_df: rows with country, segment_id and `keys` (array of score keys).
    """
    cuts = _cut_rows(keys_df, n_top)
    last = _last_tied(keys_df, cuts)
    return [(r["variant"], r["key"], *last[r["variant"]]) for r in sorted(cuts, key=lambda r: r["variant"])]


def membership(cutoffs: list[tuple[int, int, str, str]]) -> Column:
    """Array of booleans: is the row in each variant's top set (above the cutoff, or tied and not after it)."""
    flags = []
    for v, key, country, segment_id in cutoffs:
        k = F.col("keys")[v]
        not_after = (F.col("country") < F.lit(country)) | (
            (F.col("country") == F.lit(country)) & (F.col("segment_id") <= F.lit(segment_id))
        )
        flags.append((k > F.lit(key)) | ((k == F.lit(key)) & not_after))
    return F.array(*flags)


@dataclass(frozen=True)
class Sensitivity:
    """Per-segment rows (country, segment_id, member; index 0 the baseline),
    the top-set size and the number of variants."""

    rows: DataFrame
    n_top: int
    n_variants: int


def sensitivity(features: DataFrame, share: float = config.TOP_SHARE) -> Sensitivity:
    """Score keys and top-set flags of every reliable segment under every weight set.

    The score keys and then the flags are written once as tables under the
    session's checkpoint folder: the cutoff passes read the stored keys
    instead of recomputing 85 scores per row (which also keeps each stage's
    generated code small), and the reports read the stored flags.
    """
    spark = features.sparkSession
    variants = weight_variants()
    weight_sets = [dict(config.BASE_WEIGHTS)] + variants
    folder = new_run_folder(spark, "sensitivity")
    features.select("country", "segment_id", score_keys(weight_sets).alias("keys")).write.parquet(f"{folder}/keys")
    keys_df = spark.read.parquet(f"{folder}/keys")
    n_rows = keys_df.count()
    n_top = max(1, int(round(n_rows * share))) if n_rows > 0 else 1
    if n_rows > 0:
        member = membership(select_cutoffs(keys_df, n_top))
    else:
        member = F.array_repeat(F.lit(False), len(weight_sets))
    keys_df.select("country", "segment_id", member.alias("member")).write.parquet(f"{folder}/flags")
    return Sensitivity(spark.read.parquet(f"{folder}/flags"), n_top, len(variants))


def overlaps(result: Sensitivity) -> DataFrame:
    """(variant, overlap, overlap_pct) for variants 1..; overlap with the baseline top set."""
    both = result.rows.select(
        F.posexplode(F.transform("member", lambda m: m & F.col("member")[0])).alias("variant", "both")
    ).filter(F.col("variant") > 0)
    agg = both.groupBy("variant").agg(F.count_if("both").alias("overlap"))
    return agg.select(
        F.col("variant").cast("int"),
        F.col("overlap").cast("long"),
        (100.0 * F.col("overlap") / result.n_top).alias("overlap_pct"),
    )


def flips(result: Sensitivity) -> DataFrame:
    """(country, segment_id, flips): variants whose membership differs from the baseline; only > 0."""
    differs = F.filter(
        F.sequence(F.lit(1), F.size("member") - 1), lambda i: F.col("member")[i] != F.col("member")[0]
    )
    return result.rows.select("country", "segment_id", F.size(differs).cast("int").alias("flips")).filter("flips > 0")
