"""The streaming intake, in any file order and batch split and across a restart, equals the batch tables."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from agreement import same_rows
from limitwise.plans import landing_reports as lr
from limitwise.sources import feeds
from limitwise.streaming import deliveries

PARTS = 4


def _split_feed(src: str, dst: Path, table: str) -> list[Path]:
    """The feed's rows in PARTS files by delivery time, newest part first in file order."""
    rows = pq.read_table(f"{src}/{table}.parquet")
    cuts = sorted(rows.column("delivered_at").to_pylist())
    bounds = [cuts[len(cuts) * i // PARTS] for i in range(1, PARTS)]
    out = []
    for i in range(PARTS):
        lo = bounds[i - 1] if i > 0 else None
        hi = bounds[i] if i < PARTS - 1 else None
        mask = None
        if lo is not None:
            mask = pc.greater_equal(rows.column("delivered_at"), lo)
        if hi is not None:
            upper = pc.less(rows.column("delivered_at"), hi)
            mask = upper if mask is None else pc.and_(mask, upper)
        part = rows if mask is None else rows.filter(mask)
        out.append((dst / f"{table}_{PARTS - i}.parquet", part))
    # Newest part is written first, so the stream meets it first.
    written = []
    for path, part in reversed(out):
        pq.write_table(part, path)
        written.append(path)
    return written


def _rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stream_equals_batch_across_restart(spark, data_root, folder):
    src = str(data_root / folder)
    scratch = Path(tempfile.mkdtemp(prefix="stream-", dir="/tmp"))
    inbox = scratch / "inbox"
    staging = scratch / "staging"
    inbox.mkdir()
    staging.mkdir()
    files = _split_feed(src, staging, feeds.INDIA_FEED) + _split_feed(src, staging, feeds.THAILAND_FEED)
    root = str(scratch / "state")
    # First run sees half of the files, then stops; the rest arrive before the restart.
    half = len(files) // 2
    for f in files[:half]:
        f.rename(inbox / f.name)
    deliveries.ingest(spark, str(inbox), root, max_files=1)
    for f in files[half:]:
        f.rename(inbox / f.name)
    deliveries.ingest(spark, str(inbox), root, max_files=1)
    # A restart with nothing new changes nothing.
    deliveries.ingest(spark, str(inbox), root, max_files=1)

    cols = ["country", "segment_id", "first_delivered_at", "current_delivered_at", "deliveries", "current_f85"]
    got = deliveries.current_segments(spark, root)
    want = lr.upsert_segment_deliveries(spark, src)
    ok, why = same_rows(_rows(got, cols), _rows(want, cols))
    assert ok, why

    landed = lr.land_segment_feeds(spark, src)
    want_counts = landed.groupBy("country", "ok").agg(F.count(F.lit(1)).alias("segments"))
    got_counts = deliveries.reliability_counts(spark, root)
    assert sorted(_rows(got_counts, ["country", "ok", "segments"])) == sorted(
        _rows(want_counts, ["country", "ok", "segments"])
    )

    raw = feeds.read_india(spark, src).select(
        F.lit("India").alias("country"), F.col("DISSOLVE_ID").alias("segment_id"), "delivered_at", "measured_to"
    ).unionByName(feeds.read_thailand(spark, src).select(
        F.lit("Thailand").alias("country"), F.col("OBJECTID").cast("string").alias("segment_id"), "delivered_at", "measured_to"
    )).dropDuplicates(["country", "segment_id", "delivered_at"])
    late = F.col("delivered_at") > F.col("measured_to") + F.expr("INTERVAL 30 DAYS")
    want_days = raw.groupBy("country", F.to_date("delivered_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("segment_id").alias("ids"), F.count_if(late).alias("late")
    )
    got_days = deliveries.daily_windows(spark, root)
    day_cols = ["country", "day", "rows", "ids", "late"]
    assert sorted(_rows(got_days, day_cols)) == sorted(_rows(want_days, day_cols))


def test_tables_stored_as_folders_stream_like_single_files(spark, data_root):
    src = str(data_root / "odd")
    scratch = Path(tempfile.mkdtemp(prefix="stream-", dir="/tmp"))
    for table in (feeds.INDIA_FEED, feeds.THAILAND_FEED):
        spark.read.parquet(f"{src}/{table}.parquet").repartition(3).write.parquet(str(scratch / "parts" / f"{table}.parquet"))
    whole = deliveries.current_segments(spark, deliveries.ingest(spark, src, str(scratch / "a")))
    parts = deliveries.current_segments(spark, deliveries.ingest(spark, str(scratch / "parts"), str(scratch / "b")))
    assert whole.count() == parts.count() > 0
    assert whole.exceptAll(parts).count() == 0
