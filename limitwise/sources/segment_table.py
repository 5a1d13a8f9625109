"""A stored table of current segments that later deliveries are merged into.

One row per segment with its first and latest delivery. Every batch writes
the table anew beside the old one and then switches to it by a commit marker,
so a stop at any point leaves the table as it was before the batch, and
readers never see half of one. Segment ids spread over the whole table, so a
batch of any size touches all of it; rows are narrow, as geometry stays in
the feeds. Batches have ascending names: one that isn't beyond the last name
has been applied already and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwise.sources.handoff import HandoffStore

KEY = ["country", "segment_id"]
SCHEMA = (
    "country string, segment_id string, first_delivered_at timestamp, current_delivered_at timestamp, deliveries bigint, "
    "current_f85 double, ok boolean, inserted_in string, updated_in string"
)
COUNTS_SCHEMA = "batch string, country string, touched boolean, inserted bigint, updated bigint, segments bigint, reliable bigint"
# Versions kept of those a run has written: the current one, and the one that a reader may still be on.
KEPT_VERSIONS = 2


def batch_states(deliveries: DataFrame) -> DataFrame:
    """Per segment of a batch: first and latest delivery, distinct deliveries, and f85 and ok of the latest.

    Copies of a delivery count once. Both aggregates combine on the map side,
    so a segment with very many rows is not gathered.
    """
    distinct = deliveries.groupBy(*KEY, "delivered_at").agg(F.max(F.struct("f85", "ok")).alias("latest"))
    return distinct.groupBy(*KEY).agg(
        F.min("delivered_at").alias("first"), F.max("delivered_at").alias("current"),
        F.count(F.lit(1)).alias("count"), F.max_by("latest", "delivered_at").alias("latest"),
    )


class SegmentTable:
    """The stored table under `root`, a folder of its own."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.store = spark, HandoffStore(spark, root)
        self._written: list[str] = []

    def batches(self) -> list[str]:
        """Names of the applied batches whose counts are stored, in order."""
        return self.store.committed("counts-")

    def last_batch(self) -> str | None:
        return max(self.store.committed("segments-"), default=None)

    def read(self) -> DataFrame:
        """The current table."""
        last = self.last_batch()
        return self.spark.createDataFrame([], SCHEMA) if last is None else self.store.read(f"segments-{last}", schema=SCHEMA)

    def merge(self, deliveries: DataFrame, batch: str) -> bool:
        """Apply a batch (country, segment_id, delivered_at, f85, ok); False if it has been applied before.

        Deliveries may come in any order and repeat within the batch, but not
        in two batches. An older delivery never replaces a newer one.
        """
        last = self.last_batch()
        if last is not None and batch <= last:
            self._count(last)
            return False
        new = F.col("new.count").isNotNull()
        joined = batch_states(deliveries).alias("new").join(self.read().alias("old"), KEY, "full")
        newer = new & (F.col("old.deliveries").isNull() | (F.col("new.current") > F.col("old.current_delivered_at")))
        first = F.least("new.first", "old.first_delivered_at")
        merged = joined.select(
            *KEY, first.alias("first_delivered_at"),
            F.greatest("new.current", "old.current_delivered_at").alias("current_delivered_at"),
            (F.coalesce("new.count", F.lit(0)) + F.coalesce("old.deliveries", F.lit(0))).alias("deliveries"),
            F.when(newer, F.col("new.latest.f85")).otherwise(F.col("old.current_f85")).alias("current_f85"),
            F.when(newer, F.col("new.latest.ok")).otherwise(F.col("old.ok")).alias("ok"),
            F.coalesce("old.inserted_in", F.lit(batch)).alias("inserted_in"),
            F.when(new & (F.col("new.current") > first), F.lit(batch)).otherwise(F.col("old.updated_in")).alias("updated_in"),
        )
        self.store.write(f"segments-{batch}", merged)
        self._count(batch)
        self._written.append(batch)
        while len(self._written) > KEPT_VERSIONS:
            self.store.remove_own(f"segments-{self._written.pop(0)}")
        return True

    def _count(self, batch: str) -> None:
        """Store what the latest batch did, unless a stopped run has done so."""
        name = f"counts-{batch}"
        if self.store.is_complete(name):
            return
        inserted, updated = F.col("inserted_in") == batch, F.coalesce(F.col("updated_in") == batch, F.lit(False))
        counts = self.read().groupBy("country").agg(
            F.max(inserted | updated).alias("touched"), F.count_if(inserted).alias("inserted"), F.count_if(updated).alias("updated"),
            F.count(F.lit(1)).alias("segments"), F.count_if(F.col("ok")).alias("reliable"),
        )
        self.store.write(name, counts.select(F.lit(batch).alias("batch"), "*").coalesce(1))

    def history(self) -> DataFrame:
        """Per batch and country of the table: segments inserted and updated, and all and the reliable ones after it."""
        paths = [self.store.committed_path(f"counts-{batch}") for batch in self.batches()]
        reader = self.spark.read.schema(COUNTS_SCHEMA)
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], COUNTS_SCHEMA)
