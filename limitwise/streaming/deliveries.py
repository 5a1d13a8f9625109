"""Streaming intake of the segment feeds and the tables kept current from it.

Both feeds are read as file streams (any arrival order, any batch split).
One restartable streaming query keeps the tables: a stateful
de-duplication on (country, segment_id, delivery time), its state JVM-side in
the state store (RocksDB as the session configures it), passes each distinct
delivery exactly once, however often or late its copies arrive. Each
micro-batch then

* writes its new deliveries to `deliveries/batch=N` (the delivery log);
* is merged into the stored segment table under `segments`, which also stores
  the updated counts of reliable and other segments.

A batch replayed after a restart overwrites its own part of the log and finds
itself merged already; the checkpoint makes the query resume where it
stopped. Each merge rewrites the (narrow) segment table, so micro-batches
should be large: trigger by the hour rather than by the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitwise import config
from limitwise.functions.numeric import nan_to_null
from limitwise.sources import feeds
from limitwise.sources.segment_table import SegmentTable

LATE_DAYS = 30
DAY_US = 86_400_000_000
DELIVERY_KEY = ["country", "segment_id", "delivered_us"]

DELIVERY_SCHEMA = "country string, segment_id string, delivered_us long, measured_us long, batch long"


def feed_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """One feed table read as a stream of its files, with the declared schema.

    The table is a folder of part files of its own name, or files in `folder`
    whose names begin with the table's.
    """
    path = feeds.table_path(folder, table)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(feeds.SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if files.exists(hadoop_path) and files.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(folder)


def unified_deliveries(india: DataFrame, thailand: DataFrame) -> DataFrame:
    """Both feeds as (country, segment_id, delivered_us, measured_us, f85, ok); times in UTC micros."""
    ind = india.select(
        F.lit("India").alias("country"), F.col("DISSOLVE_ID").alias("segment_id"),
        F.unix_micros("delivered_at").alias("delivered_us"), F.unix_micros("measured_to").alias("measured_us"),
        nan_to_null(F.col("F85thPercentileSpeed")).alias("f85"),
        F.coalesce((F.col("ExcludeFromSpeedSPI") == 0) & (F.col("Sample_Size_Total") >= config.MIN_SAMPLE), F.lit(False)).alias("ok"),
    )
    tha = thailand.select(
        F.lit("Thailand").alias("country"), F.col("OBJECTID").cast("string").alias("segment_id"),
        F.unix_micros("delivered_at").alias("delivered_us"), F.unix_micros("measured_to").alias("measured_us"),
        nan_to_null(F.col("F85thPercentileSpeed")).alias("f85"),
        F.coalesce((F.col("AnalysisStatus") == "Valid") & (F.col("SampleSizeTotal") >= config.MIN_SAMPLE), F.lit(False)).alias("ok"),
    )
    return ind.unionByName(tha)


def new_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each distinct delivery once across all micro-batches (stateful de-duplication)."""
    return deliveries.dropDuplicates(DELIVERY_KEY)


def write_batch(new: DataFrame, batch_id: int, root: str, table: SegmentTable) -> None:
    """Log one micro-batch's new deliveries and merge them into the segment table."""
    new = new.persist()
    try:
        new.select(*DELIVERY_KEY, "measured_us").write.mode("overwrite").parquet(f"{root}/deliveries/batch={batch_id}")
        if not new.isEmpty():
            table.merge(new.withColumn("delivered_at", F.timestamp_micros("delivered_us")), f"{batch_id:012d}")
    finally:
        new.unpersist()


def segment_table(spark: SparkSession, root: str) -> SegmentTable:
    return SegmentTable(spark, f"{root}/segments")


def ingest(spark: SparkSession, data_dir: str, root: str, max_files: int | None = None) -> str:
    """Run the intake query until all present input is processed; returns `root`.

    Restartable: progress and de-duplication state live under `root`/checkpoint.
    """
    source = unified_deliveries(
        feed_stream(spark, data_dir, feeds.INDIA_FEED, max_files),
        feed_stream(spark, data_dir, feeds.THAILAND_FEED, max_files),
    )
    table = segment_table(spark, root)
    query = (
        new_deliveries(source).writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, root, table))
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return root


def _read(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/{name}")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{name}")


def current_segments(spark: SparkSession, root: str) -> DataFrame:
    """The current segment table."""
    return segment_table(spark, root).read()


def reliability_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current segments per (country, ok) after the latest micro-batch; `SegmentTable.history` has those of every one."""
    table = segment_table(spark, root)
    latest = table.history().filter(F.col("batch") == F.lit(table.last_batch()))
    groups = F.array(*(F.struct(F.lit(ok).alias("ok"), count.alias("segments")) for ok, count in (
        (True, F.col("reliable")), (False, F.col("segments") - F.col("reliable")),
    )))
    return latest.select("country", F.inline(groups)).filter("segments > 0")


def daily_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per (country, UTC day of delivery): distinct rows, distinct ids, late rows."""
    rows = _read(spark, root, "deliveries", DELIVERY_SCHEMA)
    late = (F.col("delivered_us") - F.col("measured_us")) > LATE_DAYS * DAY_US
    day = F.date_from_unix_date(F.floor(F.col("delivered_us") / DAY_US).cast("int"))
    return rows.groupBy("country", day.alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("segment_id").alias("ids"),
        F.count_if(late).alias("late"),
    )
