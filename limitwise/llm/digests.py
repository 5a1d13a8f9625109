"""Digests over the ids of a group, without gathering the group."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ids are first joined within ranges of so many values.
_RANGE = 4096


def ids_sha256(rows: DataFrame, group_col: str, id_col: str) -> DataFrame:
    """SHA-256 of each group's whole-number ids in ascending order, in decimal and joined by commas.

    Returns (group, ids_sha256), the digest in lower-case hex. Rows with a
    null group or id take no part; repeated ids count as often as they occur.
    A group is read as a stream of joined ranges, so its size is not bounded
    by memory.
    """
    pairs = rows.select(F.col(group_col).alias("group"), F.col(id_col).cast("long").alias("id")).dropna()
    group_type = pairs.schema["group"].dataType.simpleString()
    counted = pairs.groupBy("group", "id").count()
    ranges = counted.groupBy("group", F.floor(F.col("id") / _RANGE).alias("range")).agg(
        F.sort_array(F.collect_list(F.struct("id", "count"))).alias("ids")
    )
    texts = F.transform("ids", lambda x: F.array_join(F.array_repeat(x["id"].cast("string"), x["count"].cast("int")), ","))
    joined = ranges.select("group", "range", F.array_join(texts, ",").alias("ids"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for group, ids in zip(batch.column("group").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if group == current:
                    digest.update(b"," + ids.encode())
                else:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = group, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done, strict=True)], ["group", "ids_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["group", "ids_sha256"])

    ordered = joined.repartition("group").sortWithinPartitions("group", "range").drop("range")
    return ordered.mapInArrow(add_up, f"group {group_type}, ids_sha256 string")
