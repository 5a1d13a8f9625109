"""Dividing a corpus into shards of near equal size, equal texts together.

Texts are gathered by their hash into 65,536 cells, which are never divided.
In order of the hash, the cells are cut into runs, one a shard, so that the
largest run is as small as any such cut allows: that capacity is found by
binary search, checking greedily whether the shards hold all cells. A cell
larger than an even share, such as one text copied very often, gets a shard
of its own first.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limitwise.session import stored


CELL_BITS = 16
ROW_BYTES = 16


def smallest_capacity(ends: list[int], shards: int) -> int:
    """Least capacity with which `shards` runs hold all cells; ends: running sums of the cells' sizes, from 0 on."""

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + capacity) - 1
        return at == len(ends) - 1

    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cut_evenly(sizes: list[int], shards: int) -> list[int]:
    """First cell of every shard but the first.

    No shard exceeds the smallest capacity; within that, each cut is the one
    nearest to an even share of what is left.
    """
    ends = [0, *accumulate(sizes)]
    capacity = smallest_capacity(ends, shards)
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    cuts, at = [], 0
    for left, lowest in zip(range(shards, 1, -1), reversed(earliest[1:]), strict=True):
        aim = ends[at] + (ends[-1] - ends[at]) / left
        near = bisect_left(ends, aim)
        if near and aim - ends[near - 1] < ends[near] - aim:
            near -= 1
        at = min(max(near, lowest), bisect_right(ends, ends[at] + capacity) - 1)
        cuts.append(at)
    return cuts


def divide_cells(cells: dict[int, int], shards: int) -> tuple[list[int], list[int]]:
    """Cells with a shard of their own, and the first cell of each later run of the others."""
    alone: list[int] = []
    left = sum(cells.values())
    for cell, size in sorted(cells.items(), key=lambda item: (-item[1], item[0])):
        if len(alone) == shards - 1 or size * (shards - len(alone)) <= left:
            break
        alone.append(cell)
        left -= size
    others = sorted(cells.keys() - set(alone))
    cuts = cut_evenly([cells[cell] for cell in others], shards - len(alone))
    return alone, [others[at] if at < len(others) else 1 << CELL_BITS for at in cuts]


def shard_documents(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) per document.

    A document counts as the UTF-8 bytes of its text plus 16. Equal texts
    share a shard; a null text counts as empty. Slots number a shard's rows
    from 0 without gaps, in order of the text's cell and the id. With fewer
    cells than shards some shards stay empty. Repeated rows get a slot each;
    other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - CELL_BITS).cast("int").alias("cell"),
        ),
        "document-sizes",
    )
    # At most 65,536 rows, however large the corpus is.
    cells = {row["cell"]: row["size"] for row in rows.groupBy("cell").agg(F.sum("size").alias("size")).toLocalIterator()}
    alone, starts = divide_cells(cells, shards)
    shard = F.lit(len(alone))
    for start in starts:
        shard = shard + (F.col("cell") >= start).cast("int")
    for at, cell in enumerate(alone):
        shard = F.when(F.col("cell") == cell, at).otherwise(shard)

    # The id holds the partition above bit 33 and the row's place in it below.
    in_order = rows.withColumn("shard", shard).repartitionByRange("shard", "cell", "id").sortWithinPartitions("shard", "cell", "id")
    placed = stored(
        in_order.withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33)), "shard-order"
    )
    runs = placed.groupBy("shard", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("shard", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(runs, ["shard", "part"]).select(
        "id", "size", "text_crc32", "shard", (F.col("place") + F.col("shift")).alias("slot")
    )
