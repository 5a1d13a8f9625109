"""Packing token ids into windows of one length by best-fit decreasing.

Documents longer than a window are first cut into full windows. The pieces
are then placed longest first, each into the open window with the least room
that still holds it. As pieces of one length are alike, the whole corpus is
planned from a count per length: a plan of a few thousand rows at most, made
on the driver, says which windows take the pieces of each length. Every piece
then finds its place by its rank among the pieces of its length, so there are
no groups, and one task or a frequent length never holds more than its share.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limitwise.llm.byte_tokens import byte_text_encoder
from limitwise.session import stored

WINDOW = 2048
_ID_BYTES = 4
# A length and a rank are looked up as one number; ranks stay below 2 to this power.
_RANK_BITS = 48


class RoomTree:
    """Which amounts of room some open window has, as a segment tree that finds the least one of a given size or more."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.open = bytearray(2 * self.leaves)

    def mark(self, room: int, is_open: bool) -> None:
        node = room + self.leaves
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] | self.open[2 * node + 1]

    def tightest(self, size: int) -> int | None:
        """The least room of at least `size`, or None."""
        node = size + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: everything above `size` lies beyond its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        return node - self.leaves


def plan_windows(counts: Mapping[int, int], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Where best-fit decreasing puts `counts[length]` pieces of each length.

    Rows (length, rank, first window, pieces a window, offset): from that rank
    on, pieces of the length go to consecutive windows, so many to each,
    starting at the offset. Sorted by length and rank. Also returns the room
    left over, as rows (first window, windows, room), sorted; windows in none
    of them are full. A window takes pieces of at most log2(window) lengths,
    as each leaves less than half its room, so the plan is bounded by the
    window length however many pieces there are.
    """
    tree, open_windows, plan, opened = RoomTree(window), defaultdict(list), [], 0
    for length in sorted((n for n, count in counts.items() if count), reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first = window, opened
                many = -(-left // (room // length))
                opened += many
            else:
                first, many = open_windows[room].pop()
                if not open_windows[room]:
                    tree.mark(room, False)
            each = min(room // length, left)
            taken = min(many, left // each)
            plan.append((length, rank, first, each, window - room))
            rank, left = rank + taken * each, left - taken * each
            for start, number, free in ((first, taken, room - each * length), (first + taken, many - taken, room)):
                if number and free:
                    open_windows[free].append((start, number))
                    tree.mark(free, True)
    spare = sorted((start, number, room) for room, found in open_windows.items() for start, number in found)
    return np.array(sorted(plan), np.int64).reshape(-1, 5), np.array(spare, np.int64).reshape(-1, 3)


def _places(
    length: np.ndarray, rank: np.ndarray, plan: np.ndarray, spare: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, offset, sequence length) of pieces, given their length and their rank among those of that length."""
    found = plan[np.searchsorted(plan[:, 0] << _RANK_BITS | plan[:, 1], length << _RANK_BITS | rank, "right") - 1]
    nth = rank - found[:, 1]
    sequence = found[:, 2] + nth // found[:, 3]
    at = np.searchsorted(spare[:, 0], sequence, "right") - 1
    first, windows, room = np.vstack([spare, [[-1, 0, 0]]])[at].T
    filled = window - np.where(sequence < first + windows, room, 0)
    return sequence, found[:, 4] + nth % found[:, 3] * length, np.where(filled & (filled - 1), window, filled)


def _cut(ids: bytes, window: int) -> Iterator[tuple[int, int, int]]:
    """(start, length, crc32) of the full windows and the rest of a document's ids."""
    step = window * _ID_BYTES
    for at in range(0, len(ids), step):
        piece = ids[at : at + step]
        yield at // _ID_BYTES, len(piece) // _ID_BYTES, crc32(piece)


def pack_windows(
    docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """Place every document, followed by `end_id`, in windows of at most `window` tokens.

    Returns a row a piece: (id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset, sequence_length). The `length` ids from `start` on go
    to `offset` of the sequence; the checksum is that of the ids as
    little-endian unsigned 32-bit integers. A sequence is padded to the
    window (`sequence_length`), unless its contents are a power of two.

    A null or empty text is its end id alone. Repeated rows and rows with a
    null id are packed as often as they occur; other columns are ignored; an
    empty table gives an empty result. Which of two pieces of one length goes
    where depends on how the table is split into tasks; each run fixes it by
    storing the pieces first.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_text_encoder(tokenizer)
        part = TaskContext.get().partitionId()
        seen = np.zeros(window + 1, np.int64)
        for batch in batches:
            rows, cuts = [], []
            for row, ids in enumerate(encoder.encode(text.as_py() for text in batch.column("text"))):
                for start, length, crc in _cut(ids + end, window):
                    rows.append(row)
                    cuts.append((start, length, crc, len(ids) // _ID_BYTES + 1, seen[length]))
                    seen[length] += 1
            if rows:
                columns = np.array(cuts, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows)), *map(pa.array, columns), pa.array(np.full(len(rows), part))],
                    ["id", "start", "length", "ids_crc32", "doc_tokens", "rank", "part"],
                )

    numbers = "start long, length long, ids_crc32 long, doc_tokens long"
    pieces = stored(texts.mapInArrow(pieces_of, f"id {id_type}, {numbers}, rank long, part long"), "window-pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = {row["length"]: row["n"] for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan, spare = plan_windows(counts, window)

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before")).drop("part", "before")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            placed = _places(length, rank, plan, spare, window)
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names[:5]), *map(pa.array, placed)], names)

    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_length"]
    return ranked.mapInArrow(place, f"id {id_type}, {numbers}, sequence_id long, offset long, sequence_length long")
