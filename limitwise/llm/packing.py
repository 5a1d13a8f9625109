"""Packing documents into training sequences of several permitted lengths.

Pieces are placed longest first, each into the fullest open sequence that has
room. If none has, the cheapest length is opened: the one with the least cost
per token it can still be filled with. At the end every sequence shrinks to
the shortest permitted length that holds its contents.

Pieces are dealt into groups of a few thousand by a hash, and each group is
packed by one task, so memory does not grow with the corpus. The room lost to
this is at most a few sequences a group.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limitwise.llm.tokens import ID_BYTES, text_encoder
from limitwise.session import stored

LENGTHS = (512, 1024, 2048, 4096, 8192)
GROUP_PIECES = 4096
# Training cost of a sequence, in tokens: attention adds length / 49152 to each token, a sequence has 64 of its own.
ATTENTION_SCALE = 49152
SEQUENCE_COST = 64


def sequence_cost(length: np.ndarray) -> np.ndarray:
    return length + length * length / ATTENTION_SCALE + SEQUENCE_COST


def pack(pieces: np.ndarray, lengths: Sequence[int] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, position, sequence length) of each piece, for pieces of 1 to max(lengths) tokens in descending order."""
    sizes = np.array(sorted(lengths), np.int64)
    costs = sequence_cost(sizes.astype(np.float64))
    after = np.append(np.cumsum(pieces[::-1])[::-1], 0)
    rising = pieces[::-1]
    room: list[tuple[int, int]] = []
    used: list[int] = []
    sequence, position = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
    for at, length in enumerate(pieces.tolist()):
        found = bisect_left(room, (length, -1))
        if found < len(room):
            free, chosen = room.pop(found)
        else:
            # What may still join the piece: the tokens of later pieces that fit beside it.
            first_fitting = np.maximum(len(pieces) - np.searchsorted(rising, sizes - length, "right"), at + 1)
            filled = np.minimum(sizes, length + after[first_fitting])
            free = int(sizes[np.argmin(np.where(sizes >= length, costs / filled, np.inf))])
            chosen = len(used)
            used.append(0)
        sequence[at], position[at] = chosen, used[chosen]
        used[chosen] += length
        if free > length:
            insort(room, (free - length, chosen))
    return sequence, position, sizes[np.searchsorted(sizes, np.array(used, np.int64))[sequence]]


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    lengths: Sequence[int] = LENGTHS,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Place every document, with one end token, in a training sequence.

    Returns (id, piece, start, n_tokens, sequence, position, sequence_length):
    the tokens from `start` on go to `position` of the sequence. Documents
    longer than the longest sequence come in several pieces; a null or empty
    text is its end token alone. Repeated rows are packed as often as they
    occur. Other columns are ignored.
    """
    longest = max(lengths)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            tokens = [len(ids) // ID_BYTES + 1 for ids in encoder.encode(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(tokens, pa.int64())], ["id", "tokens"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    counted = texts.mapInArrow(count, f"id {id_type}, tokens long").withColumn("row", F.monotonically_increasing_id())
    pieces = stored(
        counted.select(
            "id", "row", "tokens", F.explode(F.sequence(F.lit(0), F.floor((F.col("tokens") - 1) / longest).cast("int"))).alias("piece")
        ).select(
            "id",
            "row",
            "piece",
            (F.col("piece").cast("long") * longest).alias("start"),
            F.least(F.lit(longest), F.col("tokens") - F.col("piece").cast("long") * longest).alias("n_tokens"),
        ),
        "pieces",
    )
    groups = max(1, -(-pieces.count() // group_pieces))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_tokens", "row", "piece"], ascending=[False, True, True], ignore_index=True)
        sequence, position, length = pack(rows["n_tokens"].to_numpy(), lengths)
        named = (rows["group"].iloc[0] << 32) + sequence
        return rows.assign(sequence=named, position=position, sequence_length=length)[columns]

    columns = ["id", "piece", "start", "n_tokens", "sequence", "position", "sequence_length"]
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("row", "piece"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(
        place,
        f"id {id_type}, piece int, start long, n_tokens long, sequence long, position long, sequence_length long",
    )
