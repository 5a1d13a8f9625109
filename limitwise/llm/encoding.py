"""Encoding and decoding documents, long ones in pieces that are joined exactly.

A text of more than PIECE_CHARS characters is halved until its pieces are
short enough; the pieces are encoded in parallel, wherever the cuts fall,
even inside a word. Neighbours are then joined pair by pair: a window of
text around the cut is encoded and grows until it shares a token, in the same
place, with the encoding of either side. Every two adjacent tokens of the
joined sequence are then adjacent in one correct encoding, which makes the
whole sequence the encoding of the whole text. A window that comes to cover
both sides is that encoding itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limitwise.llm.tokens import ID_BYTES, TextEncoder, text_encoder

PIECE_CHARS = 1 << 15
WINDOW_CHARS = 64
# Short texts encoded, decoded and handed back together.
TEXTS_AT_ONCE = 512
# Decoding needs memory of its own, so fewer words are kept than by jobs that only encode.
DECODER_KEPT_WORDS = 300_000

Spans = list[tuple[int, int, int]]


def _spans(encoder: TextEncoder, text: str, start: int) -> Spans:
    """(id, first, last) of each token of `text`, in characters counted from `start` on."""
    encoded = encoder.tokenizer.encode(text, add_special_tokens=False)
    return [(i, a + start, b + start) for i, (a, b) in zip(encoded.ids, encoded.offsets, strict=True)]


def _whole(spans: Spans) -> dict[tuple[int, int, int], int]:
    """Positions of the tokens that share no character with a neighbour."""
    last = len(spans) - 1
    return {
        span: at
        for at, span in enumerate(spans)
        if (at == 0 or spans[at - 1][2] <= span[1]) and (at == last or spans[at + 1][1] >= span[2])
    }


def join_encodings(encoder: TextEncoder, left: str, left_ids: bytes, right: str, right_ids: bytes) -> bytes:
    """Ids of left + right from the ids of both."""
    width = WINDOW_CHARS
    while width < max(len(left), len(right)):
        tail, head = left[-width:], right[:width]
        before, after = _spans(encoder, tail, -len(tail)), _spans(encoder, head, 0)
        window = _spans(encoder, tail + head, -len(tail))
        places = _whole(window)
        # The first token of the tail may come from a cut word, so it proves nothing.
        from_left = next((at for at in range(len(before) - 1, 0, -1) if before[at] in places and before[at][2] <= 0), None)
        from_right = next((at for at in range(len(after) - 1) if after[at] in places and after[at][1] >= 0), None)
        if from_left is not None and from_right is not None:
            dropped = len(before) - from_left
            known_left = np.array([i for i, _, _ in before[from_left:]], "<u4").tobytes()
            known_right = np.array([i for i, _, _ in after[: from_right + 1]], "<u4").tobytes()
            if left_ids.endswith(known_left) and right_ids.startswith(known_right):
                middle = window[places[before[from_left]] : places[after[from_right]] + 1]
                return (
                    left_ids[: len(left_ids) - dropped * ID_BYTES]
                    + np.array([i for i, _, _ in middle], "<u4").tobytes()
                    + right_ids[len(known_right) :]
                )
        width *= 2
    return encoder.encode([left + right])[0]


def join_pieces(encoder: TextEncoder, pieces: list[tuple[str, bytes]]) -> bytes:
    """Ids of the whole text from its pieces in order, joined as a tree."""
    while len(pieces) > 1:
        joined = [
            (left + right, join_encodings(encoder, left, left_ids, right, right_ids))
            for (left, left_ids), (right, right_ids) in zip(pieces[::2], pieces[1::2], strict=False)
        ]
        pieces = joined + pieces[len(joined) * 2 :]
    return pieces[0][1]


def encode_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", piece_chars: int = PIECE_CHARS
) -> DataFrame:
    """(id, ids, decoded) per document: the token ids of its whole text and the text they decode to.

    `ids` holds little-endian unsigned 32-bit integers; no special tokens are
    added. A null text counts as empty and has no ids. Repeated rows with the
    same id and text come back as often as they occur; other columns are
    ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    length = F.char_length("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, DECODER_KEPT_WORDS)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                ids = encoder.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())],
                    ["id", "ids", "decoded"],
                )

    def encode_piece(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, DECODER_KEPT_WORDS)
        for batch in batches:
            ids = encoder.encode(batch.column("text").to_pylist())
            yield batch.append_column("ids", pa.array(ids, pa.binary()))

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        encoder = text_encoder(tokenizer, DECODER_KEPT_WORDS)
        rows = rows.sort_values("piece")
        ids = join_pieces(encoder, list(zip(rows["text"], rows["ids"], strict=True)))
        return pd.DataFrame({"id": rows["id"].iloc[:1], "ids": [ids], "decoded": [encoder.decode(ids)]})

    id_type = texts.schema["id"].dataType.simpleString()
    short = texts.filter(length <= piece_chars).mapInArrow(encode, f"id {id_type}, ids binary, decoded string")
    halvings = F.ceil(F.log2(length / F.lit(piece_chars))).cast("int")
    long_texts = (
        texts.filter(length > piece_chars)
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("pieces", F.pow(F.lit(2), halvings).cast("int"))
        .withColumn("size", F.ceil(length / F.col("pieces")).cast("int"))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .select("id", "row", "piece", F.substring("text", F.col("piece") * F.col("size") + 1, F.col("size")).alias("text"))
    )
    pieces = long_texts.repartition("row", "piece").mapInArrow(
        encode_piece, f"id {id_type}, row long, piece int, text string, ids binary"
    )
    joined = pieces.groupBy("row").applyInPandas(join, f"id {id_type}, ids binary, decoded string")
    return short.unionByName(joined)
