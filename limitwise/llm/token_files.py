"""Token files: long runs of token ids in patched frame-of-reference blocks.

A file holds whole documents in order. Their ids are cut into blocks of 512.
A block stores each id less the block's minimum in as few bits as nine tenths
of them need; the higher bits of the others follow in an exception list. The
index tells where each block starts, so any run of ids can be read alone.

Layout, little-endian:

    blocks     uint32 minimum, uint8 width, uint16 exceptions, then
               8 * width uint64 words of packed ids,
               uint16 places and uint32 high bits of the exceptions
    index      uint64 start of each block
    documents  int64 id and int64 token count of each
    footer     uint64 blocks, uint64 documents, 8 bytes "PFORTOK1"

The last block is filled up with its last id.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from io import SEEK_END
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limitwise.llm.files import CommittedFile, open_to_read
from limitwise.llm.tables import one_by_one
from limitwise.llm.tokens import ID_BYTES, text_encoder
from limitwise.session import new_run_folder, stored

BLOCK = 512
PACKED_SHARE = 0.9
MAGIC = b"PFORTOK1"
_HEAD = struct.Struct("<IBH")
_FOOT = struct.Struct("<QQ8s")
_WORD = 64
# Ids encoded or decoded at once.
_CHUNK = BLOCK * 2048


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of BLOCK values below 2**width as BLOCK * width / 64 words each."""
    words = np.zeros((len(values), BLOCK * width // _WORD), np.uint64)
    for at in range(BLOCK):
        word, shift = divmod(at * width, _WORD)
        if width:
            words[:, word] |= values[:, at] << np.uint64(shift)
            if shift + width > _WORD:
                words[:, word + 1] |= values[:, at] >> np.uint64(_WORD - shift)
    return words


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    values = np.zeros((len(words), BLOCK), np.uint64)
    mask = np.uint64(2**width - 1)
    for at in range(BLOCK):
        word, shift = divmod(at * width, _WORD)
        if width:
            value = words[:, word] >> np.uint64(shift)
            if shift + width > _WORD:
                value = value | words[:, word + 1] << np.uint64(_WORD - shift)
            values[:, at] = value & mask
    return values


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Blocks of ids, whose number must be a multiple of BLOCK."""
    rows = ids.reshape(-1, BLOCK)
    lowest = rows.min(axis=1)
    rest = (rows - lowest[:, None]).astype(np.uint64)
    kept = np.partition(rest, int(BLOCK * PACKED_SHARE), axis=1)[:, int(BLOCK * PACKED_SHARE)]
    widths = np.ceil(np.log2(kept.astype(np.float64) + 1)).astype(np.int64)
    blocks: list[bytes] = [b""] * len(rows)
    for width in np.unique(widths):
        chosen = np.flatnonzero(widths == width)
        values = rest[chosen]
        high = values >> np.uint64(width)
        packed = _pack(values & np.uint64(2 ** int(width) - 1), int(width))
        for at, words, over in zip(chosen, packed, high, strict=True):
            places = np.flatnonzero(over)
            blocks[at] = (
                _HEAD.pack(lowest[at], width, len(places))
                + words.tobytes()
                + places.astype("<u2").tobytes()
                + over[places].astype("<u4").tobytes()
            )
    return blocks


def decode_blocks(blocks: list[bytes]) -> np.ndarray:
    heads = np.array([_HEAD.unpack_from(block) for block in blocks], np.int64).reshape(-1, 3)
    rows = np.empty((len(blocks), BLOCK), np.uint32)
    for width in np.unique(heads[:, 1]):
        chosen = np.flatnonzero(heads[:, 1] == width)
        size = BLOCK * int(width) // 8
        words = np.frombuffer(b"".join(blocks[at][_HEAD.size : _HEAD.size + size] for at in chosen), "<u8")
        values = _unpack(words.reshape(len(chosen), -1), int(width))
        for row, at in enumerate(chosen):
            exceptions = int(heads[at, 2])
            if exceptions:
                places = np.frombuffer(blocks[at], "<u2", exceptions, _HEAD.size + size)
                high = np.frombuffer(blocks[at], "<u4", exceptions, _HEAD.size + size + 2 * exceptions)
                values[row, places] |= high.astype(np.uint64) << np.uint64(width)
        rows[chosen] = values + heads[chosen, 0].astype(np.uint64)[:, None]
    return rows.ravel()


class TokenFileWriter:
    """Adds documents to one token file; memory stays at one chunk of ids and two numbers a document."""

    def __init__(self, uri: str):
        self._file = CommittedFile(uri)
        self._waiting: list[np.ndarray] = []
        self._n_waiting = 0
        self._starts: list[int] = []
        self._documents: list[tuple[int, int]] = []
        self.tokens = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self._documents.append((doc_id, len(ids)))
        self.tokens += len(ids)
        self._waiting.append(ids)
        self._n_waiting += len(ids)
        if self._n_waiting >= _CHUNK:
            self._write_blocks()

    def _write_blocks(self, last: bool = False) -> None:
        ids = np.concatenate([np.empty(0, np.uint32), *self._waiting])
        if last and len(ids):
            ids = np.pad(ids, (0, -len(ids) % BLOCK), mode="edge")
        full = len(ids) - len(ids) % BLOCK
        for start in range(0, full, _CHUNK):
            for block in encode_blocks(ids[start : min(start + _CHUNK, full)]):
                self._starts.append(self._file.tell())
                self._file.write(block)
        self._waiting, self._n_waiting = [ids[full:]], len(ids) - full

    def commit(self) -> None:
        self._write_blocks(last=True)
        self._file.write(np.array(self._starts, "<u8").tobytes())
        self._file.write(np.array(self._documents, "<i8").tobytes())
        self._file.write(_FOOT.pack(len(self._starts), len(self._documents), MAGIC))
        self._file.commit()


class TokenFile:
    """Reads runs of ids and the list of documents from a token file."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        end = stream.seek(0, SEEK_END) or stream.tell()
        stream.seek(end - _FOOT.size)
        n_blocks, n_documents, magic = _FOOT.unpack(stream.read(_FOOT.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        index = end - _FOOT.size - 16 * n_documents - 8 * n_blocks
        stream.seek(index)
        self._starts = np.append(np.frombuffer(stream.read(8 * n_blocks), "<u8").astype(np.int64), index)
        #: (id, token count) of each document, in order.
        self.documents = np.frombuffer(stream.read(16 * n_documents), "<i8").reshape(-1, 2)

    def read(self, start: int, count: int) -> np.ndarray:
        """`count` ids from the `start`-th id of the file on."""
        if not count:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK, (start + count - 1) // BLOCK + 1
        bounds = self._starts[first : last + 1]
        self._stream.seek(int(bounds[0]))
        data = self._stream.read(int(bounds[-1] - bounds[0]))
        cuts = bounds - bounds[0]
        ids = decode_blocks([data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
        return ids[start - first * BLOCK :][:count]

    def each(self) -> Iterator[tuple[int, np.ndarray]]:
        """(id, ids) of every document in order, decoding about one chunk at a time."""
        start, group, size = 0, [], 0
        for doc_id, count in [*self.documents.tolist(), (None, 0)]:
            if group and (doc_id is None or size + count > _CHUNK):
                ids = self.read(start, size)
                at = 0
                for known, length in group:
                    yield known, ids[at : at + length]
                    at += length
                start, group, size = start + size, [], 0
            group.append((doc_id, count))
            size += count


def write_token_files(
    docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode documents and write them to token files in ascending order of id.

    Every document ends with `end_id`. A null text counts as empty. Returns
    the stored manifest: (file, start, tokens) per file, `start` being the
    number of ids in the files before it. Without documents it is empty.
    Other columns are ignored; rows without an id are refused.
    """
    folder = new_run_folder(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, uri, first = text_encoder(tokenizer), None, "", 0
        for batch in batches:
            doc_ids = batch.column("id").to_pylist()
            if writer is None and doc_ids:
                first = doc_ids[0]
                uri = f"{folder}/tokens-{first:020d}.pfor"
                writer = TokenFileWriter(uri)
            for doc_id, ids in zip(doc_ids, encoder.encode(batch.column("text").to_pylist()), strict=True):
                writer.add(doc_id, np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id)))
        if writer is not None:
            writer.commit()
            yield pa.RecordBatch.from_pydict({"file": [uri], "first": [first], "tokens": [writer.tokens]})

    texts = docs.select(
        F.when(F.col(id_col).isNull(), F.raise_error(F.lit("a document has no id"))).otherwise(F.col(id_col)).cast("long").alias("id"),
        F.col(text_col).alias("text"),
    )
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    written = stored(ordered.mapInArrow(write, "file string, first long, tokens long"), "token-files-written")
    # One row per file: few enough for the single window that sums them up.
    before = F.sum("tokens").over(Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1))
    return stored(written.select("file", F.coalesce(before, F.lit(0)).alias("start"), "tokens"), "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files of a manifest.

    `start` counts the ids of all documents before it, over all files; the
    checksum covers the document's ids as little-endian unsigned 32-bit
    integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_to_read(row["file"]) as stream:
                    file, start = TokenFile(stream), row["start"]
                    starts, checks = [], []
                    for _, ids in file.each():
                        starts.append(start)
                        start += len(ids)
                        checks.append(zlib.crc32(ids.astype("<u4").tobytes()))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(file.documents[:, 0], pa.int64()),
                            pa.array(starts, pa.int64()),
                            pa.array(file.documents[:, 1], pa.int64()),
                            pa.array(checks, pa.int64()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    return one_by_one(manifest).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
