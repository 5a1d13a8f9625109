"""WARC archives of web pages, written in order of page id.

Pages with equal payloads are stored once: the one with the largest id is a
response record, the others are revisit records that refer to it. Records are
gzip members of their own. A file is closed when its compressed size reaches
the limit, and is named after its first page, so every attempt writes the
same files. The manifest lists the complete ones.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limitwise.llm.files import CommittedFile, open_to_read
from limitwise.llm.tables import one_by_one
from limitwise.session import new_run_folder, stored

FILE_BYTES = 256 << 20
MIN_REVISIT_BYTES = 1000
CRAWLED = "1970-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = 1 << 20


def _record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def _page_id(record_id: str) -> int:
    return int(record_id.strip("<>").rpartition(":")[2])


def _headers(lines: dict[str, str | int], first: str) -> bytes:
    return "".join([first, "\r\n", *(f"{name}: {value}\r\n" for name, value in lines.items()), "\r\n"]).encode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str = CRAWLED) -> bytes:
    """One record; a revisit keeps the payload's length and digest in its headers, not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = _headers({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}, "HTTP/1.1 200 OK")
    lines: dict[str, str | int] = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is None:
        block += payload
    else:
        lines |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": _PROFILE}
    lines |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return _headers(lines, "WARC/1.1") + block + b"\r\n\r\n"


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(WARC headers, HTTP headers, payload) of each record of a compressed archive, one member in memory at a time."""

    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    left = b""
    while left := left or stream.read(_READ):
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            parts.append(member.decompress(left))
            left = member.unused_data if member.eof else stream.read(_READ)
            if not left and not member.eof:
                raise EOFError("the archive ends within a record")
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        warc = fields(head)
        http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
        yield warc, fields(http), payload


def write_archives(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    file_bytes: int = FILE_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one record per page and return the manifest: (file, records, bytes) per archive.

    A null payload counts as empty, a null url as about:blank. Equal payloads
    shorter than `min_revisit_bytes` are all stored. Rows without an id are
    refused. Repeated rows are stored as often as they occur, and rows that
    share an id but not a payload keep their own payloads. Without pages there
    are no archives. Other columns are ignored.
    """
    folder = new_run_folder(pages.sparkSession, "warc")
    page = pages.select(
        F.when(F.col(id_col).isNull(), F.raise_error(F.lit("a page has no id"))).otherwise(F.col(id_col)).cast("long").alias("id"),
        F.col(url_col).alias("url"),
        F.encode(F.coalesce(F.col(payload_col).cast("string"), F.lit("")), "UTF-8").alias("payload"),
    )
    # Only ids and digests meet here; the payloads travel once, to be put in order.
    digests = page.filter(F.octet_length("payload") >= min_revisit_bytes).select("id", F.sha1("payload").alias("digest"))
    repeated = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("lowest")).filter("lowest < refers_to")
    marks = digests.join(repeated, "digest").filter("id < refers_to").select("id", "refers_to", "digest").distinct()
    rows = page.unionByName(marks, allowMissingColumns=True).select("id", "refers_to", "digest", "url", "payload")
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", F.col("refers_to").desc_nulls_last())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, count, files = None, 0, 0
        # What the payloads of the page at hand refer to, by digest: an id may come with several payloads.
        marked_id, marked = None, {}

        def closed() -> pa.RecordBatch:
            size = file.tell()
            file.commit()
            return pa.RecordBatch.from_pydict({"file": [file.uri], "records": [count], "bytes": [size]})

        for batch in batches:
            for page_id, refers_to, digest, url, payload in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if page_id != marked_id:
                    marked_id, marked = page_id, {}
                if refers_to is not None:
                    marked[digest] = refers_to
                    continue
                if file is None:
                    file, count = CommittedFile(f"{folder}/pages-{page_id:020d}-{files:05d}.warc.gz"), 0
                    files += 1
                target = marked.get(hashlib.sha1(payload).hexdigest()) if marked else None
                file.write(gzip.compress(record(page_id, url, payload, target), 6, mtime=0))
                count += 1
                if file.tell() >= file_bytes:
                    yield closed()
                    file = None
        if file is not None:
            yield closed()

    return stored(ordered.mapInArrow(write, "file string, records long, bytes long"), "warc-manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to) of each record.

    The digest is the payload's SHA-1 in lower-case hex. A response whose
    payload does not match its digest is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("file").to_pylist():
                rows = []
                with open_to_read(uri) as stream:
                    for warc, http, payload in records(stream):
                        digest = base64.b32decode(warc["WARC-Payload-Digest"].removeprefix("sha1:"))
                        kind, target = warc["WARC-Type"], warc.get("WARC-Refers-To")
                        if kind == "response" and hashlib.sha1(payload).digest() != digest:
                            raise ValueError(f"{uri}: {warc['WARC-Record-ID']} does not match its digest")
                        rows.append({
                            "page_id": _page_id(warc["WARC-Record-ID"]),
                            "url": warc["WARC-Target-URI"],
                            "payload_bytes": int(http["Content-Length"]),
                            "payload_digest": digest.hex(),
                            "record_type": kind,
                            "refers_to": target and _page_id(target),
                        })
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema({
        "page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(),
        "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
    })
    return one_by_one(manifest).mapInArrow(
        read,
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long",
    )
