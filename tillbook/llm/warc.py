"""Web archives whose records can be read one by one.

Crawlers often leave a whole archive as one gzip stream, in which no record
can be reached without inflating all before it.  ``normalise`` inflates each
such file once, from front to back, writes every record again as a gzip member
of its own and puts an index of offsets beside the archive.  ``read_records``
then fetches records by offset.

``write_archives`` stores pages as such whole-file streams, one per partition.  Among
equal payloads the page with the smallest id is stored as ``response``; the
others are ``revisit`` records that name it and carry no payload.

A null payload is empty.  Line breaks in a URL are percent-encoded; a null URL
is empty.  Rows that share the smallest id of their payload are all responses.
An empty table gives no archives and an empty result.

Archives are written through Arrow's file systems, so the folder may be on any
store that Arrow can open; all executors must share it.  A task writes under a
name of its own and only finished tasks report theirs, so retries after a lost
executor leave no half-written archive in use.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import materialize

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CHUNK = 1 << 20


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def with_revisits(pages: DataFrame, id_col: str, payload_col: str, min_bytes: int = 0) -> DataFrame:
    """Ids and payload digests (``sha``) of pages that repeat an earlier payload
    of at least ``min_bytes`` bytes, with ``refers_to``, the smallest id that has
    it."""
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    digests = pages.select(F.col(id_col).alias("id"), F.sha1(payload).alias("sha"), F.length(payload).alias("bytes"))
    first = digests.where(F.col("bytes") >= min_bytes).groupBy("sha").agg(
        F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("copies")
    )
    return digests.join(first.where("copies > 1"), "sha").where("id > refers_to").select("id", "sha", "refers_to").distinct()


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One archive record in WARC/1.1."""
    body = HTTP_HEAD if refers_to is not None else HTTP_HEAD + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def _head(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The next record's head, as bytes and as fields; empty at the end."""
    lines = []
    while line := stream.readline():
        lines.append(line)
        if line == b"\r\n":
            break
    fields = (x.decode().rstrip("\r\n").split(": ", 1) for x in lines[1:-1])
    return b"".join(lines), {x[0]: x[1] if len(x) > 1 else "" for x in fields}


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write ``pages`` below ``folder`` and return the archives' paths."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _store(folder)
        path, out = f"{base}/{uuid.uuid4().hex}.warc.gz", None
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        for batch in batches:
            for page, url, html, first in zip(*(batch[c] for c in ("id", "url", "payload", "refers_to"))):
                if out is None:
                    store.create_dir(base)
                    out = store.open_output_stream(path, compression=None)
                out.write(packer.compress(record(page, url, html.encode(), first, date)))
        if out is not None:
            out.write(packer.flush())
            out.close()
            yield pd.DataFrame({"archive": [path]})

    revisits = with_revisits(pages, id_col, payload_col, min_bytes)
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload")
    )
    # Rows that share an id may differ in payload.
    rows = rows.withColumn("sha", F.sha1(F.col("payload").cast("binary"))).join(revisits, ["id", "sha"], "left").drop("sha")
    # Ids travel as text: pandas would turn whole numbers with nulls into floats.
    rows = rows.withColumns({c: F.col(c).cast("string") for c in ("id", "refers_to")})
    return materialize(rows.mapInPandas(write, "archive string"), "archives")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive of ``folder`` with one gzip member per record and
    a sidecar index, a line of JSON per record.  Returns the index rows."""
    fields = ["archive", "offset", "length"]

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = _store(folder)
        for path in (p for batch in batches for p in batch["archive"]):
            target, rows, offset = f"{path.removesuffix('.warc.gz')}-{uuid.uuid4().hex}.warc.gz", [], 0
            with (
                gzip.GzipFile(fileobj=store.open_input_stream(path, compression=None)) as source,
                store.open_output_stream(target, compression=None) as out,
                store.open_output_stream(target + ".idx", compression=None) as index,
            ):
                while True:
                    head, named = _head(source)
                    if not head:
                        break
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    length, left = out.write(packer.compress(head)), int(named["Content-Length"]) + 4
                    while left:
                        part = source.read(min(left, CHUNK))
                        if not part:
                            raise EOFError(f"{path} ends inside a record")
                        length += out.write(packer.compress(part))
                        left -= len(part)
                    length += out.write(packer.flush())
                    entry = {"id": named["WARC-Record-ID"], "offset": offset, "length": length}
                    index.write(json.dumps(entry).encode() + b"\n")
                    rows.append((target, offset, length))
                    offset += length
                    if len(rows) >= 10_000:
                        yield pd.DataFrame(rows, columns=fields)
                        rows = []
            yield pd.DataFrame(rows, columns=fields)

    spread = archives.repartition(max(1, archives.count()), "archive")
    return materialize(spread.mapInPandas(rewrite, "archive string, offset long, length long"), "archive-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records at the places that ``index`` lists, in any order: their
    ``id``, ``url``, ``record_type``, ``refers_to``, and size and digest of the
    full payload, taken from the payload itself where the record holds it."""
    fields = ["id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]

    def page(urn: str | None) -> str | None:
        return (urn or "").removeprefix("<urn:page:").removesuffix(">") or None

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = _store(folder)
        for batch in batches:
            for path, places in batch.groupby("archive"):
                rows = []
                with store.open_input_file(path) as archive:
                    for offset, length in zip(places["offset"], places["length"]):
                        archive.seek(offset)
                        head, named = _head(stream := gzip.GzipFile(fileobj=io.BytesIO(archive.read(length))))
                        body = stream.read(int(named["Content-Length"])).partition(b"\r\n\r\n")[2]
                        whole = named["WARC-Type"] == "response"
                        size = len(body) if whole else int(named["X-Payload-Length"])
                        digest = payload_digest(body) if whole else named["WARC-Payload-Digest"].removeprefix("sha1:")
                        rows.append(
                            (page(named["WARC-Record-ID"]), named["WARC-Target-URI"], named["WARC-Type"],
                             page(named.get("WARC-Refers-To")), size, digest, body if whole else None)
                        )
                yield pd.DataFrame(rows, columns=fields)

    return index.mapInPandas(
        fetch,
        "id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary",
    )
