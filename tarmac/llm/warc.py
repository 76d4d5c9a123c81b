"""Web archives: pages written as WARC files, normalised to one gzip member a record, and read back.

Writers often compress a whole archive as one gzip stream, in which no record
can be reached without inflating all before it.  ``normalise`` inflates such a
stream once, writes every record as a gzip member of its own, and lists the
members' places in a sidecar index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.core import broadcast_if_small
from tarmac.session import fresh_checkpoint, materialize

#: A task starts another archive beyond this many bytes of payload.
ARCHIVE_BYTES = 256 << 20


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One record.  A revisit has no payload; its headers keep the full payload's digest and length."""
    body = b"" if refers_to is not None else payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if url is None else " ".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Page-ID": page_id,
        "Refers-To-Page": refers_to,
        "Full-Payload-Length": len(payload),
        "Content-Type": "text/html",
        "Content-Length": len(body),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes, bytes] | None:
    """The next record's headers, body and raw bytes; None at the end."""
    raw = [line := stream.readline()]
    if not line:
        return None
    headers = {}
    while (line := stream.readline()).strip():
        raw.append(line)
        name, _, value = line.decode().partition(":")
        headers[name] = value.strip()
    body = stream.read(int(headers["Content-Length"]))
    raw += [line, body, stream.read(4)]
    return headers, body, b"".join(raw)


def normalise(source: BinaryIO, target: BinaryIO, index: BinaryIO) -> int:
    """Rewrite one gzip stream record by record; ``index`` gets a line ``offset length`` for each.

    Holds one record at a time and returns their number.
    """
    offset = count = 0
    with gzip.GzipFile(fileobj=source) as stream:
        while found := read_record(stream):
            member = gzip.compress(found[2], 6, mtime=0)
            target.write(member)
            index.write(b"%d %d\n" % (offset, len(member)))
            offset += len(member)
            count += 1
    return count


def _archives(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write this task's records; only archives that the finished task names are ever read."""
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        rows = (row for batch in batches for row in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))))
        row = next(rows, None)
        while row is not None:
            name = f"{base}/{uuid.uuid4().hex}"
            size = 0
            with store.open_output_stream(f"{name}.whole.gz", compression=None) as sink, gzip.GzipFile(fileobj=sink, mode="wb", compresslevel=1, mtime=0) as whole:
                while row is not None and size < ARCHIVE_BYTES:
                    page_id, url, html, refers_to = (v.as_py() for v in row)
                    payload = html or b""
                    whole.write(record(page_id, url, payload, refers_to))
                    size += len(payload)
                    row = next(rows, None)
            with (
                store.open_input_stream(f"{name}.whole.gz", compression=None) as source,
                store.open_output_stream(f"{name}.warc.gz", compression=None) as target,
                store.open_output_stream(f"{name}.index", compression=None) as index,
            ):
                count = normalise(source, target, index)
            store.delete_file(f"{name}.whole.gz")  # written above
            yield pa.RecordBatch.from_pydict({"archive": [name.rpartition("/")[2]], "records": pa.array([count], pa.int64())})

    return write


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record for each row of ``pages`` under ``folder``; returns ``archive, records``.

    ``folder`` is shared storage that ``pyarrow`` can write.  Of equal payloads of
    at least ``least_bytes`` bytes the one with the smallest id is a response and
    the others are revisits of it.  Rows that repeat that id are responses too, and
    so are payloads that only rows without an id have.  A null page is empty.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), html.alias("html"), F.sha1(html).alias("sha1"))
    equal = pages.where(F.octet_length("html") >= least_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("sha1").alias("n")).where("n > 1")
    equal = broadcast_if_small(materialize(equal.select("sha1", "first"), "equal_pages"), 200_000, 16 << 20)
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = pages.join(equal, "sha1", "left").select(F.col("page_id").cast("string"), "url", "html", refers_to.cast("string").alias("refers_to"))
    return materialize(rows.mapInArrow(_archives(folder), "archive string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str, id_kind: str = "long") -> DataFrame:
    """Every record of the named archives, each member inflated at its place in the index.

    Columns: ``page_id, payload_bytes, payload_digest, record_type, refers_to,
    url, html``.  A response's length and digest come from its payload, a
    revisit's from its headers; a revisit has no ``html``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch["archive"].to_pylist()):
            with store.open_input_stream(f"{base}/{name}.index", compression=None) as index, store.open_input_file(f"{base}/{name}.warc.gz") as source:
                rows, size = [], 0
                for line in io.BufferedReader(index):
                    offset, length = map(int, line.split())
                    source.seek(offset)
                    headers, body, _ = read_record(io.BytesIO(gzip.decompress(source.read(length))))
                    full = headers["WARC-Type"] == "response"
                    rows.append((
                        headers.get("Page-ID"),
                        len(body) if full else int(headers["Full-Payload-Length"]),
                        digest(body) if full else headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                        headers["WARC-Type"],
                        headers.get("Refers-To-Page"),
                        headers.get("WARC-Target-URI"),
                        body.decode() if full else None,
                    ))
                    size += len(body)
                    if size > 4 << 20:
                        yield _records(rows)
                        rows, size = [], 0
                if rows:
                    yield _records(rows)

    spread = archives.select("archive").repartition(F.col("archive"))
    found = spread.mapInArrow(read, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string, url string, html string")
    return found.withColumns({c: F.col(c).cast(id_kind) for c in ("page_id", "refers_to")})


def _records(rows: list[tuple]) -> pa.RecordBatch:
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "html"]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if n == "payload_bytes" else pa.string()) for n, c in zip(names, zip(*rows))], names)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The ``pages`` table written as archives in the checkpoint folder and read back."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    folder = fresh_checkpoint(spark, "warc")
    found = read_archives(write_archives(pages, folder), folder, pages.schema["page_id"].dataType.simpleString())
    return found.drop("url", "html")
