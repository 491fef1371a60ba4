"""WARC archives: write pages, turn whole-file gzip into one member per record, read records back.

Crawls often arrive as archives compressed in one piece, which can only be read
from the start.  The normaliser inflates such a file once, compresses every
record as a gzip member of its own, and writes an index of the members' offsets
beside it.  Any run of records can then be read alone.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.support import stored
from strata.session import run_folder

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RUN_BYTES = 4 << 20
RECORD = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def store_of(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "file:///", path))


def page_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """A response with the payload, or a revisit that names the response holding it."""
    block = b"" if revisit else HTTP + payload
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": page_name(page_id), "WARC-Date": date,
            "WARC-Target-URI": urllib.parse.quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
            "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
            "X-Payload-Length": str(len(payload))}
    if revisit:
        head |= {"WARC-Profile": REVISIT, "WARC-Refers-To": page_name(refers_to)}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_head(stream) -> tuple[bytes, dict[str, str]]:
    """The bytes and fields of the next record's head; empty at the end of the stream."""
    lines = []
    while line := stream.readline():
        lines.append(line)
        if line == b"\r\n":
            break
    fields = dict(x.decode().rstrip("\r\n").split(": ", 1) for x in lines[1:-1])
    return b"".join(lines), fields


def normalise(source, archive, index) -> Iterator[tuple[int, int, int]]:
    """Copy a gzip-compressed WARC stream to ``archive`` with one gzip member per record.

    Writes ``offset length record-id`` lines to ``index`` and yields (offset,
    length, records) of runs of members.  Records are copied in pieces, so memory
    stays bounded whatever their size.
    """
    start = offset = records = 0
    with gzip.GzipFile(fileobj=source) as stream:
        while True:
            head, fields = read_head(stream)
            if not head:
                break
            member, first = zlib.compressobj(6, zlib.DEFLATED, 31), offset
            offset += archive.write(member.compress(head))
            left = int(fields["Content-Length"]) + 4
            while left:
                piece = stream.read(min(left, 1 << 20))
                if not piece:
                    raise EOFError(f"record {fields['WARC-Record-ID']} is cut short")
                left -= len(piece)
                offset += archive.write(member.compress(piece))
            offset += archive.write(member.flush())
            index.write(f"{first} {offset - first} {fields['WARC-Record-ID']}\n".encode())
            records += 1
            if offset - start >= RUN_BYTES:
                yield start, offset - start, records
                start, records = offset, 0
    if records:
        yield start, offset - start, records


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, id_column: str = "page_id",
                   url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Write a record per page to gzip-compressed WARC files below ``folder``; returns their paths.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest id is a response and the others revisit it.  NULL html is an empty
    payload.  Rows that repeat an id each get a record.  Other columns are ignored.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
                        F.coalesce(F.encode(F.col(html_column), "UTF-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    latest = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                  .agg(F.max("page_id").alias("latest"), F.count("*").alias("copies")))
    rows = rows.join(latest.where("copies > 1"), "digest", "left").drop("digest", "copies")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = store_of(f"{folder}/whole-{uuid.uuid4().hex}.warc.gz")
        store.create_dir(path.rpartition("/")[0])
        records = 0
        with store.open_output_stream(path, compression=None) as out, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1) as archive:
            for batch in batches:
                for page, url, payload, latest in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "latest"))):
                    archive.write(make_record(page, url, payload, latest, latest is not None and page != latest, date))
                    records += 1
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{path.rpartition('/')[2]}"], "records": [records]})

    return stored(rows.mapInArrow(write, "archive string, records long"), "archives")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite every archive in the column ``archive`` with one gzip member per record.

    New files and their indexes (``.idx``) go below ``folder``.  Returns runs of
    members that can be read alone: archive, offset, length, records.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name in batch["archive"]:
                target = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                (source_store, source), (store, path) = store_of(name), store_of(target)
                store.create_dir(path.rpartition("/")[0])
                with (source_store.open_input_stream(source, compression=None) as old,
                      store.open_output_stream(path, compression=None) as new, store.open_output_stream(path + ".idx") as index):
                    runs = pd.DataFrame(normalise(old, new, index), columns=["offset", "length", "records"])
                yield runs.assign(archive=target)[["archive", "offset", "length", "records"]].astype({"offset": "int64", "length": "int64", "records": "int64"})

    files = max(1, archives.count())
    return stored(archives.select("archive").repartition(files).mapInPandas(rewrite, "archive string, offset long, length long, records long"), "members")


def read_records(members: DataFrame) -> DataFrame:
    """The records of runs of gzip members: page, url, payload (NULL in a revisit), its size and digest, type and reference."""

    def number(name: str | None) -> int | None:
        return None if name in (None, page_name(None)) else int(name.removeprefix("<urn:page:").removesuffix(">"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name, offset, length in (run for batch in batches for run in zip(batch["archive"], batch["offset"], batch["length"])):
            store, path = store_of(name)
            with store.open_input_file(path) as file:
                file.seek(offset)
                stream = gzip.GzipFile(fileobj=io.BytesIO(file.read(length)))
            rows = []
            while fields := read_head(stream)[1]:
                block = stream.read(int(fields["Content-Length"]) + 4)
                page, payload, size = number(fields["WARC-Record-ID"]), None, int(fields["X-Payload-Length"])
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if fields["WARC-Type"] == "response":
                    payload = block[len(HTTP):-4]
                    if payload_digest(payload) != digest or len(payload) != size:
                        raise ValueError(f"the payload of page {page} does not match its digest")
                rows.append((page, urllib.parse.unquote(fields["WARC-Target-URI"]), payload, size, digest,
                             fields["WARC-Type"], number(fields.get("WARC-Refers-To"))))
            found = pd.DataFrame(rows, columns=["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"],
                                 dtype=object)
            yield found.astype({"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})

    return members.repartition(max(1, members.count() // 4)).mapInPandas(read, RECORD)


def archive_pages(pages: DataFrame, folder: str | None = None, least_bytes: int = 0) -> DataFrame:
    """Write pages to WARC, normalise the archives below ``folder`` and read every record back."""
    folder = folder or run_folder(pages.sparkSession, "warc")
    return read_records(normalise_archives(write_archives(pages, f"{folder}/whole", least_bytes), f"{folder}/members"))
