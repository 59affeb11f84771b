"""Write web pages to WARC archives and read chosen records back by an index.

Archives are gzipped record by record. While a task writes its archive, it gives the index a row per record:
where it lies, its URL and its digest. Readers start from the index: the wanted records of an archive are sorted
by offset, and neighbours are fetched in one read.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.graph import saved
from tillbook.session import new_run_dir

RANGE_BYTES = 8 << 20  # records of an archive that are read by one task
GAP_BYTES = 64 << 10  # unwanted bytes between two wanted records that are rather read than skipped

_INDEX = {
    "page_id": pa.int64(), "url": pa.string(), "payload_digest": pa.string(), "record_type": pa.string(),
    "archive": pa.string(), "offset": pa.int64(), "length": pa.int64(),
}
_RECORD = {
    "page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
    "payload_bytes": pa.int64(), "payload_digest": pa.string(), "html": pa.string(),
}
_DDL = {pa.int64(): "long", pa.string(): "string"}


def _schema(columns: dict) -> str:
    return ", ".join(f"{name} {_DDL[kind]}" for name, kind in columns.items())


def _batch(rows: list[tuple], columns: dict) -> pa.RecordBatch:
    arrays = zip(*rows, strict=True) if rows else [[] for _ in columns]
    return pa.RecordBatch.from_arrays([pa.array(a, t) for a, t in zip(arrays, columns.values(), strict=True)], list(columns))


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    return packer.compress(data) + packer.flush()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, is_copy: bool, date: str) -> bytes:
    """One record. A revisit has the HTTP headers of its payload, not the payload itself."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_copy else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if is_copy else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A"))
    if is_copy:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame) -> DataFrame:
    """Write a record per page and return the index of the archives.

    `pages` has page_id, url and html (null: empty). Of pages with equal payloads the one with the largest page_id
    is stored whole, as are rows that repeat its id; the others become revisits of it. The index has page_id, url,
    payload_digest, record_type, archive, offset and length, and is itself a written table. An archive belongs to
    one attempt of one task, so a task that is run again never adds to a file that others read.
    """
    folder = new_run_dir(pages.sparkSession, "warc")
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payloads = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    wholes = payloads.groupBy("digest").agg(F.max("page_id").alias("whole_id"))

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, base = _open(folder)
        target.create_dir(base)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        offset, out = 0, None
        for part in parts:
            rows = []
            for page_id, url, html, digest, whole_id in zip(*(c.to_pylist() for c in part.columns), strict=True):
                out = out or target.open_output_stream(f"{base}/{name}", compression=None)
                digest = base64.b32encode(bytes.fromhex(digest)).decode()
                is_copy = page_id != whole_id
                data = _gzip(_record(page_id, url, html.encode(), digest, whole_id, is_copy, date))
                out.write(data)
                rows.append((page_id, url, digest, "revisit" if is_copy else "response", f"{folder}/{name}", offset, len(data)))
                offset += len(data)
            yield _batch(rows, _INDEX)
        if out:
            out.close()

    ready = payloads.join(wholes, "digest").select("page_id", "url", "html", "digest", "whole_id")
    return saved(ready.mapInArrow(write, _schema(_INDEX)), "warc-index")


def parse_record(data: bytes) -> tuple:
    """A record's page_id, url, record_type, refers_to, payload_bytes, payload_digest and html.

    A revisit has no html; its size and digest are those of the payload that it refers to.
    """
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    page = lambda name: int(m[1]) if (m := re.search(r":(-?\d+)>", fields.get(name, ""))) else None
    url = fields.get("WARC-Target-URI")
    url = url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return page("WARC-Record-ID"), url, "revisit", page("WARC-Refers-To"), size, fields["WARC-Payload-Digest"][5:], None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return page("WARC-Record-ID"), url, "response", None, len(payload), digest, payload.decode()


def coalesce(records: list[tuple[int, int]], gap: int = GAP_BYTES) -> Iterator[list[tuple[int, int]]]:
    """Group (offset, length) pairs, sorted by offset, into runs that are worth one read each."""
    run: list[tuple[int, int]] = []
    for offset, length in records:
        if run and offset - sum(run[-1]) > gap:
            yield run
            run = []
        run.append((offset, length))
    if run:
        yield run


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that are listed in an index or a selection from it, with their payloads as html."""
    spark = index.sparkSession
    ranges = (
        index.withColumn("range", F.floor(F.col("offset") / RANGE_BYTES))
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "archive", "range")  # few rows, but much to read
        .groupBy("archive", "range")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("records"))  # at most RANGE_BYTES of records
    )

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for archive, records in zip(part.column("archive").to_pylist(), part.column("records").to_pylist(), strict=True):
                source, path = _open(archive)
                with source.open_input_file(path) as file:
                    for run in coalesce([(r["offset"], r["length"]) for r in records]):
                        file.seek(run[0][0])
                        data = file.read(sum(run[-1]) - run[0][0])
                        cuts = [(offset - run[0][0], length) for offset, length in run]
                        yield _batch([parse_record(zlib.decompress(data[at : at + length], 31)) for at, length in cuts], _RECORD)

    return ranges.mapInArrow(read, _schema(_RECORD))
