"""Reading a landing folder of CSV files, each with a header of its own.

``read_deliveries`` gives one row per data line, whatever columns a file has, and one row per file with its header or
the reason why it can't be read. ``landed_tables`` makes of that the two tables the import works on: one row per file
(``file_id, path, size_bytes, modified_at, sha256, header``) and one row per data line (``file_id, line_no, fields``).

Files come from Spark's ``binaryFile`` source. A file is parsed by one task, which hands its lines back in batches;
files over the size cap are listed but never loaded, so a file always fits. Workbooks have no reader here: they are
listed, and the import refuses them like any file without lines. The file source skips empty files.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.cleaning import MAX_FILE_BYTES

DELIVERY_DDL = "uri STRING, path STRING, line_no INT, header ARRAY<STRING>, fields ARRAY<STRING>, problem STRING"
_BATCH_LINES = 10_000


def _file_id(path: F.Column) -> F.Column:
    return F.xxhash64(path).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def _relative(path: F.Column, folder: str) -> F.Column:
    root = folder.rstrip("/") + "/"
    return F.regexp_replace(path, r"^.*?" + _escape(root.split("://")[-1].lstrip("/")), "")


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).withColumn("uri", F.col("_metadata.file_path"))


def csv_records(content: bytes, encoding: str) -> Iterator[list[str | None]]:
    """The records of a CSV file, blank lines left out; an empty cell is None.

    Text that isn't in the encoding and quotes that don't close raise an error.
    """
    csv.field_size_limit(MAX_FILE_BYTES)
    text = io.TextIOWrapper(io.BytesIO(content), encoding, newline="")
    for record in csv.reader(text, strict=True):
        if record:
            yield [cell or None for cell in record]


def read_deliveries(spark: SparkSession, folder: str, max_bytes: int = MAX_FILE_BYTES, encoding: str = "utf-8-sig") -> DataFrame:
    """All CSV files below a folder, up to `max_bytes` each, as lines.

    Returns a row per data line with its file's uri and path below the folder, line_no (from 1), the header and the
    line's fields: cells in file order, as they are written, empty ones null. A line shorter than the header is filled up with
    nulls; a longer one keeps all its cells. The row with line_no 0 stands for the file. If the file can't be read, it has the
    reason as `problem` and there are no others.
    """

    def parse(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["uri", "path", "line_no", "header", "fields", "problem"]
        cells = pa.list_(pa.string())
        types = [pa.string(), pa.string(), pa.int32(), cells, cells, pa.string()]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for part in parts:
            for uri, path, content in zip(*(part.column(n) for n in ("uri", "path", "content")), strict=True):
                place, content = (uri.as_py(), path.as_py()), content.as_py()
                try:
                    for _ in csv_records(content, encoding):  # a first look, so that a broken file leaves no lines
                        pass
                except (UnicodeDecodeError, csv.Error) as error:
                    yield batch([(*place, 0, None, None, f"{type(error).__name__}: {error}"[:500])])
                    continue
                records = csv_records(content, encoding)
                header = next(records, [])
                rows: list[tuple] = [(*place, 0, header, None, None)]
                for line_no, fields in enumerate(records, 1):
                    rows.append((*place, line_no, header, fields + [None] * (len(header) - len(fields)), None))
                    if len(rows) == _BATCH_LINES:
                        yield batch(rows)
                        rows = []
                if rows:
                    yield batch(rows)

    files = _listing(spark, folder).where(F.lower("path").endswith(".csv") & (F.col("length") <= max_bytes))
    return files.select("uri", _relative(F.col("path"), folder).alias("path"), "content").mapInArrow(parse, DELIVERY_DDL)


def landed_tables(
    spark: SparkSession, folder: str, max_bytes: int = MAX_FILE_BYTES, encoding: str = "utf-8-sig"
) -> tuple[DataFrame, DataFrame]:
    """The landing folder as (files, lines) tables in the import's input shape.

    A file that can't be read has an empty header and no lines, so the import refuses it and goes on with the rest.
    """
    listing = _listing(spark, folder).select("uri", "path", "length", "modificationTime")
    hashed = _listing(spark, folder).where(F.col("length") <= max_bytes).select("uri", F.sha2("content", 256).alias("sha256"))
    deliveries = read_deliveries(spark, folder, max_bytes, encoding)
    # A header ends at its last non-empty cell; an empty cell inside it keeps its position.
    last_cell = F.array_max(F.transform("header", lambda cell, at: F.when(cell.isNotNull(), at + 1).otherwise(0)))
    headers = deliveries.where("line_no = 0").select("uri", F.slice("header", 1, F.greatest(last_cell, F.lit(1))).alias("header"))
    lines = deliveries.where("line_no > 0").select(_file_id(F.col("uri")).alias("file_id"), "line_no", "fields")
    files = (
        listing.join(hashed, "uri", "left")
        .join(headers, "uri", "left")
        .select(
            _file_id(F.col("uri")).alias("file_id"),
            _relative(F.col("path"), folder).alias("path"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
            "sha256",
            F.coalesce(F.col("header"), F.array().cast("array<string>")).alias("header"),
        )
    )
    return files, lines
