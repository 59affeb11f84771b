"""Writing tables out and reading them back: exports, snapshots, rewrites and inventories.

Parquet tables cannot be updated in place, so deletes and updates produce a
new version of the table at a new location; each returns the new version and
reports how many rows changed, counted while the new version is written.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.operators.frames import remove_duplicates
from tillbook.sources.tables import table_path

# Timestamps keep their microseconds in text exports.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_TEXT_FORMAT,
    "timestampFormat": TIMESTAMP_TEXT_FORMAT,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Rows in one file of a text export.  A CSV file whose values hold line breaks is read by a single task, and so is a
# compressed file, so files have to stay small however large the table is.
EXPORT_FILE_ROWS = 250_000

# The writer puts NULL as an unquoted empty field and '' as a quoted "".  On
# read, an unquoted empty field is NULL by itself; the null token is moved to a
# control-character text that never occurs, so a quoted "" stays ''.
_CSV_READ_NULL_TOKEN = "\u0001null"


def export_csv(df: DataFrame, path: str, file_rows: int = EXPORT_FILE_ROWS) -> None:
    """CSV files of up to ``file_rows`` rows with a header row; quoted text keeps commas, quotes,
    tabs and line breaks, and an empty string stays distinct from NULL."""
    df.write.mode("errorifexists").options(**_CSV_OPTIONS, maxRecordsPerFile=file_rows).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export of :func:`export_csv` back with the given schema."""
    return spark.read.schema(schema).options(**_CSV_OPTIONS, nullValue=_CSV_READ_NULL_TOKEN).csv(path)


def _timestamp_text(stamp: Column) -> Column:
    """A timestamp without zone in TIMESTAMP_TEXT_FORMAT, whatever the session's time zone."""
    text = F.replace(stamp.cast("string"), F.lit(" "), F.lit("T"))
    return F.rpad(F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0")


def export_named_csv(files: DataFrame, rows: DataFrame, columns: Sequence[str], path: str) -> None:
    """Write one CSV file per row of ``files`` (file_id, csv_name) with its rows, in the format of :func:`export_csv`.

    Spark's own writer cannot name files. Each file is written by one task into a folder of its own, so that equal names
    never meet, and has at least a header. A task that is run again writes the same file.
    """
    texts = [(_timestamp_text(F.col(c)) if kind == "timestamp_ntz" else F.col(c).cast("string")).alias(c) for c, kind in rows.select(*columns).dtypes]
    filed = files.join(rows.select("file_id", F.lit(True).alias("_row"), *texts), "file_id", "left")

    def write(group: pa.Table) -> pa.Table:
        file_id, name = group["file_id"][0].as_py(), group["csv_name"][0].as_py()
        target, folder = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", f"{path}/file_id={file_id}"))
        target.create_dir(folder)
        with target.open_output_stream(f"{folder}/{name}") as out:
            out.write((",".join(columns) + "\n").encode())
            for batch in group.filter(group["_row"]).select(list(columns)).to_batches(10_000):
                lines = zip(*(c.to_pylist() for c in batch.columns), strict=True)
                out.write("".join(",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in line) + "\n" for line in lines).encode())
        return group.select(["file_id"]).slice(0, 1)

    filed.groupBy("file_id").applyInArrow(write, "file_id long").count()


def read_named_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read the files of :func:`export_named_csv` back: file_id, csv_name and the columns of ``ddl``."""
    rows = read_csv_export(spark, path, f"{ddl}, file_id BIGINT")
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))  # Spark gives it URL-encoded
    return rows.select("file_id", name.alias("csv_name"), *[c for c in rows.columns if c != "file_id"])


def export_json(df: DataFrame, path: str, file_rows: int = EXPORT_FILE_ROWS) -> None:
    """JSON Lines: one object per row, ISO timestamps, decimals written exactly.

    Every row repeats the column names, so the files are compressed with gzip; each has up to ``file_rows`` rows."""
    options = {"timestampNTZFormat": TIMESTAMP_TEXT_FORMAT, "compression": "gzip", "maxRecordsPerFile": file_rows}
    df.write.mode("errorifexists").options(**options).json(path)


def read_json_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export of :func:`export_json` back with the given schema."""
    return spark.read.schema(schema).option("timestampNTZFormat", TIMESTAMP_TEXT_FORMAT).json(path)


@dataclass
class Rewrite:
    """A new table version and the number of rows the change touched."""

    table: DataFrame
    changed_rows: int


def delete_rows(df: DataFrame, predicate: Column, path: str) -> Rewrite:
    """Write ``df`` without the rows where ``predicate`` is true; NULL keeps the row."""
    obs = Observation("delete")
    hit = F.coalesce(predicate, F.lit(False))
    observed = df.withColumn("_hit", hit).observe(obs, F.count_if(F.col("_hit")).alias("deleted"))
    observed.where(~F.col("_hit")).drop("_hit").write.mode("errorifexists").parquet(path)
    return Rewrite(df.sparkSession.read.parquet(path), int(obs.get["deleted"]))


def update_rows(df: DataFrame, predicate: Column, assignments: Mapping[str, Column], path: str) -> Rewrite:
    """Write ``df`` with ``assignments`` applied where ``predicate`` is true.

    All assignments are evaluated against the old row in one projection;
    columns not assigned (audit stamps included) are left as they were.
    """
    obs = Observation("update")
    hit = F.coalesce(predicate, F.lit(False))
    staged = df.withColumn("_hit", hit)
    new_cols = {name: F.when(F.col("_hit"), expr).otherwise(F.col(name)) for name, expr in assignments.items()}
    out = staged.observe(obs, F.count_if(F.col("_hit")).alias("updated")).withColumns(new_cols).drop("_hit")
    out.select(*df.columns).write.mode("errorifexists").parquet(path)
    return Rewrite(df.sparkSession.read.parquet(path), int(obs.get["updated"]))


def drop_repeats(df: DataFrame, same: Sequence[str], order_by: Sequence[str], path: str) -> Rewrite:
    """Write ``df`` with the first row only, by ``order_by``, of those that are equal in the columns ``same``."""
    rows = df.count()
    remove_duplicates(df, same, order_by, rows).write.mode("errorifexists").parquet(path)
    kept = df.sparkSession.read.parquet(path)
    return Rewrite(kept, rows - kept.count())


def snapshot(df: DataFrame, path: str, name: str) -> DataFrame:
    """Copy ``df`` to ``path`` and reconcile row counts of source and copy."""
    obs = Observation("snapshot")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    source_rows = int(obs.get["rows"])
    copy = df.sparkSession.read.parquet(path)
    return copy.agg(F.count(F.lit(1)).alias("copied_rows")).select(
        F.lit(name).alias("table_name"),
        F.lit(source_rows).cast("long").alias("source_rows"),
        "copied_rows",
        (F.col("copied_rows") == F.lit(source_rows)).alias("consistent"),
    )


def conform_ledger(df: DataFrame) -> DataFrame:
    """Select the ledger's columns in order and types; absent optional columns are NULL.

    A NULL ``date`` or ``amount`` fails the job (``raise_error``) instead of being
    written; an unknown column fails before anything runs.
    """
    from tillbook.sources.tables import LEDGER_SCHEMA_DDL

    schema = T.StructType.fromDDL(LEDGER_SCHEMA_DDL)
    unknown = [c for c in df.columns if c not in schema.names]
    if unknown:
        raise ValueError(f"columns not in the ledger: {unknown}")
    cols = []
    for field in schema.fields:
        value = F.col(field.name).cast(field.dataType) if field.name in df.columns else F.lit(None).cast(field.dataType)
        if field.name in ("date", "amount"):
            value = F.when(value.isNull(), F.raise_error(F.lit(f"ledger rows need a {field.name}"))).otherwise(value)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def write_ledger(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write ledger rows with the ledger schema; ``mode`` is append, overwrite or errorifexists."""
    if mode not in ("append", "overwrite", "errorifexists"):
        raise ValueError(f"unknown mode {mode!r}")
    conform_ledger(df).write.mode(mode).parquet(path)


def _stored_bytes(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def table_inventory(spark: SparkSession, data_dir: str, names: Sequence[str]) -> DataFrame:
    """Row count, column count, column names and stored size (MiB) of each table."""
    parts = []
    for name in names:
        path = table_path(data_dir, name)
        df = spark.read.parquet(path)
        cols = df.columns
        size_mb = _stored_bytes(spark, path) / (1024 * 1024)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(cols)).alias("column_count"),
                F.array(*[F.lit(c) for c in cols]).alias("columns"),
                F.lit(size_mb).alias("size_mb"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_select(spark: SparkSession, data_dir: str, tables: Sequence[str], query: str, args=None) -> DataFrame:
    """Run a SELECT with bound parameters over the named stored tables (Spark SQL dialect)."""
    if not query.lstrip().lower().startswith(("select", "with")):
        raise ValueError("only SELECT queries are run")
    for name in tables:
        spark.read.parquet(table_path(data_dir, name)).createOrReplaceTempView(name)
    return spark.sql(query, args=args)
