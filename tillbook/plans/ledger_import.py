"""Batch import of landed ledger files, and the landed-file reports.

``import_ledger_files`` validates, cleans and deduplicates landed lines, then
writes, under a target folder:

* ``cleaned/``        -- one CSV copy (with header) per imported file, named after it,
* ``ledger_entries/`` -- the appended ledger rows, with new ids and load stamps,
* ``import_log/``     -- one 'completed' row per imported file,
* ``rejects/``        -- every landed file's outcome and reason.

The log is written last. A rerun first completes runs whose rows are in the
ledger but not in the log, from those rows, and then imports what the log does
not hold; so a stop at any point neither loses nor repeats a row or a log row.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.operators import cleaning, importing
from tillbook.operators.cleaning import MAX_FILE_BYTES
from tillbook.session import new_run_dir
from tillbook.sources.sinks import export_named_csv, read_named_csv
from tillbook.sources.tables import IMPORT_LOG_DDL, read_runs, read_table


APPENDED_LEDGER_DDL = (
    "id BIGINT, date TIMESTAMP_NTZ, amount DECIMAL(18,2), category STRING, subcategory STRING, "
    "description STRING, store_location STRING, payment_method STRING, created_at TIMESTAMP_NTZ, "
    "updated_at TIMESTAMP_NTZ, file_id BIGINT, line_no INT, import_hash STRING, import_run STRING"
)
RUN_LOG_DDL = IMPORT_LOG_DDL + ", run STRING"
DECISIONS_DDL = "file_id BIGINT, file_name STRING, sha256 STRING, reason STRING, imported BOOLEAN, run STRING"


def done_hashes(spark: SparkSession, log: DataFrame, target_dir: str) -> DataFrame:
    """Hashes imported before, by the given log and the target's own."""
    own_log = read_runs(spark, f"{target_dir}/import_log", RUN_LOG_DDL)
    return importing.imported_hashes(log).union(importing.imported_hashes(own_log)).distinct()


def _with_ids(rows: DataFrame, first_id: int) -> DataFrame:
    """Number rows from ``first_id``: a running offset per file plus the row's place in it."""
    # One row per imported file, so a single window is enough.
    before = Window.orderBy("file_id").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("file_id", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("file_id").orderBy("line_no"))
    return rows.withColumn("_place", place).join(offsets, "file_id").withColumn("id", F.lit(first_id - 1) + F.col("_offset") + F.col("_place"))


def _complete_run(spark: SparkSession, target_dir: str, run_id: str, imported: DataFrame, stamp) -> None:
    """Write the cleaned copies and the log of a run whose ledger rows are written.

    ``imported`` has file_id, file_name and sha256 of the run's files.
    """
    appended = read_runs(spark, f"{target_dir}/ledger_entries", APPENDED_LEDGER_DDL).where(F.col("import_run") == run_id)
    copy_name = F.concat(F.lit("cleaned_"), F.regexp_replace("file_name", r"\.[^.]*$", ""), F.lit(".csv"))
    export_named_csv(imported.select("file_id", copy_name.alias("csv_name")), appended, importing.LEDGER_ROW_COLUMNS, f"{target_dir}/cleaned/run={run_id}")
    # Every imported file is logged, also one whose lines were all dropped (rows_imported 0).
    per_file = appended.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_imported"))
    log_rows = imported.join(per_file, "file_id", "left").select(
        _positive_hash(F.col("sha256"), F.lit(run_id)).alias("id"),
        F.col("file_name").alias("filename"),
        F.col("sha256").alias("file_hash"),
        stamp.alias("import_date"),
        F.coalesce(F.col("rows_imported"), F.lit(0)).cast("long").alias("rows_imported"),
        F.lit("completed").alias("status"),
    )
    log_rows.write.mode("overwrite").parquet(f"{target_dir}/import_log/run={run_id}")


def _runs(df: DataFrame, column: str) -> set[str]:
    """Run ids by the names of a written table's folders, without reading its rows."""
    return {m[1] for path in df.inputFiles() if (m := re.search(rf"/{column}=([^/]+)/", path))}


def complete_stopped_runs(spark: SparkSession, target_dir: str, stamp) -> None:
    """Log the runs that were stopped between their ledger rows and their log."""
    written = _runs(read_runs(spark, f"{target_dir}/ledger_entries", APPENDED_LEDGER_DDL), "import_run")
    logged = _runs(read_runs(spark, f"{target_dir}/import_log", RUN_LOG_DDL), "run")
    for run_id in sorted(written - logged):
        # Decisions are written before the rows, so they name the files of every such run.
        decisions = read_runs(spark, f"{target_dir}/rejects", DECISIONS_DDL).where((F.col("run") == run_id) & F.col("imported"))
        _complete_run(spark, target_dir, run_id, decisions.select("file_id", "file_name", "sha256"), stamp)


def _positive_hash(*cols) -> F.Column:
    return F.xxhash64(*cols).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def import_ledger_files(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    log: DataFrame,
    target_dir: str,
    now: dt.datetime | None = None,
    decide_for: DataFrame | None = None,
    max_bytes: int = MAX_FILE_BYTES,
    ledger: DataFrame | None = None,
    run_id: str | None = None,
    again: DataFrame | None = None,
) -> DataFrame:
    """Import every acceptable landed file not imported before; returns the rows appended now.

    ``decide_for`` (a frame of file_id) limits the recorded decisions to those
    files; by default every landed file gets one.  Files over ``max_bytes`` are
    refused.  New ids follow the largest one in the target and in ``ledger``, the
    table that the rows are meant for.  Files in ``again`` (a frame of file_id) are
    imported even if this target's log holds them, for callers that replace their rows.
    """
    now = now or dt.datetime.now().replace(microsecond=0)
    stamp = F.lit(now).cast("timestamp_ntz")
    run_id = run_id or uuid.uuid4().hex[:12]
    complete_stopped_runs(spark, target_dir, stamp)
    done = done_hashes(spark, log, target_dir)
    if again is not None:
        repeated = files.join(again, "file_id", "left_semi").select("sha256").join(importing.imported_hashes(log), "sha256", "left_anti")
        done = done.join(repeated, "sha256", "left_anti")
    done = done.persist(StorageLevel.MEMORY_AND_DISK)
    accepted = importing.accept_files(files, done, max_bytes).persist(StorageLevel.MEMORY_AND_DISK)
    # Parsed once, read by the decisions and by the rows below; lost blocks are rebuilt from lineage.
    cleaned = importing.clean_lines(accepted, lines).persist(StorageLevel.MEMORY_AND_DISK)
    kept = importing.kept_rows(cleaned)
    money = importing.money_decisions(cleaned)

    # Decisions first: they are small and explain every file of this run.
    decisions = importing.file_decisions(files, done, accepted, money, max_bytes)
    if decide_for is not None:
        decisions = decisions.join(decide_for.select("file_id").distinct(), "file_id", "left_semi")
    decisions.write.mode("errorifexists").parquet(f"{target_dir}/rejects/run={run_id}")

    ledger_path = f"{target_dir}/ledger_entries"
    largest = [read_runs(spark, ledger_path, APPENDED_LEDGER_DDL).agg(F.max("id")).first()[0]]
    if ledger is not None:
        largest.append(ledger.agg(F.max("id")).first()[0])
    first_id = 1 + max(i or 0 for i in largest)
    meta = accepted.select("file_id", "sha256", "file_name")
    rows = _with_ids(kept, first_id).join(meta, "file_id").select(
        "id",
        *importing.LEDGER_ROW_COLUMNS,
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
        "file_id",
        "line_no",
        F.col("sha256").alias("import_hash"),
    )
    rows.write.mode("errorifexists").parquet(f"{ledger_path}/import_run={run_id}")
    appended = read_runs(spark, ledger_path, APPENDED_LEDGER_DDL).where(F.col("import_run") == run_id)

    _complete_run(spark, target_dir, run_id, money.where("converted").select("file_id").join(meta, "file_id"), stamp)
    for cached in (cleaned, accepted, done):
        cached.unpersist()
    return appended.select("file_id", *importing.LEDGER_ROW_COLUMNS)


def _inputs(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "import_files"),
        read_table(spark, data_dir, "ledger_lines"),
        read_table(spark, data_dir, "import_log"),
    )


def ledger_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the landed files of ``data_dir`` into a fresh target under the shared output folder."""
    files, lines, log = _inputs(spark, data_dir)
    ledger = read_table(spark, data_dir, "ledger_entries")
    return import_ledger_files(spark, files, lines, log, new_run_dir(spark, "ledger_import"), ledger=ledger)


def import_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The import_log rows one import of ``data_dir`` appends: file name, hash, rows, status."""
    files, lines, log = _inputs(spark, data_dir)
    target = new_run_dir(spark, "import_audit")
    import_ledger_files(spark, files, lines, log, target)
    return read_runs(spark, f"{target}/import_log", RUN_LOG_DDL).select(
        "filename", "file_hash", "rows_imported", "status"
    )


def import_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file with the import's decision: imported, or the first reason it was refused."""
    files, lines, log = _inputs(spark, data_dir)
    done = importing.imported_hashes(log)
    accepted = importing.accept_files(files, done)
    money = importing.money_decisions(importing.clean_lines(accepted, lines))
    return importing.file_decisions(files, done, accepted, money).select("file_id", "file_name", "imported", "reason")


def cleaned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned CSV copies that one import of ``data_dir`` leaves for users, read back."""
    files, lines, log = _inputs(spark, data_dir)
    target, run_id = new_run_dir(spark, "cleaned_export"), "export"
    import_ledger_files(spark, files, lines, log, target, run_id=run_id)
    columns = [c for c in APPENDED_LEDGER_DDL.split(", ") if c.split(" ")[0] in importing.LEDGER_ROW_COLUMNS]
    return read_named_csv(spark, f"{target}/cleaned/run={run_id}", ", ".join(columns))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files with ledger columns in any order, stacked by name; the other files are listed in a report."""
    files, lines, _ = _inputs(spark, data_dir)
    cleaning.unstackable_files(files).write.parquet(f"{new_run_dir(spark, 'union_batches')}/refused")
    return cleaning.stack_files(files, lines)


def clean_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files whatever their columns, converted by the types found in them: a row per line left and column.

    What was found and removed is written beside it: the type of each column, and the outcome for each file.
    """
    files, lines, _ = _inputs(spark, data_dir)
    files = files.where(F.size("header") > 0)
    target = new_run_dir(spark, "clean_any_table")
    cleaning.column_types(files, lines).write.parquet(f"{target}/types")
    types = spark.read.parquet(f"{target}/types")
    cleaning.clean_typed_lines(lines, types).write.parquet(f"{target}/cleaned")
    cleaned = spark.read.parquet(f"{target}/cleaned")
    cleaning.typed_report(files, lines, cleaned).write.parquet(f"{target}/files")
    cells = cleaned.select("file_id", "line_no", F.posexplode("values").alias("position", "value"))
    return cells.join(types, ["file_id", "position"]).select("file_id", "line_no", "position", "column_name", "type", "value.*")


def clean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per imported file: lines in, lines kept, lines removed (nothing is written)."""
    files, lines, log = _inputs(spark, data_dir)
    done = importing.imported_hashes(log)
    accepted = importing.accept_files(files, done)
    cleaned = importing.clean_lines(accepted, lines)
    keep = ~F.col("_drop") & importing.converted(cleaned)
    per_file = cleaned.groupBy("file_id").agg(
        F.max("file_lines").alias("rows_in"),
        F.count_if(keep).alias("rows_out"),
        F.max(importing.converted(cleaned).cast("int")).alias("_converted"),
    )
    return per_file.where(F.col("_converted") == 1).select(
        "file_id", "rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("rows_removed")
    )


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files with their suffix and whether the importer accepts them by type and size."""
    return cleaning.manifest(read_table(spark, data_dir, "import_files"))


def file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files with size, suffix, data line count and columns."""
    files, lines, _ = _inputs(spark, data_dir)
    return cleaning.file_profile(files, lines)


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe column names for every header position of every landed file."""
    return cleaning.header_columns(read_table(spark, data_dir, "import_files"))


def infer_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each column of each landed file holds dates."""
    files, lines, _ = _inputs(spark, data_dir)
    return cleaning.infer_date_columns(files, lines)


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date field of every landed line, parsed; failures and out-of-range years are NULL."""
    files, lines, _ = _inputs(spark, data_dir)
    return cleaning.coerce_dates(files, lines)


def coerce_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """The amount field of every landed line as money, converted only where most of a file parses."""
    files, lines, _ = _inputs(spark, data_dir)
    return cleaning.coerce_money(files, lines)


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines without repeats within their file, keeping the first copy."""
    return cleaning.deduplicate_lines(read_table(spark, data_dir, "ledger_lines"))


def missing_fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts of landed lines with missing ones filled by their file's mean."""
    files, lines, _ = _inputs(spark, data_dir)
    return cleaning.missing_fill_mean(files, lines)


def missing_fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts of landed lines with missing ones filled by their file's exact median."""
    files, lines, _ = _inputs(spark, data_dir)
    return cleaning.missing_fill_median(files, lines)


def missing_fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines with missing values replaced by zero, '0' for text, dates left missing."""
    files, lines, _ = _inputs(spark, data_dir)
    return cleaning.missing_fill_zero(files, lines)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: missing cells, duplicate lines, missing required columns and a score."""
    files, lines, _ = _inputs(spark, data_dir)
    return cleaning.quality_report(files, lines)


FILE_MANIFEST_SQL = """
WITH f AS (SELECT file_id, regexp_extract(path, '([^/]*)$', 1) AS file_name, size_bytes FROM import_files),
s AS (SELECT *, lower(regexp_extract(file_name, '(\\.[^.]*)$', 1)) AS suffix FROM f)
SELECT file_id, file_name, suffix, size_bytes,
       suffix IN ('.csv', '.xlsx', '.xls') AND size_bytes <= 104857600 AS is_valid,
       CASE WHEN suffix NOT IN ('.csv', '.xlsx', '.xls') THEN 'unsupported_suffix' WHEN size_bytes > 104857600 THEN 'too_large' END AS reason
FROM s
"""

NORMALIZE_COLUMNS_SQL = """
WITH e AS (SELECT file_id, CAST(g.i - 1 AS INTEGER) AS position, header[g.i] AS raw_name
           FROM import_files, LATERAL (SELECT unnest(range(1, len(header) + 1)) AS i) g),
n AS (SELECT *, regexp_replace(replace(lower(regexp_replace(raw_name, '^\\s+|\\s+$', '', 'g')), ' ', '_'), '[^a-z0-9_]', '', 'g') AS base FROM e),
r AS (SELECT *, row_number() OVER (PARTITION BY file_id, base ORDER BY position) AS k FROM n)
SELECT file_id, position, raw_name, CASE WHEN k = 1 THEN base ELSE base || '_' || CAST(k AS VARCHAR) END AS column_name FROM r
"""

DEDUPLICATE_LINES_SQL = """
WITH u AS (SELECT DISTINCT ON (file_id, line_no) file_id, line_no, fields FROM ledger_lines)
SELECT file_id, min(line_no) AS line_no, fields FROM u GROUP BY file_id, fields
"""
