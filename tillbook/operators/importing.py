"""The ledger import rules as DataFrame transformations.

``accept_files`` decides which landed files may be imported, ``clean_lines``
parses and groups their lines, ``kept_rows`` keeps the ledger rows, and
``file_decisions`` explains every file's outcome.  Writing and logging live in :mod:`tillbook.plans.ledger_import`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.text import OPTIONAL_TEXT_COLUMNS, clean_date, is_missing, parse_money
from tillbook.operators.cleaning import (
    ACCEPTED_SUFFIXES,
    MAX_FILE_BYTES,
    field_at,
    file_layout,
    file_name,
    file_suffix,
)

LEDGER_ROW_COLUMNS = ("date", "amount", *OPTIONAL_TEXT_COLUMNS)


def imported_hashes(log: DataFrame) -> DataFrame:
    """Distinct hashes of files whose import completed."""
    return (
        log.where((F.col("status") == "completed") & F.col("file_hash").isNotNull())
        .select(F.col("file_hash").alias("sha256"))
        .distinct()
    )


def accept_files(files: DataFrame, done_hashes: DataFrame, max_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Files passing the type, size and hash rules, with their header layout.

    A file is a candidate when its suffix is supported, 0 < size <= max_bytes
    and its hash is known and not already imported; of candidates sharing a
    hash only the smallest file_id is kept.  The header must map to ``date``,
    ``amount`` and known optional columns only.
    """
    name = file_name(F.col("path"))
    candidates = files.where(
        file_suffix(name).isin(*ACCEPTED_SUFFIXES)
        & (F.col("size_bytes") > 0)
        & (F.col("size_bytes") <= max_bytes)
        & F.col("sha256").isNotNull()
    ).join(done_hashes, "sha256", "left_anti")
    first_per_hash = candidates.groupBy("sha256").agg(F.min("file_id").alias("file_id"))
    chosen = candidates.join(first_per_hash, ["sha256", "file_id"], "left_semi")
    layout = file_layout(files).where(
        F.col("date_pos").isNotNull() & F.col("amount_pos").isNotNull() & (F.col("n_unknown") == 0)
    )
    return chosen.select("file_id", "path", "sha256", name.alias("file_name")).join(layout, "file_id")


def _parsed_fields(rows: DataFrame) -> DataFrame:
    """Typed fields per line, then a drop flag that reads the typed columns.

    The flag is a second projection, so each field is parsed once (Catalyst
    does not inline a costly expression into several consumers).
    """
    cols: list[Column] = [
        clean_date(field_at("date_pos")).alias("date"),
        parse_money(field_at("amount_pos")).alias("amount"),
    ]
    present: list[Column] = []
    for c in OPTIONAL_TEXT_COLUMNS:
        cols.append(field_at(f"{c}_pos").alias(c))
        present.append(F.col(f"{c}_pos").isNotNull().alias(f"_has_{c}"))
    typed = rows.select("file_id", "line_no", *cols, *present)
    dropped: Column = F.col("date").isNull() | F.col("amount").isNull()
    for c in OPTIONAL_TEXT_COLUMNS:
        dropped = dropped | (F.col(f"_has_{c}") & is_missing(F.col(c)))
    return typed.select("file_id", "line_no", *LEDGER_ROW_COLUMNS, dropped.alias("_drop"))


def clean_lines(accepted: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per (file, distinct cleaned line) of the accepted files.

    Columns: file_id, line_no (first copy), the ledger columns, ``_drop`` (a
    field is missing) and the file's ``file_lines`` and ``file_parsed`` counts.
    Lines are hash-partitioned by file once; removing stored copies, grouping
    equal cleaned lines and the per-file money counts all reuse that
    partitioning.  An accepted file is at most 100 MiB, so one file's lines
    never outgrow a task.
    """
    ids = accepted.select("file_id")
    rows = (
        lines.join(ids, "file_id", "left_semi")
        .repartition("file_id")
        .dropDuplicates(["file_id", "line_no"])
        .join(accepted, "file_id")
    )
    parsed = _parsed_fields(rows)
    grouped = parsed.groupBy("file_id", *LEDGER_ROW_COLUMNS, "_drop").agg(
        F.min("line_no").alias("line_no"),
        F.count(F.lit(1)).alias("_lines"),
        F.count("amount").alias("_parsed"),
    )
    per_file = Window.partitionBy("file_id")
    return grouped.select(
        "file_id",
        "line_no",
        *LEDGER_ROW_COLUMNS,
        "_drop",
        F.sum("_lines").over(per_file).alias("file_lines"),
        F.sum("_parsed").over(per_file).alias("file_parsed"),
    )


def converted(cleaned: DataFrame) -> Column:
    """A file's amounts convert when strictly more than half of its lines parse."""
    return cleaned["file_parsed"] * 2 > cleaned["file_lines"]


def kept_rows(cleaned: DataFrame) -> DataFrame:
    """Ledger rows: lines without a missing field, of files whose amounts convert."""
    return cleaned.where(~F.col("_drop") & converted(cleaned)).select("file_id", "line_no", *LEDGER_ROW_COLUMNS)


def money_decisions(cleaned: DataFrame) -> DataFrame:
    """Per accepted file with lines: (file_id, lines, parsed, converted)."""
    return cleaned.groupBy("file_id").agg(
        F.max("file_lines").alias("lines"), F.max("file_parsed").alias("parsed")
    ).withColumn("converted", F.col("parsed") * 2 > F.col("lines"))


def file_decisions(
    files: DataFrame, done_hashes: DataFrame, accepted: DataFrame, money: DataFrame, max_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """One row per landed file: imported or the first reason it was not."""
    name = file_name(F.col("path"))
    suffix_ok = file_suffix(name).isin(*ACCEPTED_SUFFIXES)
    layout = file_layout(files).select("file_id", "date_pos", "amount_pos", "n_unknown")
    base = files.select("file_id", "path", "size_bytes", "sha256", name.alias("file_name"), suffix_ok.alias("_suffix_ok"))
    done = done_hashes.select("sha256", F.lit(True).alias("_done"))
    acc = accepted.select("file_id", F.lit(True).alias("_accepted"))
    j = base.join(done, "sha256", "left").join(layout, "file_id", "left").join(acc, "file_id", "left").join(
        money.select("file_id", "converted"), "file_id", "left"
    )
    reason = (
        F.when(~F.col("_suffix_ok"), "unsupported_suffix")
        .when(F.col("size_bytes") <= 0, "empty_file")
        .when(F.col("size_bytes") > max_bytes, "too_large")
        .when(F.col("sha256").isNull(), "missing_hash")
        .when(F.coalesce(F.col("_done"), F.lit(False)), "already_imported")
        .when(F.col("date_pos").isNull() | F.col("amount_pos").isNull(), "missing_required_column")
        .when(F.col("n_unknown") > 0, "unknown_column")
        .when(~F.coalesce(F.col("_accepted"), F.lit(False)), "duplicate_delivery")
        .when(~F.coalesce(F.col("converted"), F.lit(False)), "amounts_unparsable")
    )
    return j.select("file_id", "file_name", "sha256", reason.alias("reason"), reason.isNull().alias("imported"))
