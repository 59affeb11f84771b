"""Bring the stored ledger up to date with the landed files, and show what that changed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.calendar import month_label
from tillbook.plans.ledger_import import APPENDED_LEDGER_DDL, import_ledger_files
from tillbook.session import new_run_dir
from tillbook.sources import sinks
from tillbook.sources.tables import LEDGER_COLUMNS, ledger, read_runs, read_table


def refresh_ledger(spark: SparkSession, stored: DataFrame, files: DataFrame, lines: DataFrame, log: DataFrame, target_dir: str) -> tuple[DataFrame, DataFrame]:
    """Import the landed files beside the stored ledger and write both without repeated transactions.

    Returns the refreshed ledger and the rows that were imported.  The import under ``target_dir`` takes no file twice, and a
    refresh that was stopped is written anew as a whole, so it can be run again at any time.
    """
    import_ledger_files(spark, files, lines, log, f"{target_dir}/import", ledger=stored)
    imported = read_runs(spark, f"{target_dir}/import/ledger_entries", APPENDED_LEDGER_DDL).select(*stored.columns)
    same = [c for c in LEDGER_COLUMNS if c != "id"]
    refreshed = sinks.drop_repeats(stored.unionByName(imported), same, ["id"], f"{target_dir}/refreshed/{uuid.uuid4().hex}")
    return refreshed.table, imported


def monthly_changes(before: DataFrame, imported: DataFrame, after: DataFrame) -> DataFrame:
    """Per month: rows before, imported, removed and after, and profit and loss before and after."""
    parts = {"before": before, "imported": imported, "after": after}
    tagged = None
    for name, rows in parts.items():
        part = rows.select(month_label("date").alias("period"), "amount", F.lit(name).alias("part"))
        tagged = part if tagged is None else tagged.unionByName(part)
    amount = F.col("amount")

    def total(part: str, value) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("part") == part, value)), F.lit(0)).cast("decimal(38,2)")

    found = tagged.groupBy("period").agg(
        *[F.count_if(F.col("part") == part).alias(f"rows_{part}") for part in parts],
        *[total(part, F.greatest(amount, F.lit(0))).alias(f"revenue_{part}") for part in ("before", "after")],
        *[total(part, F.greatest(-amount, F.lit(0))).alias(f"expenses_{part}") for part in ("before", "after")],
    )
    net = [(F.col(f"revenue_{p}") - F.col(f"expenses_{p}")).cast("decimal(38,2)").alias(f"net_income_{p}") for p in ("before", "after")]
    removed = F.col("rows_before") + F.col("rows_imported") - F.col("rows_after")
    money = ["revenue_before", "revenue_after", "expenses_before", "expenses_after"]
    return found.select("period", "rows_before", "rows_imported", removed.alias("rows_removed"), "rows_after", *money, *net)


def ledger_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a refresh of the ledger of ``data_dir`` changes in each month; the new ledger is written beside the old one."""
    stored = ledger(spark, data_dir)
    landed = [read_table(spark, data_dir, name) for name in ("import_files", "ledger_lines", "import_log")]
    refreshed, imported = refresh_ledger(spark, stored, *landed, new_run_dir(spark, "ledger_refresh"))
    return monthly_changes(stored, imported, refreshed)
