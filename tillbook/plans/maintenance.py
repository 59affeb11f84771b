"""Table maintenance jobs: inventory, ad-hoc SQL, snapshots, deletes, updates and exports.

Jobs that write put their output in a fresh folder under the session's shared
output root (see :mod:`tillbook.session`) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import new_run_dir
from tillbook.sources import sinks
from tillbook.sources.tables import LEDGER_COLUMNS, STORED_TABLES, ledger

# The example report run by ``sql_query``: net amount and row count per store in a
# date range, from the ledger and from the income statements side by side.
STORE_TOTALS_QUERY = """
SELECT 'ledger' AS source, store_location AS store, sum(amount) AS total, count(*) AS n
FROM ledger_entries WHERE date >= :start AND date < :end GROUP BY store_location
UNION ALL
SELECT 'income_statement', pc_number, sum(amount), count(*)
FROM income_statement WHERE statement_date >= :start AND statement_date < :end GROUP BY pc_number
"""
STORE_TOTALS_ARGS = {"start": dt.date(2024, 1, 1), "end": dt.date(2024, 7, 1)}


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, columns and stored size of each stored table."""
    return sinks.table_inventory(spark, data_dir, STORED_TABLES)


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store totals report, run as parameterised SQL over the stored tables."""
    tables = ["ledger_entries", "income_statement"]
    return sinks.run_select(spark, data_dir, tables, STORE_TOTALS_QUERY, STORE_TOTALS_ARGS)


def ledger_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full copy of the ledger in a new location, reconciled by row counts."""
    return sinks.snapshot(ledger(spark, data_dir), f"{new_run_dir(spark, 'ledger_snapshot')}/ledger_entries", "ledger_entries")


def refund_predicate():
    """Rows of the 'Refunds' category (exact, case-sensitive)."""
    return F.col("category") == "Refunds"


def ledger_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger without its 'Refunds' rows, written as a new version."""
    target = new_run_dir(spark, "ledger_delete")
    result = sinks.delete_rows(ledger(spark, data_dir), refund_predicate(), f"{target}/ledger_entries")
    spark.createDataFrame([(result.changed_rows,)], "deleted long").write.parquet(f"{target}/report")
    return result.table


def ledger_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger without transactions that were imported again, written as a new version; the smallest id stays."""
    target = new_run_dir(spark, "ledger_repair")
    same = [c for c in LEDGER_COLUMNS if c != "id"]
    result = sinks.drop_repeats(ledger(spark, data_dir), same, ["id"], f"{target}/ledger_entries")
    spark.createDataFrame([(result.changed_rows,)], "removed long").write.parquet(f"{target}/report")
    return result.table


def ledger_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchandise variants (any case or padding) become 'Merchandise', keeping the old text
    in subcategory; the edit stamp is left as it was."""
    target = new_run_dir(spark, "ledger_update")
    pred = F.lower(F.trim(F.col("category"))) == "merchandise"
    assignments = {"subcategory": F.col("category"), "category": F.lit("Merchandise")}
    result = sinks.update_rows(ledger(spark, data_dir), pred, assignments, f"{target}/ledger_entries")
    spark.createDataFrame([(result.changed_rows,)], "updated long").write.parquet(f"{target}/report")
    return result.table


def ledger_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger written as CSV with a header, read back."""
    src = ledger(spark, data_dir)
    path = f"{new_run_dir(spark, 'ledger_export_csv')}/csv"
    sinks.export_csv(src, path)
    return sinks.read_csv_export(spark, path, src.schema)


def ledger_export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger written as JSON Lines, read back."""
    src = ledger(spark, data_dir)
    path = f"{new_run_dir(spark, 'ledger_export_json')}/json"
    sinks.export_json(src, path)
    return sinks.read_json_export(spark, path, src.schema)


LEDGER_DELETE_SQL = """
SELECT * FROM ledger_entries WHERE category IS NULL OR category <> 'Refunds'
"""

LEDGER_REPAIR_SQL = """
SELECT * FROM ledger_entries
QUALIFY row_number() OVER (PARTITION BY date, amount, category, subcategory, description, store_location, payment_method ORDER BY id) = 1
"""

LEDGER_UPDATE_SQL = """
SELECT id, date, amount,
       CASE WHEN lower(trim(category)) = 'merchandise' THEN 'Merchandise' ELSE category END AS category,
       CASE WHEN lower(trim(category)) = 'merchandise' THEN category ELSE subcategory END AS subcategory,
       description, store_location, payment_method, created_at, updated_at
FROM ledger_entries
"""

LEDGER_EXPORT_CSV_SQL = "SELECT * FROM ledger_entries"
LEDGER_EXPORT_JSON_SQL = "SELECT * FROM ledger_entries"
