"""Income-statement jobs: workbook grids to facts, loading, and period summaries.

``load_statements`` writes, under a target folder:

* ``facts_by_store/``   -- one CSV folder of facts per store (pc_number),
* ``rejects/``          -- workbooks that yield no facts, with the reason,
* ``income_statement/`` -- the inserted rows, appended,
* ``load_report/``      -- inserted and skipped fact counts of the run.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import statements as ops
from tillbook.session import new_run_dir
from tillbook.sources.tables import INCOME_STATEMENT_DDL, ledger, read_runs, read_table

SUMMARY_AS_OF = dt.date(2024, 8, 15)


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statement_cells")


def _stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_map")


def statement_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement workbook grids as long facts: one amount per store, month and account."""
    return ops.statement_facts(_cells(spark, data_dir), _stores(spark, data_dir))


def statement_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbooks that yield no facts, with the first reason."""
    return ops.statement_rejects(_cells(spark, data_dir), _stores(spark, data_dir))


def statement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year- and quarter-to-date totals per store and account against last year, as of 2024-08-15."""
    return ops.statement_summary(read_table(spark, data_dir, "income_statement"), SUMMARY_AS_OF)


def sheet_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sheets of every statement workbook, in order."""
    return ops.sheet_listing(_cells(spark, data_dir))


def workbook_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first sheet of each workbook as a long table under its header row's names."""
    return ops.workbook_table(_cells(spark, data_dir))


LOADED_DDL = INCOME_STATEMENT_DDL + ", load_run STRING"


def load_statements(
    spark: SparkSession, cells: DataFrame, store_map: DataFrame, income: DataFrame, target_dir: str
) -> DataFrame:
    """Insert the facts of the workbooks whose key is new; returns the rows inserted by this run.

    Keys already in ``income`` or in rows this target received earlier are
    skipped, so loading the same workbooks again inserts nothing.
    """
    run_id = uuid.uuid4().hex[:12]
    facts = ops.statement_facts(cells, store_map).cache()
    # One task per store writes its facts file.
    facts.repartition("pc_number").write.mode("append").partitionBy("pc_number").option("header", True).csv(
        f"{target_dir}/facts_by_store/run={run_id}"
    )
    ops.statement_rejects(cells, store_map, facts).write.mode("errorifexists").parquet(f"{target_dir}/rejects/run={run_id}")
    table_path = f"{target_dir}/income_statement"
    existing = income.unionByName(read_runs(spark, table_path, LOADED_DDL).drop("load_run"))
    new_rows = ops.new_statement_rows(facts, existing).select(
        "pc_number", "statement_date", "category", "account", "amount"
    )
    new_rows.write.mode("errorifexists").parquet(f"{table_path}/load_run={run_id}")
    inserted = read_runs(spark, table_path, LOADED_DDL).where(F.col("load_run") == run_id).drop("load_run")
    report = facts.agg(F.count(F.lit(1)).alias("facts")).select(
        F.lit(run_id).alias("run_id"), "facts"
    ).join(inserted.agg(F.count(F.lit(1)).alias("inserted")).withColumn("run_id", F.lit(run_id)), "run_id")
    report.withColumn("skipped", F.col("facts") - F.col("inserted")).write.mode("errorifexists").parquet(
        f"{target_dir}/load_report/run={run_id}"
    )
    facts.unpersist()
    return inserted


def statement_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workbooks of ``data_dir`` against its income_statement into a fresh target."""
    return load_statements(
        spark,
        _cells(spark, data_dir),
        _stores(spark, data_dir),
        read_table(spark, data_dir, "income_statement"),
        new_run_dir(spark, "statement_load"),
    )


def statement_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook amounts that contradict what the load of ``data_dir`` keeps."""
    return ops.restatements(statement_facts(spark, data_dir), read_table(spark, data_dir, "income_statement"))


def statement_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: the facts of one statement load, and how many it inserted and skipped."""
    stores = _stores(spark, data_dir)
    income = read_table(spark, data_dir, "income_statement")
    inserted = load_statements(spark, _cells(spark, data_dir), stores, income, new_run_dir(spark, "statement_load_report"))
    return ops.load_report(ops.statement_facts(_cells(spark, data_dir), stores), inserted)


def statement_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The income statement per store and month, without counting subtotals twice."""
    return ops.profit_and_loss(read_table(spark, data_dir, "income_statement"))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per store and month in the ledger and in the income statements, and the difference."""
    return ops.revenue_reconciliation(ledger(spark, data_dir), read_table(spark, data_dir, "income_statement"), _stores(spark, data_dir))


def statement_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """The section totals that workbooks state, against the accounts read from them."""
    return ops.section_totals(_cells(spark, data_dir))


STATEMENT_PNL_SQL = """
WITH s AS (
  SELECT pc_number, statement_date,
    coalesce(sum(amount) FILTER (category = 'Sales'), 0) AS sales,
    coalesce(sum(amount) FILTER (category = 'Cost of Goods Sold'), 0) AS cogs,
    coalesce(sum(amount) FILTER (category = 'Operating Expenses'), 0) AS opex,
    coalesce(sum(amount) FILTER (category = 'Other Income (Expenses)'), 0) AS other
  FROM income_statement
  WHERE category IN ('Sales', 'Cost of Goods Sold', 'Operating Expenses', 'Other Income (Expenses)')
    AND NOT coalesce(lower(trim(account)) IN ('total', 'gross profit', 'net income') OR lower(trim(account)) LIKE 'total %', false)
  GROUP BY 1, 2)
SELECT pc_number, statement_date, sales, cogs AS cost_of_goods_sold, sales - cogs AS gross_profit, opex AS operating_expenses,
  other AS other_income, sales - cogs - opex + other AS net_income,
  CASE WHEN sales > 0 THEN 100 * CAST(sales - cogs - opex + other AS DOUBLE) / CAST(sales AS DOUBLE) ELSE 0 END AS net_margin
FROM s
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH pnl AS ({STATEMENT_PNL_SQL}),
l AS (SELECT coalesce(m.store_key, '(unmatched)') AS store_key, strftime(date, '%Y-%m') AS month, sum(greatest(amount, 0)) AS revenue
      FROM ledger_entries LEFT JOIN store_map m ON m.store_key = lower(replace(replace(store_location, ' ', ''), '-', '')) GROUP BY 1, 2),
k AS (SELECT pc_number, min(store_key) AS store_key FROM store_map GROUP BY 1),
s AS (SELECT coalesce(k.store_key, '(unmatched)') AS store_key, strftime(statement_date, '%Y-%m') AS month, sum(sales) AS sales
      FROM pnl LEFT JOIN k ON k.pc_number = pnl.pc_number GROUP BY 1, 2)
SELECT store_key, month, revenue AS ledger_revenue, sales AS statement_sales, coalesce(revenue, 0) - coalesce(sales, 0) AS difference
FROM l FULL JOIN s USING (store_key, month)
"""

STATEMENT_SUMMARY_SQL = """
SELECT pc_number, category, account,
  CAST(coalesce(sum(CASE WHEN statement_date BETWEEN DATE '2024-01-01' AND DATE '2024-08-15' THEN amount END), 0) AS DECIMAL(38,2)) AS ytd,
  CAST(coalesce(sum(CASE WHEN statement_date BETWEEN DATE '2024-07-01' AND DATE '2024-08-15' THEN amount END), 0) AS DECIMAL(38,2)) AS qtd,
  CAST(coalesce(sum(CASE WHEN statement_date BETWEEN DATE '2023-01-01' AND DATE '2023-08-15' THEN amount END), 0) AS DECIMAL(38,2)) AS ly_ytd,
  CAST(coalesce(sum(CASE WHEN statement_date BETWEEN DATE '2023-07-01' AND DATE '2023-08-15' THEN amount END), 0) AS DECIMAL(38,2)) AS ly_qtd
FROM income_statement
WHERE category IS NOT NULL AND (statement_date BETWEEN DATE '2024-01-01' AND DATE '2024-08-15' OR statement_date BETWEEN DATE '2023-01-01' AND DATE '2023-08-15')
GROUP BY 1, 2, 3
"""

SHEET_LISTING_SQL = """
SELECT DISTINCT source_file, sheet_idx, sheet FROM statement_cells
"""

WORKBOOK_TABLE_SQL = """
WITH s AS (SELECT * FROM statement_cells WHERE sheet_idx = 0),
h AS (SELECT source_file, min(row_idx) AS hrow FROM s GROUP BY 1),
n AS (SELECT s.source_file, col_idx,
             coalesce(text, CASE WHEN number = floor(number) AND abs(number) < 1e15 THEN CAST(CAST(number AS BIGINT) AS VARCHAR) ELSE CAST(number AS VARCHAR) END) AS name
      FROM s JOIN h ON s.source_file = h.source_file AND s.row_idx = h.hrow)
SELECT s.source_file, s.row_idx, s.col_idx, coalesce(n.name, 'Unnamed: ' || CAST(s.col_idx AS VARCHAR)) AS column_name, s.text, s.number, s.cell_type
FROM s JOIN h ON s.source_file = h.source_file AND s.row_idx > h.hrow
LEFT JOIN n ON n.source_file = s.source_file AND n.col_idx = s.col_idx
"""
