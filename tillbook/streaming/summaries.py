"""A summary table of monthly metrics, kept current as ledger rows arrive.

Each micro-batch leaves its partial sums per month and category, under its own number, so a batch that is replayed
after a failure replaces them. The summary is made of all partial sums: a row counts once, however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.calendar import month_label
from tillbook.session import new_run_dir
from tillbook.sources.tables import run_folders
from tillbook.streaming.loads import landing_glob, stage

SUMS_DDL = "period STRING, category STRING, revenue DECIMAL(38,2), expenses DECIMAL(38,2), total DECIMAL(38,2), amounts BIGINT, entries BIGINT"
SUMMARY_DDL = "metric_name STRING, metric_value DOUBLE, calculation_date DATE, category STRING, period STRING"


def _sums(rows: DataFrame) -> DataFrame:
    amount = F.col("amount")
    money = {"revenue": F.greatest(amount, F.lit(0)), "expenses": F.greatest(-amount, F.lit(0)), "total": amount}
    return rows.groupBy(month_label("date").alias("period"), "category").agg(
        *[F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)").alias(name) for name, value in money.items()],
        F.count("amount").alias("amounts"),
        F.count(F.lit(1)).alias("entries"),
    )


def summarise(sums: DataFrame) -> DataFrame:
    """The metrics of each month, in total (category NULL) and per category, from partial sums."""
    added = [F.sum(c).cast("double").alias(c) for c in ("revenue", "expenses", "total", "amounts", "entries")]
    whole = sums.groupBy("period").agg(*added).withColumn("category", F.lit(None).cast("string"))
    every = whole.unionByName(sums.where("category is not null").groupBy("period", "category").agg(*added))
    net = F.col("total")
    metrics = {
        "total_revenue": F.col("revenue"),
        "total_expenses": F.col("expenses"),
        "net_income": net,
        "gross_margin": F.when(F.col("revenue") > 0, 100 * net / F.col("revenue")).otherwise(0.0),
        "average_transaction": F.try_divide("total", "amounts"),
        "transaction_count": F.col("entries"),
    }
    listed = F.inline(F.array(*[F.struct(F.lit(name).alias("metric_name"), value.alias("metric_value")) for name, value in metrics.items()]))
    return every.select(listed, F.current_date().alias("calculation_date"), "category", "period")


def stream_summary(spark: SparkSession, ledger_path: str, target_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the ledger rows that have arrived, and write the summary anew; returns the current summary."""
    sums = stage(spark, ledger_path, target_dir, SUMS_DDL, max_files_per_trigger, _sums)
    versions = f"{target_dir}/summary"
    current = f"{versions}/version={len(run_folders(spark, versions)):08d}"
    summarise(sums).write.parquet(current)
    return spark.read.schema(SUMMARY_DDL).parquet(current)


def summary_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly metrics of the ledger, read as a stream into a fresh summary table."""
    return stream_summary(spark, landing_glob(data_dir, "ledger_entries"), new_run_dir(spark, "summary_stats_stream"))


SUMMARY_STATS_SQL = """
WITH r AS (SELECT *, strftime(date, '%Y-%m') AS period FROM ledger_entries),
u AS (SELECT period, NULL AS category, amount FROM r UNION ALL SELECT period, category, amount FROM r WHERE category IS NOT NULL),
s AS (SELECT period, category, CAST(sum(greatest(amount, 0)) AS DOUBLE) AS total_revenue, CAST(sum(greatest(-amount, 0)) AS DOUBLE) AS total_expenses,
        CAST(sum(amount) AS DOUBLE) AS net_income, CASE WHEN sum(greatest(amount, 0)) > 0 THEN 100 * CAST(sum(amount) AS DOUBLE) / CAST(sum(greatest(amount, 0)) AS DOUBLE) ELSE 0 END AS gross_margin,
        CAST(sum(amount) AS DOUBLE) / count(*) AS average_transaction, CAST(count(*) AS DOUBLE) AS transaction_count
      FROM u GROUP BY 1, 2)
SELECT metric_name, metric_value, category, period
FROM s UNPIVOT (metric_value FOR metric_name IN (total_revenue, total_expenses, net_income, gross_margin, average_transaction, transaction_count))
"""
