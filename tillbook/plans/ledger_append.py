"""Write batches of transactions to a stored ledger.

Every batch is a folder of its own, and a list written last says which batches the table consists of. So a write that
stops midway changes nothing, and replacing the table takes nothing away from those who still read it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.sinks import conform_ledger
from tillbook.sources.tables import LEDGER_COLUMNS, LEDGER_SCHEMA_DDL, read_runs

MODES = ("append", "replace", "fail")


def _batches(spark: SparkSession, root: str) -> tuple[int, list[str]]:
    """The newest version's number and batches; 0 and none where there is no table yet."""
    lists = read_runs(spark, f"{root}/versions", "batch STRING, version INT")
    newest = lists.groupBy("version").agg(F.collect_list("batch").alias("batches")).orderBy(F.desc("version")).first()
    return (newest.version, newest.batches) if newest else (0, [])


def stored_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger stored under ``root``; empty if there is none."""
    _, batches = _batches(spark, root)
    if not batches:
        return spark.createDataFrame([], LEDGER_SCHEMA_DDL)
    return spark.read.schema(LEDGER_SCHEMA_DDL).parquet(*[f"{root}/batches/{batch}" for batch in batches])


def _fault(batch: DataFrame, mode: str, exists: bool) -> str | None:
    """Why a batch is refused."""
    if mode == "fail" and exists:
        return "the table exists"
    if unknown := sorted(set(batch.columns) - set(LEDGER_COLUMNS[1:])):
        return f"unknown columns: {', '.join(unknown)}"
    for column in ("date", "amount"):
        if column not in batch.columns or batch.where(F.col(column).isNull()).take(1):
            return f"{column} is missing"
    return None


def write_batch(spark: SparkSession, batch: DataFrame, root: str, mode: str = "append", now: dt.datetime | None = None) -> DataFrame:
    """Write a batch to the ledger under ``root`` and report the outcome in one row.

    ``append`` adds it, ``replace`` leaves only it, and ``fail`` writes only where there is no table yet. Columns go by
    name; those left out are NULL. Rows get new ids, and ``now`` as their load time. A batch with an unknown column, or
    without a date or an amount somewhere, is refused whole.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; use one of {MODES}")
    version, batches = _batches(spark, root)
    before = stored_ledger(spark, root).agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("id")).first()
    fault = _fault(batch, mode, version > 0)
    written = 0
    if not fault:
        name = uuid.uuid4().hex
        stamp = F.lit(now or dt.datetime.now().replace(microsecond=0)).cast("timestamp_ntz")
        new_id = F.lit((before.id or 0) + 1) + F.monotonically_increasing_id()
        rows = conform_ledger(batch).withColumns({"id": new_id, "created_at": stamp, "updated_at": stamp})
        rows.write.parquet(f"{root}/batches/{name}")
        written = spark.read.schema(LEDGER_SCHEMA_DDL).parquet(f"{root}/batches/{name}").count()
        current = [(b,) for b in ([*batches, name] if mode == "append" else [name])]
        spark.createDataFrame(current, "batch STRING").coalesce(1).write.mode("overwrite").parquet(f"{root}/versions/version={version + 1}")
    total = F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)")
    after = stored_ledger(spark, root).agg(F.count(F.lit(1)).alias("rows_after"), F.count_distinct("id").alias("distinct_ids"), total.alias("amount_after"))
    told = {"mode": mode, "succeeded": not fault, "fault": fault, "rows_before": before.n, "rows_written": written}
    kinds = {"fault": "string", "rows_before": "long", "rows_written": "long"}
    return after.select(*[F.lit(v).cast(kinds[k]).alias(k) if k in kinds else F.lit(v).alias(k) for k, v in told.items()], "rows_after", "distinct_ids", "amount_after")
