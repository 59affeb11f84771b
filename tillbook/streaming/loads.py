"""Incremental loads on Structured Streaming: landed ledger lines and statement cells.

Each micro-batch is only staged, under ``stream/staged/batch=<id>`` with overwrite,
so a batch replayed after a failure replaces its own staging.  Once the source is
drained, the batch rules run over what has arrived:

* the ledger import takes every file that got lines since it was last imported,
  with all its lines.  A file that grows after its import is imported again and
  its new rows take the place of the old ones;
* the statement load takes the workbooks that got cells since the last load. The
  first workbook by name wins a key, whenever it arrives, so the winner of each key
  is stored and can be replaced.

A marker is written last and names the run whose rows count.  A stop before the
marker leads to the same load again under a new run, and a checkpoint folder under
the target keeps the position in the stream, so nothing is lost or repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.statements import STATEMENT_KEY, new_statement_rows, statement_facts, statement_rejects
from tillbook.plans.ledger_import import APPENDED_LEDGER_DDL, DECISIONS_DDL, RUN_LOG_DDL, import_ledger_files
from tillbook.sources.tables import read_runs, read_table, table_path

LINES_DDL = "file_id BIGINT, line_no INT, fields ARRAY<STRING>"
CELLS_DDL = (
    "source_file STRING, sheet_idx INT, sheet STRING, row_idx INT, col_idx INT, "
    "text STRING, number DOUBLE, cell_type STRING"
)


def stage(
    spark: SparkSession, path: str, target_dir: str, row_ddl: str, max_files: int | None, reduce: Callable[[DataFrame], DataFrame] = lambda batch: batch
) -> DataFrame:
    """Stage everything that has arrived since the last run; returns all staged rows with their batch.

    ``reduce`` makes of each batch what is staged of it, such as partial sums.
    """
    columns = [field.split(" ")[0] for field in row_ddl.split(", ")]
    staged = f"{target_dir}/stream/staged"

    def add(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).select(*columns).write.mode("overwrite").parquet(f"{staged}/batch={batch_id}")

    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = (
        reader.parquet(path)
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", f"{target_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_runs(spark, staged, f"{row_ddl}, batch BIGINT")


MARKER_DDL = "file_id BIGINT, last_batch BIGINT, import_run STRING, step STRING"


def _latest(spark: SparkSession, target_dir: str) -> DataFrame:
    """The newest marker of each file: how far it was read, and the run that holds its rows."""
    markers = read_runs(spark, f"{target_dir}/loaded", MARKER_DDL)
    newest = F.max_by(F.struct("last_batch", "import_run"), F.struct("last_batch", "step")).alias("m")
    return markers.groupBy("file_id").agg(newest).select("file_id", "m.*")


def streamed_ledger(spark: SparkSession, target_dir: str) -> DataFrame:
    """The ledger that :func:`stream_ledger_import` keeps in ``target_dir``, every row once.

    A file that grew has been imported several times; the rows of its last import count.
    """
    rows = read_runs(spark, f"{target_dir}/ledger_entries", APPENDED_LEDGER_DDL)
    return rows.join(_latest(spark, target_dir), ["file_id", "import_run"], "left_semi")


def streamed_log(spark: SparkSession, target_dir: str) -> DataFrame:
    """The import log of :func:`stream_ledger_import`, one row for each imported file."""
    imported = read_runs(spark, f"{target_dir}/rejects", DECISIONS_DDL).where("imported").withColumnRenamed("run", "import_run")
    counting = imported.join(_latest(spark, target_dir), ["file_id", "import_run"], "left_semi")
    log = read_runs(spark, f"{target_dir}/import_log", RUN_LOG_DDL)
    return log.join(counting.select(F.col("import_run").alias("run"), F.col("sha256").alias("file_hash")), ["run", "file_hash"], "left_semi").drop("run")


def stream_ledger_import(
    spark: SparkSession,
    lines_path: str,
    files: DataFrame,
    log: DataFrame,
    target_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Import landed lines as they arrive; returns every row that now counts in the target ledger."""
    staged = stage(spark, lines_path, target_dir, LINES_DDL, max_files_per_trigger)
    before = _latest(spark, target_dir)
    arrived = staged.groupBy("file_id").agg(F.max("batch").alias("arrived"))
    ready = arrived.join(before, "file_id", "left").where("last_batch is null or arrived > last_batch").select("file_id", "arrived").cache()
    if ready.take(1):
        run_id = uuid.uuid4().hex[:12]
        chosen = ready.select("file_id")
        lines = staged.join(chosen, "file_id", "left_semi").drop("batch")
        import_ledger_files(spark, files, lines, log, target_dir, decide_for=chosen, run_id=run_id, again=chosen)
        step = read_runs(spark, f"{target_dir}/loaded", MARKER_DDL).select("step").distinct().count()
        marker = ready.select("file_id", F.col("arrived").alias("last_batch"), F.lit(run_id).alias("import_run"))
        marker.write.mode("overwrite").parquet(f"{target_dir}/loaded/step={step:08d}")
    ready.unpersist()
    return streamed_ledger(spark, target_dir).select(
        "file_id", "date", "amount", "category", "subcategory", "description", "store_location", "payment_method"
    )


FACTS_DDL = (
    "source_file STRING, row_idx INT, pc_number STRING, statement_date DATE, category STRING, account STRING, amount DECIMAL(18,2), is_subtotal BOOLEAN"
)


def streamed_statements(spark: SparkSession, target_dir: str) -> DataFrame:
    """The rows that :func:`stream_statement_load` has added so far: of each key, the fact that holds it now."""
    winners = read_runs(spark, f"{target_dir}/winners", f"{FACTS_DDL}, step STRING")
    newest = winners.groupBy(*STATEMENT_KEY).agg(F.max_by(F.struct("source_file", "category", "amount"), "step").alias("fact"))
    return newest.where("fact.source_file is not null").select("pc_number", "statement_date", "fact.category", "account", "fact.amount")


def _new_winners(facts: DataFrame, books: DataFrame, winners: DataFrame, income: DataFrame, step: str) -> DataFrame:
    """The fact that holds each key touched by a step's workbooks, or a row without a fact where none does any more.

    A new fact takes a key from the stored winner if its workbook comes first by name.  Only where workbooks arrive again,
    with more cells, can a winner be gone; then all facts with their keys are looked at.
    """
    key = list(STATEMENT_KEY)
    fresh = books.where(F.col("step") == step).select("source_file").distinct()
    new = facts.where(F.col("step") == step)
    if books.where(F.col("step") < step).join(fresh, "source_file", "left_semi").isEmpty():
        keys = new.select(*key).distinct()
        held = winners.groupBy(*key).agg(F.max_by(F.struct("source_file", "row_idx", "category", "amount", "is_subtotal"), "step").alias("fact"))
        held = held.where("fact.source_file is not null").join(keys, key, "left_semi").select(*key, "fact.*")
        rivals = new.drop("step").unionByName(held)
    else:
        keys = facts.join(fresh, "source_file", "left_semi").select(*key).distinct()
        current = books.groupBy("source_file").agg(F.max("step").alias("step"))
        rivals = facts.join(current, ["source_file", "step"], "left_semi").join(keys, key, "left_semi").drop("step")
    return keys.join(new_statement_rows(rivals, income), key, "left").select(*[field.split(" ")[0] for field in FACTS_DDL.split(", ")])


def stream_statement_load(
    spark: SparkSession,
    cells_path: str,
    store_map: DataFrame,
    income: DataFrame,
    target_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load statement workbooks as their cells arrive; returns every row that the target now adds to ``income``.

    Only workbooks with new cells are read; what earlier ones gave is kept as facts and as the winner of each key.
    """
    staged = stage(spark, cells_path, target_dir, CELLS_DDL, max_files_per_trigger)
    done = read_runs(spark, f"{target_dir}/loaded", "last_batch BIGINT, step STRING").orderBy(F.desc("step")).first()
    newest = staged.agg(F.max("batch")).first()[0]
    if newest is not None and (done is None or newest > done.last_batch):
        step = f"{int(done.step) + 1 if done else 0:08d}"

        def keep(rows: DataFrame, name: str, ddl: str) -> DataFrame:
            """Write a table's part of this step, in place of what a stopped attempt left; returns all parts."""
            rows.write.mode("overwrite").parquet(f"{target_dir}/{name}/step={step}")
            return read_runs(spark, f"{target_dir}/{name}", f"{ddl}, step STRING").where(F.col("step") <= step)

        arrived = staged.where(F.col("batch") > (done.last_batch if done else -1)).select("source_file", "batch").distinct()
        books = keep(arrived, "workbooks", "source_file STRING, batch BIGINT")
        fresh = books.where(F.col("step") == step).select("source_file").distinct()
        batches = [r.batch for r in books.join(fresh, "source_file", "left_semi").select("batch").distinct().collect()]
        cells = staged.where(F.col("batch").isin(batches)).join(fresh, "source_file", "left_semi").drop("batch")
        facts = keep(statement_facts(cells, store_map), "facts", FACTS_DDL)
        keep(statement_rejects(cells, store_map, facts.where(F.col("step") == step)), "rejects", "source_file STRING, reason STRING")
        winners = read_runs(spark, f"{target_dir}/winners", f"{FACTS_DDL}, step STRING").where(F.col("step") < step)
        keep(_new_winners(facts, books, winners, income, step), "winners", FACTS_DDL)
        spark.createDataFrame([(newest,)], "last_batch BIGINT").write.mode("overwrite").parquet(f"{target_dir}/loaded/step={step}")
    return streamed_statements(spark, target_dir)


def landing_glob(data_dir: str, name: str) -> str:
    # A stream source watches a folder or a glob; the glob also covers a single-file table.
    return table_path(data_dir, name) + "*"


def ledger_stream_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger import as a stream over arriving lines, into a fresh target."""
    from tillbook.session import new_run_dir

    return stream_ledger_import(
        spark,
        landing_glob(data_dir, "ledger_lines"),
        read_table(spark, data_dir, "import_files"),
        read_table(spark, data_dir, "import_log"),
        new_run_dir(spark, "ledger_stream_import"),
    )


def statement_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statement load as a stream over arriving cells, into a fresh target."""
    from tillbook.session import new_run_dir

    return stream_statement_load(
        spark,
        landing_glob(data_dir, "statement_cells"),
        read_table(spark, data_dir, "store_map"),
        read_table(spark, data_dir, "income_statement"),
        new_run_dir(spark, "statement_stream_load"),
    )
