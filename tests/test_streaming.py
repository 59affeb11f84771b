"""Streaming loads end in the same rows as the batch loads, and restarts add nothing."""

from __future__ import annotations

from tillbook.plans.ledger_import import import_ledger_files
from tillbook.plans.statements import load_statements
from tillbook.sources.tables import read_table
from tillbook.streaming.loads import stream_ledger_import, stream_statement_load


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_import_equals_batch_import(spark, sf_dir, tmp_path):
    files = read_table(spark, sf_dir, "import_files")
    lines = read_table(spark, sf_dir, "ledger_lines")
    log = read_table(spark, sf_dir, "import_log")
    landing = str(tmp_path / "landing")
    # Three arrival files, each holding whole landed files, consumed one per micro-batch.
    lines.repartition(3, "file_id").write.parquet(landing)
    target = str(tmp_path / "stream")
    streamed = stream_ledger_import(spark, landing, files, log, target, max_files_per_trigger=1)
    batch = import_ledger_files(spark, files, lines, log, str(tmp_path / "batch"))
    assert _rows(streamed) == _rows(batch)
    again = stream_ledger_import(spark, landing, files, log, target, max_files_per_trigger=1)
    assert again.count() == streamed.count()


def test_stream_statement_load_equals_batch_load(spark, sf_dir, tmp_path):
    cells = read_table(spark, sf_dir, "statement_cells")
    stores = read_table(spark, sf_dir, "store_map")
    income = read_table(spark, sf_dir, "income_statement")
    landing = str(tmp_path / "cells")
    cells.repartition(3, "source_file").write.parquet(landing)
    target = str(tmp_path / "stream")
    streamed = stream_statement_load(spark, landing, stores, income, target, max_files_per_trigger=1)
    batch = load_statements(spark, cells, stores, income, str(tmp_path / "batch"))
    assert _rows(streamed) == _rows(batch)
    again = stream_statement_load(spark, landing, stores, income, target, max_files_per_trigger=1)
    assert again.count() == streamed.count()


def test_stream_import_waits_for_files_arriving_in_parts(spark, sf_dir, tmp_path):
    files = read_table(spark, sf_dir, "import_files")
    lines = read_table(spark, sf_dir, "ledger_lines")
    log = read_table(spark, sf_dir, "import_log")
    landing = str(tmp_path / "landing")
    # Every file's early lines land first and its later lines in a second delivery.
    lines.where("line_no <= 20").coalesce(1).write.parquet(f"{landing}/part=1")
    lines.where("line_no > 20").coalesce(1).write.parquet(f"{landing}/part=2")
    arrived = spark.read.parquet(landing).drop("part")
    assert arrived.count() == lines.count()
    streamed = stream_ledger_import(spark, landing, files, log, str(tmp_path / "stream"), max_files_per_trigger=1)
    batch = import_ledger_files(spark, files, lines, log, str(tmp_path / "batch"))
    assert _rows(streamed) == _rows(batch)
