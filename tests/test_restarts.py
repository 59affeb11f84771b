"""Imports and streaming loads that stop midway, get late rows or odd lines end in the right rows."""

from __future__ import annotations

import datetime as dt
import shutil
from decimal import Decimal

import pytest

from tillbook.operators import series
from tillbook.plans import ledger_import
from tillbook.plans.statements import load_statements
from tillbook.sources.landing import landed_tables
from tillbook.sources.tables import read_runs, read_table
from tillbook.streaming.loads import stream_ledger_import, stream_statement_load, streamed_ledger, streamed_log

# Made-up deliveries for these tests.
FILES_DDL = "file_id long, path string, size_bytes long, modified_at timestamp_ntz, sha256 string, header array<string>"
LOG_DDL = "id long, filename string, file_hash string, import_date timestamp_ntz, rows_imported long, status string"
LINES_DDL = "file_id long, line_no int, fields array<string>"


def _deliveries(spark):
    files = spark.createDataFrame([(i, f"in/{i}.csv", 100, None, f"hash{i}", ["Date", "Amount"]) for i in (1, 2)], FILES_DDL)
    lines = [(i, n, ["2024-01-0%d" % n, f"{i}.{n}0"]) for i in (1, 2) for n in (1, 2, 3)]
    return files, spark.createDataFrame([*lines, (2, 4, ["2024-01-04"])], LINES_DDL), spark.createDataFrame([], LOG_DDL)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("stop_at", ["parquet", "csv", "log"])
def test_import_resumes_after_a_stop_at_each_write(spark, tmp_path, monkeypatch, stop_at):
    files, lines, log = _deliveries(spark)
    target = str(tmp_path / "target")

    def stopped(*_args, **_kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        if stop_at == "parquet":
            patch.setattr(ledger_import, "_with_ids", stopped)
        elif stop_at == "csv":
            patch.setattr(ledger_import, "_complete_run", stopped)
        else:
            patch.setattr(ledger_import, "_positive_hash", stopped)
        with pytest.raises(RuntimeError):
            ledger_import.import_ledger_files(spark, files, lines, log, target)
    ledger_import.import_ledger_files(spark, files, lines, log, target)
    ledger_import.import_ledger_files(spark, files, lines, log, target)
    ledger = read_runs(spark, f"{target}/ledger_entries", ledger_import.APPENDED_LEDGER_DDL)
    logged = read_runs(spark, f"{target}/import_log", ledger_import.RUN_LOG_DDL)
    assert sorted(r.id for r in ledger.collect()) == [1, 2, 3, 4, 5, 6]  # the short line has no amount
    assert sorted((r.filename, r.rows_imported) for r in logged.collect()) == [("1.csv", 3), ("2.csv", 3)]


def test_new_ids_follow_the_ledger_s(spark, tmp_path):
    files, lines, log = _deliveries(spark)
    ledger_import.import_ledger_files(spark, files, lines, log, str(tmp_path), ledger=spark.range(500, 510))
    ids = [r.id for r in read_runs(spark, f"{tmp_path}/ledger_entries", ledger_import.APPENDED_LEDGER_DDL).collect()]
    assert sorted(ids) == list(range(510, 516))


def test_stream_keeps_lines_that_arrive_late(spark, tmp_path):
    files, lines, log = _deliveries(spark)
    landing, target = str(tmp_path / "landing"), str(tmp_path / "stream")
    parts = ["file_id = 1 and line_no = 1", "file_id = 2", "file_id = 1 and line_no = 2"]
    for number, part in enumerate(parts):
        lines.where(part).coalesce(1).write.parquet(f"{landing}/part={number}")
    assert stream_ledger_import(spark, f"{landing}/*", files, log, target, 1).count() == 5
    lines.where("file_id = 1 and line_no = 3").coalesce(1).write.parquet(f"{landing}/part=9")
    streamed = stream_ledger_import(spark, f"{landing}/*", files, log, target, 1)
    assert _rows(streamed) == _rows(ledger_import.import_ledger_files(spark, files, lines, log, str(tmp_path / "batch")))
    stored = streamed_ledger(spark, target).collect()
    assert sorted((r.file_id, r.line_no) for r in stored) == [(i, n) for i in (1, 2) for n in (1, 2, 3)]
    assert len({r.id for r in stored}) == 6
    assert sorted((r.filename, r.rows_imported) for r in streamed_log(spark, target).collect()) == [("1.csv", 3), ("2.csv", 3)]


def test_a_write_that_was_partly_committed_does_not_count(spark, tmp_path):
    files, lines, log = _deliveries(spark)
    target = str(tmp_path / "target")
    # Made up: what a stop inside the commit leaves, some of a run's files in place and no marker.
    half = "import_run=half"
    ledger_import.import_ledger_files(spark, files, lines, log, str(tmp_path / "other"), run_id="half")
    shutil.copytree(f"{tmp_path}/other/ledger_entries/{half}", f"{target}/ledger_entries/{half}", ignore=shutil.ignore_patterns("*_SUCCESS*"))
    shutil.copytree(f"{tmp_path}/other/rejects", f"{target}/rejects")
    ledger_import.import_ledger_files(spark, files, lines, log, target)
    ledger = read_runs(spark, f"{target}/ledger_entries", ledger_import.APPENDED_LEDGER_DDL)
    logged = read_runs(spark, f"{target}/import_log", ledger_import.RUN_LOG_DDL)
    assert ledger.count() == 6 and ledger.where("import_run = 'half'").count() == 0 and logged.count() == 2


def test_statement_stream_does_not_depend_on_arrival_order(spark, small_dir, tmp_path):
    cells, stores, income = (read_table(spark, small_dir, n) for n in ("statement_cells", "store_map", "income_statement"))
    names = sorted(r[0] for r in cells.select("source_file").distinct().collect())
    landing, target = str(tmp_path / "cells"), str(tmp_path / "stream")
    half = len(names) // 2
    cells.where(cells.source_file.isin(names[half:])).coalesce(1).write.parquet(f"{landing}/part=1")
    stream_statement_load(spark, f"{landing}/*", stores, income, target, 1)
    cells.where(cells.source_file.isin(names[:half])).coalesce(1).write.parquet(f"{landing}/part=2")
    streamed = stream_statement_load(spark, f"{landing}/*", stores, income, target, 1)
    assert _rows(streamed) == _rows(load_statements(spark, cells, stores, income, str(tmp_path / "batch")))


def test_a_workbook_that_arrives_again_can_give_a_key_back(spark, small_dir, tmp_path):
    cells, stores, income = (read_table(spark, small_dir, n) for n in ("statement_cells", "store_map", "income_statement"))
    landing, target = str(tmp_path / "cells"), str(tmp_path / "stream")
    # Body rows arrive before the header rows, so that the first load reads less, or other accounts, than the last.
    parts = ["row_idx > 12 or row_idx < 6", "row_idx between 6 and 9", "row_idx between 10 and 12"]
    for number, part in enumerate(parts):
        cells.where(part).coalesce(1).write.parquet(f"{landing}/part={number}")
        streamed = stream_statement_load(spark, f"{landing}/*", stores, income, target, 1)
    assert _rows(streamed) == _rows(load_statements(spark, cells, stores, income, str(tmp_path / "batch")))
    assert _rows(stream_statement_load(spark, f"{landing}/*", stores, income, target, 1)) == _rows(streamed)


def test_landing_reader_takes_wide_files_odd_names_and_skips_oversized_ones(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "my 100% ledger.csv").write_text(",".join(f"h{i}" for i in range(100)) + "\n" + ",".join(map(str, range(100))) + "\n")
    (folder / "big.csv").write_text("a,b\n" + "1,2\n" * 1000)
    files, lines = landed_tables(spark, str(folder), max_bytes=2000)
    found = {r.path: r for r in files.collect()}
    wide = found["my 100% ledger.csv"]
    assert len(wide.header) == 100 and found["big.csv"].header == []
    assert [(r.file_id, r.fields[99]) for r in lines.collect()] == [(wide.file_id, "99")]


def test_a_constant_without_an_exact_binary_form_is_constant(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(150)]
    points = spark.createDataFrame([("flat", d, Decimal("100.10")) for d in days], "store_location string, day date, v decimal(18,2)")
    trend = series.trend_linear(points).first()
    assert (trend.r_squared, trend.seasonal, trend.direction) == (0.0, False, "stable")
    assert all(r.acf is None for r in series.autocorrelation(points).collect())
    near = spark.createDataFrame([("near", d, Decimal("100.10") + Decimal(n == 149) / 100) for n, d in enumerate(days)], points.schema)
    last = series.moving_stats(near).orderBy("day").collect()[-1]
    assert last.ma_30_std == pytest.approx(0.01 / 30**0.5, rel=1e-9)
