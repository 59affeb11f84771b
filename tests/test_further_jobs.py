"""Reconciliations, ledger repair and appends, named exports, the trend outlook and the streamed summary."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import numpy as np
import pytest

from tests.conftest import assert_rows_match, duck_rows
from tillbook import session
from tillbook.operators import cleaning
from tillbook.operators.spectral import adf_test
from tillbook.operators.statements import section_totals
from tillbook.plans import ledger_import, ledger_series, maintenance, statements
from tillbook.plans.ledger_append import stored_ledger, write_batch
from tillbook.sources.sinks import export_named_csv, read_named_csv
from tillbook.streaming import summaries


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (statements.statement_pnl, statements.STATEMENT_PNL_SQL),
        (statements.revenue_reconciliation, statements.REVENUE_RECONCILIATION_SQL),
        (ledger_series.trend_outlook, ledger_series.TREND_OUTLOOK_SQL),
        (maintenance.ledger_repair, maintenance.LEDGER_REPAIR_SQL),
    ],
)
def test_job_matches_sql(spark, sf_dir, job, sql):
    assert_rows_match(job(spark, sf_dir), sf_dir, sql)


def test_streamed_summary_matches_sql(spark, sf_dir):
    assert_rows_match(summaries.summary_stats_stream(spark, sf_dir).drop("calculation_date"), sf_dir, summaries.SUMMARY_STATS_SQL)


def test_late_rows_replace_summary_values(spark, tmp_path):
    source, target = str(tmp_path / "in"), str(tmp_path / "out")

    def arrive(*rows):
        spark.createDataFrame(rows, "date timestamp_ntz, amount decimal(18,2), category string").coalesce(1).write.mode("append").parquet(source)
        found = summaries.stream_summary(spark, source, target).where("metric_name = 'net_income'").collect()
        return sorted((r.period, r.category or "", r.metric_value) for r in found)

    may, june = dt.datetime(2024, 5, 3), dt.datetime(2024, 6, 3)
    assert arrive((may, Decimal("5.00"), "Fuel"), (may, Decimal("-2.00"), None)) == [("2024-05", "", 3.0), ("2024-05", "Fuel", 5.0)]
    late = arrive((june, Decimal("1.00"), None), (may, Decimal("4.00"), "Fuel"))
    assert late == [("2024-05", "", 7.0), ("2024-05", "Fuel", 9.0), ("2024-06", "", 1.0)]


def test_section_totals_of_a_workbook(spark):
    # A made-up workbook: five months, a section that ties out but for an error cell, and one without a total.
    months = [f"0{m}/28/23" for m in range(1, 6)]
    grid = {
        0: [None, "Income Statement"], 1: [None, None, *months, "05/28/23 Total"],
        2: [None, "Sales"], 3: [None, "Fuel", *[10.0] * 5, 50.0], 4: [None, " Snacks ", "$1,000.00", "#DIV/0!", "(2.50)"], 5: [None, None, 99.0],
        6: [None, "TOTAL SALES", 1010.0, 12.0, 7.5, 0.0], 7: [None, "Operating Expenses"], 8: [None, "Rent", 5.0],
    }
    cells = []
    for row, values in grid.items():
        for col, value in enumerate(values):
            if value is not None:
                kind = "number" if isinstance(value, float) else "error" if value.startswith("#") else "text"
                cells.append(("book.xlsx", 0, row, col, None if kind == "number" else value, value if kind == "number" else None, kind))
    frame = spark.createDataFrame(cells, "source_file string, sheet_idx int, row_idx int, col_idx int, text string, number double, cell_type string")
    found = sorted((r.statement_date.month, r.section_row, r.accounts_total, r.unreadable_cells, r.reported_total, r.difference) for r in section_totals(frame).collect())
    d = Decimal
    assert found == [
        (1, 2, d("1010.00"), 0, d("1010.00"), d("0.00")), (2, 2, d("10.00"), 1, d("12.00"), d("2.00")), (3, 2, d("7.50"), 0, d("7.50"), d("0.00")),
        (4, 2, d("10.00"), 0, d("0.00"), d("-10.00")), (5, 2, d("10.00"), 0, None, None),
    ]


def test_files_are_stacked_by_column_name(spark):
    # Made-up deliveries: two column orders, a short line, a line stored twice, and a file with an unknown column.
    files = spark.createDataFrame(
        [(1, "a.csv", ["Date", " AMOUNT "]), (2, "b.txt", ["Description", "amount", "date"]), (3, "c.csv", ["date", "amount", "Clerk"]), (4, "d.csv", [])],
        "file_id long, path string, header array<string>",
    )
    lines = [(1, 1, [" d1", ""]), (1, 1, [" d1", ""]), (1, 2, [" d1", ""]), (2, 1, ["text", "5"]), (3, 1, ["d", "1", "x"])]
    lines = spark.createDataFrame(lines, "file_id long, line_no int, fields array<string>")
    found = sorted((r.file_id, r.line_no, r.date, r.amount, r.description) for r in cleaning.stack_files(files, lines).collect())
    assert found == [(1, 1, " d1", "", None), (1, 2, " d1", "", None), (2, 1, None, "5", "text")]
    assert sorted((r.file_id, r.unknown_columns) for r in cleaning.unstackable_files(files).collect()) == [(3, ["clerk"]), (4, None)]


def test_batches_are_written_whole_or_not_at_all(spark, tmp_path):
    day = dt.datetime(2024, 1, 1)
    batch = spark.createDataFrame([(Decimal("2.00"), day), (Decimal("3.00"), day)], "amount decimal(18,2), date timestamp_ntz")
    root = str(tmp_path / "ledger")
    write = lambda rows, mode: write_batch(spark, rows, root, mode).first().asDict()
    first = write(batch, "fail")
    assert (first["succeeded"], first["rows_before"], first["rows_written"], first["rows_after"]) == (True, 0, 2, 2)
    assert write(batch, "append") | {"amount_after": None} == {
        "mode": "append", "succeeded": True, "fault": None, "rows_before": 2, "rows_written": 2, "rows_after": 4, "distinct_ids": 4, "amount_after": None
    }
    undated = batch.union(spark.createDataFrame([(Decimal("1.00"), None)], batch.schema))
    for rows, mode, fault in ((batch, "fail", "the table exists"), (batch.withColumnRenamed("amount", "sum"), "append", "unknown columns: sum"), (undated, "replace", "date is missing")):
        refused = write(rows, mode)
        assert (refused["succeeded"], refused["fault"], refused["rows_written"], refused["rows_after"]) == (False, fault, 0, 4)
    assert write(batch, "replace")["amount_after"] == Decimal("5.00")
    assert {r.created_at == r.updated_at for r in stored_ledger(spark, root).collect()} == {True}


def test_named_copies_read_back(spark, tmp_path):
    # Made-up texts that need quoting, and a file without rows.
    texts = ['a, "b"\nc', "", None, " padded é ", "back\\slash"]
    rows = spark.createDataFrame([(1, dt.datetime(2024, 3, 10, 2, 30), t) for t in texts], "file_id long, date timestamp_ntz, description string")
    files = spark.createDataFrame([(1, "cleaned_a+b c%20.csv"), (2, "cleaned_empty.csv")], "file_id long, csv_name string")
    path = str(tmp_path / "copies")
    export_named_csv(files, rows, ["date", "description"], path)
    found = read_named_csv(spark, path, "date TIMESTAMP_NTZ, description STRING").collect()
    assert sorted((r.description for r in found), key=repr) == sorted(texts, key=repr)
    assert {(r.file_id, r.csv_name, r.date) for r in found} == {(1, "cleaned_a+b c%20.csv", dt.datetime(2024, 3, 10, 2, 30))}
    assert (tmp_path / "copies/file_id=2/cleaned_empty.csv").read_text() == "date,description\n"


def test_cleaned_copies_hold_the_imported_rows(spark, small_dir):
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    copies = ledger_import.cleaned_export(spark, small_dir)
    assert rows(copies.drop("csv_name")) == rows(ledger_import.ledger_import(spark, small_dir))


def test_repaired_ledger_needs_no_second_repair(spark, sf_dir):
    _, [(repeats,)] = duck_rows(sf_dir, f"SELECT (SELECT count(*) FROM ledger_entries) - (SELECT count(*) FROM ({maintenance.LEDGER_REPAIR_SQL}))")
    assert repeats > 0


def test_a_cluster_needs_a_shared_folder():
    conf = {"spark.sql.warehouse.dir": "file:/home/me/spark-warehouse"}
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    cluster = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: conf.get(key, default)), sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_root(cluster)
    conf["spark.checkpoint.dir"] = "hdfs://host/checkpoints"
    assert session.shared_root(cluster) == "hdfs://host/checkpoints"


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_unit_root_statistic_matches_normal_equations(seed):
    rng = np.random.default_rng(seed)
    v = np.cumsum(rng.normal(size=150)) * 0.3 + rng.normal(size=150)
    step, most = np.diff(v), int(12 * 1.5**0.25)

    def regress(lags, first):
        x = np.array([[1.0, v[t], *(step[t - j] for j in range(1, lags + 1))] for t in range(first, len(step))])
        y = step[first:]
        inverse = np.linalg.inv(x.T @ x)
        beta = inverse @ x.T @ y
        rss = ((y - x @ beta) ** 2).sum()
        return len(y) * np.log(rss / len(y)) + 2 * x.shape[1], beta[1] / np.sqrt(inverse[1, 1] * rss / (len(y) - x.shape[1]))

    lag = min(range(most + 1), key=lambda p: regress(p, most)[0])
    _, used, statistic, _ = adf_test(v)
    assert used == lag
    assert statistic == pytest.approx(regress(lag, lag)[1], rel=1e-8)
