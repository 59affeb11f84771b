"""Maintenance jobs: rewrites against SQL, exact export round trips, inventory and ad-hoc SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import gzip

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_rows_match, duck_rows
from tillbook.operators.frames import remove_duplicates
from tillbook.plans import maintenance
from tillbook.sources import sinks
from tillbook.sources.tables import LEDGER_SCHEMA_DDL

PAIRS = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(maintenance)
    if name.endswith("_SQL") and hasattr(maintenance, name[: -len("_SQL")].lower())
)


@pytest.mark.parametrize("job", PAIRS)
def test_job_matches_sql(spark, sf_dir, job):
    df = getattr(maintenance, job)(spark, sf_dir)
    assert_rows_match(df, sf_dir, getattr(maintenance, job.upper() + "_SQL"))


def _awkward_rows():
    # Made-up ledger rows whose text exercises quoting, escaping and empty-versus-NULL.
    ts = dt.datetime(2024, 2, 29, 23, 59, 58, 123456)
    texts = ['a,b', 'say "hi"', "tab\there", "line\nbreak", "crème 東京 ✓", "", None, '""', "  padded  ", "\\back"]
    rows = []
    for i, t in enumerate(texts):
        rows.append((i, ts, decimal.Decimal("-1234.56") if i % 2 else decimal.Decimal("0.00"), t, t, t, t, t, ts, None))
    rows.append((99, ts, decimal.Decimal("1.00"), None, None, None, None, None, None, None))
    rows.append((99, ts, decimal.Decimal("1.00"), None, None, None, None, None, None, None))
    return rows


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_export_round_trip_is_exact(spark, tmp_path, fmt):
    df = spark.createDataFrame(_awkward_rows(), LEDGER_SCHEMA_DDL)
    path = str(tmp_path / fmt)
    if fmt == "csv":
        sinks.export_csv(df, path)
        back = sinks.read_csv_export(spark, path, df.schema)
    else:
        sinks.export_json(df, path)
        back = sinks.read_json_export(spark, path, df.schema)
    want = sorted((tuple(r) for r in df.collect()), key=repr)
    got = sorted((tuple(r) for r in back.collect()), key=repr)
    assert got == want


def test_csv_export_is_cut_into_small_files(spark, tmp_path):
    # One task reads a whole file, so its size must not grow with the table.
    df = spark.range(1050).select("id", F.concat(F.lit("line\nbreak "), "id").alias("text")).coalesce(1)
    sinks.export_csv(df, str(tmp_path / "csv"), file_rows=100)
    back = sinks.read_csv_export(spark, str(tmp_path / "csv"), df.schema)
    assert {r["n"] for r in back.groupBy("_metadata.file_path").agg(F.count("*").alias("n")).collect()} == {100, 50}
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_json_export_is_compressed_in_small_files(spark, tmp_path):
    df = spark.range(1050).select("id", F.concat(F.lit("line\nbreak "), "id").alias("text")).coalesce(1)
    sinks.export_json(df, str(tmp_path / "json"), file_rows=100)
    files = sorted((tmp_path / "json").glob("part-*"))
    counts = [len(gzip.decompress(f.read_bytes()).splitlines()) for f in files]
    assert sorted(counts) == [50] + [100] * 10
    assert sorted(map(tuple, sinks.read_json_export(spark, str(tmp_path / "json"), df.schema).collect())) == sorted(map(tuple, df.collect()))


def test_repeats_are_removed_without_sorting_the_input_as_it_lies(spark, tmp_path):
    rows = [(i, f"t{i % 7}", None if i % 2 else "x") for i in range(100)]
    df = spark.createDataFrame(rows, "id long, a string, b string").coalesce(1)
    plan = remove_duplicates(df, ["a", "b"], ["id"], 100)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan[plan.rindex("Exchange") :]
    result = sinks.drop_repeats(df, ["a", "b"], ["id"], str(tmp_path / "kept"))
    assert sorted(r["id"] for r in result.table.collect()) == list(range(14)) and result.changed_rows == 86


def test_delete_and_update_report_counts(spark, sf_dir, tmp_path):
    from tillbook.sources.tables import ledger

    src = ledger(spark, sf_dir)
    _, [(refunds,)] = duck_rows(sf_dir, "SELECT count(*) FROM ledger_entries WHERE category = 'Refunds'")
    deleted = sinks.delete_rows(src, maintenance.refund_predicate(), str(tmp_path / "del"))
    assert deleted.changed_rows == refunds
    assert deleted.table.count() == src.count() - refunds
    _, [(merch,)] = duck_rows(sf_dir, "SELECT count(*) FROM ledger_entries WHERE lower(trim(category)) = 'merchandise'")
    pred = F.lower(F.trim(F.col("category"))) == "merchandise"
    updated = sinks.update_rows(src, pred, {"subcategory": F.col("category"), "category": F.lit("Merchandise")}, str(tmp_path / "upd"))
    assert updated.changed_rows == merch


def test_table_stats_and_snapshot(spark, sf_dir):
    stats = {r["table_name"]: r for r in maintenance.table_stats(spark, sf_dir).collect()}
    _, [(n,)] = duck_rows(sf_dir, "SELECT count(*) FROM ledger_lines")
    assert stats["ledger_lines"]["row_count"] == n
    assert all(r["size_mb"] > 0 for r in stats.values())
    assert stats["ledger_entries"]["columns"][:3] == ["id", "date", "amount"]
    snap = maintenance.ledger_snapshot(spark, sf_dir).collect()[0]
    assert snap["consistent"] and snap["source_rows"] == snap["copied_rows"]


def test_sql_query_binds_parameters(spark, sf_dir):
    got = {(r["source"], r["store"]): r["n"] for r in maintenance.sql_query(spark, sf_dir).collect()}
    _, rows = duck_rows(
        sf_dir,
        "SELECT store_location, count(*) FROM ledger_entries WHERE date >= DATE '2024-01-01' AND date < DATE '2024-07-01' GROUP BY 1",
    )
    for store, n in rows:
        assert got[("ledger", store)] == n
    with pytest.raises(ValueError):
        sinks.run_select(spark, sf_dir, ["ledger_entries"], "DROP TABLE ledger_entries")
