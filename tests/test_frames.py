"""Table-level cleaning steps on a small dirty table, and the conforming ledger writer."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillbook.operators import frames
from tillbook.sources import sinks

# A made-up dirty table: padded headers, an empty date, a zero amount, NULLs and a repeated row.
DIRTY = [
    ("2023-01-05", 120.5, "Fuel", "pump 4", "Harbor Point"),
    ("", 0.0, None, "adjustment", "Ash Hollow"),
    ("2023-01-06", -40.0, "Payroll", "", "Ash Hollow"),
    ("2023-01-07", 15.25, "Merchandise", "snacks", ""),
    ("2023-01-07", 15.25, "Merchandise", "snacks", ""),
    ("2023-01-08", None, "Fuel", "pump 2", "Harbor Point"),
]
SCHEMA = "`Date ` string, ` Amount  ` double, `Category` string, `Description` string, `Store Location` string"


def test_clean_names_and_collisions(spark):
    df = spark.createDataFrame(DIRTY, SCHEMA)
    assert frames.clean_column_names(df).columns == ["date", "amount", "category", "description", "store_location"]
    twins = spark.createDataFrame([(1, 2)], "`Amount` int, ` amount` int")
    assert frames.clean_column_names(twins).columns == ["amount", "amount_2"]


def test_duplicates_and_missing_values(spark):
    df = frames.clean_column_names(spark.createDataFrame(DIRTY, SCHEMA))
    assert frames.remove_duplicates(df).count() == 5
    first = frames.remove_duplicates(df, subset=["store_location"], order_by=["date"]).collect()
    assert sorted((r["store_location"], r["date"]) for r in first) == [("", "2023-01-07"), ("Ash Hollow", ""), ("Harbor Point", "2023-01-05")]
    assert frames.handle_missing(df, "drop").count() == 4
    mean = [r["amount"] for r in frames.handle_missing(df, "fill_mean").collect()]
    assert mean[-1] == pytest.approx((120.5 + 0.0 - 40.0 + 15.25 + 15.25) / 5)
    median = [r["amount"] for r in frames.handle_missing(df, "fill_median").collect()]
    assert median[-1] == pytest.approx(15.25)
    zero = frames.handle_missing(df, "fill_zero").collect()
    assert zero[-1]["amount"] == 0.0 and zero[1]["category"] == "0"
    with pytest.raises(ValueError):
        frames.handle_missing(df, "interpolate")


def test_quality_report(spark):
    df = frames.clean_column_names(spark.createDataFrame(DIRTY, SCHEMA))
    r = frames.quality_report(df).collect()[0]
    assert (r["rows"], r["columns"], r["null_cells"], r["duplicate_rows"]) == (6, 5, 2, 1)
    assert r["missing_required"] == []
    assert r["score"] == round(100 - 100 * (2 + 1 * 5) / 30, 2)
    empty = spark.createDataFrame([], "a string")
    assert frames.quality_report(empty).collect()[0]["score"] == 0.0


def test_write_ledger_conforms_and_refuses_missing_amounts(spark, tmp_path):
    ok = spark.createDataFrame([(dt.datetime(2024, 1, 2), "12.30", "Fuel")], "date timestamp_ntz, amount string, category string")
    path = str(tmp_path / "ledger")
    sinks.write_ledger(ok, path)
    back = spark.read.parquet(path)
    assert back.columns[:3] == ["id", "date", "amount"]
    assert str(back.collect()[0]["amount"]) == "12.30"
    bad = spark.createDataFrame([(dt.datetime(2024, 1, 2), None)], "date timestamp_ntz, amount string")
    with pytest.raises(Exception):
        sinks.write_ledger(bad, str(tmp_path / "bad"))
    with pytest.raises(ValueError):
        sinks.write_ledger(spark.createDataFrame([(1,)], "extra int"), str(tmp_path / "x"))


def test_stacking_and_pivot(spark):
    from tillbook.operators import metrics

    a = spark.createDataFrame([("2024-01", 1.0)], "period string, total double")
    b = spark.createDataFrame([("2024-02", 2.0)], "period string, total double")
    stacked = frames.stack_reports({"north": a, "south": b}).collect()
    assert [tuple(r) for r in stacked] == [("north", "2024-01", 1.0), ("south", "2024-02", 2.0)]
    wide = spark.createDataFrame([("x", 1, "p")], "a string, b int, extra string")
    narrow = spark.createDataFrame([(2, "y")], "b int, a string")
    rows = sorted(tuple(r) for r in frames.union_batches([wide, narrow]).collect())
    assert rows == [("x", 1, "p"), ("y", 2, None)]
    # Made-up sales by store and weekday; one pair is missing and must come back as 0.
    sales = spark.createDataFrame(
        [("A", "Mon", "10.00"), ("A", "Tue", "5.50"), ("B", "Mon", "1.25"), ("B", "Mon", "1.25"), (None, "Wed", "9.00")],
        "store string, wd string, amount string",
    ).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    got = {(r["store"], r["wd"]): float(r["total"]) for r in metrics.pivot_sum(sales, "store", "wd", "amount").collect()}
    assert got == {("A", "Mon"): 10.0, ("A", "Tue"): 5.5, ("A", "Wed"): 0.0, ("B", "Mon"): 2.5, ("B", "Tue"): 0.0, ("B", "Wed"): 0.0}


def test_unknown_columns_come_out_typed(spark):
    # A made-up export: every column is text, in the forms that tills write.
    rows = [("01/05/2024", "$1,200.00", "7", "Fuel", "2024-01-05"), ("2024-01-06", "(75.00)", "8", "N/A", "2024-01-06"), ("TBD", "12.5", "9", "Rent", "2024-01-07")]
    df = spark.createDataFrame([*rows, rows[0]], "`Opened Date` string, `Net $` string, `Time` string, Kind string, Seen string")
    named = frames.clean_column_names(df)
    assert frames.find_types(named) == {"opened_date": "date", "net_": "number", "time": "number", "kind": "text", "seen": "date"}
    table, report = frames.clean_table(df)
    assert [kind for _, kind in table.dtypes] == ["timestamp_ntz", "double", "double", "string", "timestamp_ntz"]
    assert [tuple(r) for r in table.collect()] == [(dt.datetime(2024, 1, 5), 1200.0, 7.0, "Fuel", dt.datetime(2024, 1, 5))]
    found = report.first()
    assert (found.rows, found.null_cells, found.duplicate_rows) == (4, 2, 1)
    assert frames.clean_table(df.limit(0))[0].count() == 0
