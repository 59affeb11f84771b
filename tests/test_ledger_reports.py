"""Every ledger report job against its DuckDB statement of the same result."""

from __future__ import annotations

import pytest

from tests.conftest import assert_rows_match
from tillbook.plans import ledger_reports

PAIRS = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(ledger_reports)
    if name.endswith("_SQL") and hasattr(ledger_reports, name[: -len("_SQL")].lower())
)


@pytest.mark.parametrize("job", PAIRS)
def test_job_matches_sql(spark, sf_dir, job):
    df = getattr(ledger_reports, job)(spark, sf_dir)
    sql = getattr(ledger_reports, job.upper() + "_SQL")
    assert_rows_match(df, sf_dir, sql)


def test_every_report_runs_on_smallest_tables(spark, small_dir):
    for name in ("missing_profile", "amount_histogram", "calendar_correlation", "executive_summary",
                 "approx_store_quantiles", "approx_categorical_profile"):
        rows = getattr(ledger_reports, name)(spark, small_dir).collect()
        assert rows, name


def test_approximate_answers_stay_within_their_bounds(spark, sf_dir):
    from tests.conftest import duck_rows

    _, exact = duck_rows(sf_dir, """SELECT 'category', count(DISTINCT category) FROM ledger_entries
        UNION ALL SELECT 'subcategory', count(DISTINCT subcategory) FROM ledger_entries
        UNION ALL SELECT 'description', count(DISTINCT description) FROM ledger_entries
        UNION ALL SELECT 'store_location', count(DISTINCT store_location) FROM ledger_entries
        UNION ALL SELECT 'payment_method', count(DISTINCT payment_method) FROM ledger_entries""")
    est = {r["column_name"]: r["approx_distinct"] for r in ledger_reports.approx_categorical_profile(spark, sf_dir).collect()}
    for col, n in exact:
        assert abs(est[col] - n) <= 0.05 * n, (col, est[col], n)

    _, amounts = duck_rows(sf_dir, "SELECT store_location, amount FROM ledger_entries WHERE store_location IS NOT NULL")
    by_store = {}
    for s, a in amounts:
        by_store.setdefault(s, []).append(a)
    for r in ledger_reports.approx_store_quantiles(spark, sf_dir).collect():
        vals = sorted(by_store[r["store_location"]])
        n = len(vals)
        below = sum(1 for v in vals if v < r["value"])
        at_most = sum(1 for v in vals if v <= r["value"])
        target = r["q"] * n
        assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1, (r, n)


@pytest.mark.parametrize("job", ["numeric_profile", "box_summary", "ecdf", "outlier_summary", "period_comparison"])
def test_exact_quantiles_read_the_ledger_once(spark, small_dir, job):
    df = getattr(ledger_reports, job)(spark, small_dir)
    df.collect()
    final_plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan parquet") == 1
