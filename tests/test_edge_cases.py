"""Small made-up ledgers for the edge cases: end-day times, empty and tiny tables, constant series."""

from __future__ import annotations

import datetime as dt
import decimal

from tillbook.operators import filters, metrics, series
from tillbook.sources.tables import LEDGER_SCHEMA_DDL


def _ledger(spark, rows):
    # Made-up ledger rows: (id, date, amount, category, store).
    full = [(i, d, decimal.Decimal(a), c, None, None, s, None, None, None) for i, d, a, c, s in rows]
    return spark.createDataFrame(full, LEDGER_SCHEMA_DDL)


def test_end_day_is_whole_and_periods_may_overlap(spark):
    df = _ledger(spark, [
        (1, dt.datetime(2023, 5, 31, 12, 0), "10.00", "Fuel", "A"),
        (2, dt.datetime(2023, 6, 1, 0, 0), "20.00", "Fuel", "A"),
        (3, dt.datetime(2023, 3, 1, 0, 0), "5.00", "Fuel", "A"),
    ])
    assert sorted(r["id"] for r in filters.date_range(df, "2023-03-01", "2023-05-31").collect()) == [1, 3]
    cmp = {r["measure"]: r for r in metrics.period_comparison(df, ("2023-03-01", "2023-05-31"), ("2023-05-31", "2023-06-30")).collect()}
    assert cmp["count"]["period1"] == 2 and cmp["count"]["period2"] == 2
    assert cmp["total"]["period1"] == 15.0 and cmp["total"]["period2"] == 30.0
    assert cmp["total"]["change_pct"] == 100.0


def test_empty_and_tiny_ledgers(spark):
    empty = _ledger(spark, [])
    assert metrics.pnl_summary(empty, by=["store_location"]).count() == 0
    assert metrics.monthly_pnl(empty).count() == 0
    bounds = metrics.value_bounds(empty).collect()[0]
    assert all(bounds[c] is None for c in ("min_amount", "max_amount", "min_date", "max_date"))
    whole = metrics.pnl_summary(empty, by=[]).collect()[0]
    assert whole["transaction_count"] == 0 and whole["gross_margin"] == 0.0
    one = _ledger(spark, [(1, dt.datetime(2024, 1, 1), "-3.00", None, "A")])
    r = metrics.pnl_summary(one, by=[]).collect()[0]
    assert (float(r["total_revenue"]), float(r["total_expenses"]), r["gross_margin"]) == (0.0, 3.0, 0.0)
    trend = series.trend_linear(series.daily_points(one)).collect()[0]
    assert (trend["direction"], trend["slope"], trend["seasonal"]) == ("stable", 0.0, False)
    two = _ledger(spark, [(1, dt.datetime(2024, 1, 1), "1.00", "x", "A"), (2, dt.datetime(2024, 1, 2), "3.00", "x", "A")])
    assert series.forecast_linear(series.daily_points(two)).count() == 0
    assert series.trend_significance(series.daily_points(two)).count() == 0


def test_constant_series_is_stable_and_flags_nothing(spark):
    rows = [(i, dt.datetime(2024, 1, 1) + dt.timedelta(days=i), "50.00", "Fuel", "A") for i in range(40)]
    points = series.daily_points(_ledger(spark, rows))
    t = series.trend_linear(points).collect()[0]
    assert (t["direction"], t["strength"], t["r_squared"], t["prediction_accuracy"]) == ("stable", 0.0, 0.0, 0.0)
    assert not any(r["is_anomaly"] for r in series.anomalies_zscore(points).collect())
    assert all(r["anomaly_score"] == 0.0 for r in series.anomalies_zscore(points).collect())
    assert all(r["acf"] is None for r in series.autocorrelation(points).collect())
    ms = series.moving_stats(points, (7,)).collect()
    assert all(r["ma_7_std"] in (None, 0.0) for r in ms)


def test_growth_with_zero_and_negative_bases(spark):
    rows = [
        (1, dt.datetime(2024, 1, 5), "-5.00", "x", "A"),
        (2, dt.datetime(2024, 2, 5), "-10.00", "x", "A"),
        (3, dt.datetime(2024, 3, 5), "0.00", "x", "A"),
        (4, dt.datetime(2024, 5, 5), "7.00", "x", "A"),
    ]
    g = {r["period"]: r for r in metrics.monthly_growth(_ledger(spark, rows), by=["store_location"]).collect()}
    assert g["2024-01"]["amount_growth_rate"] is None
    assert g["2024-02"]["amount_growth_rate"] == 100.0
    assert g["2024-05"]["amount_growth_rate"] is None
    assert float(g["2024-05"]["cumulative_amount"]) == -8.0
