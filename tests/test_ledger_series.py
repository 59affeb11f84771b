"""Daily-series jobs: window results against DuckDB, fits and tests against NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.conftest import assert_rows_match, duck_rows
from tillbook.plans import ledger_series

PAIRS = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(ledger_series)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(ledger_series, name[: -len("_SQL")].lower())
)


@pytest.mark.parametrize("job", PAIRS)
def test_job_matches_sql(spark, sf_dir, job):
    df = getattr(ledger_series, job)(spark, sf_dir)
    sql = getattr(ledger_series, job.upper() + "_SQL")
    assert_rows_match(df, sf_dir, sql)


POINTS = """SELECT store_location, CAST(date AS DATE) AS day, CAST(sum(amount) AS DOUBLE) AS v
FROM ledger_entries WHERE store_location IS NOT NULL AND store_location <> '' GROUP BY 1, 2 ORDER BY 1, 2"""


def _series(data_dir):
    _, rows = duck_rows(data_dir, POINTS)
    out = {}
    for store, day, v in rows:
        out.setdefault(store, []).append((day, v))
    return out


def test_trend_linear_matches_numpy(spark, sf_dir):
    got = {r["store_location"]: r for r in ledger_series.trend_linear(spark, sf_dir).collect()}
    for store, pts in _series(sf_dir).items():
        if len(pts) < 3:
            assert got[store]["direction"] == "stable"
            continue
        first, last = pts[0][0], pts[-1][0]
        span = (last - first).days
        x = np.array([(d - first).days / span for d, _ in pts])
        y = np.array([v for _, v in pts])
        slope, intercept = np.polyfit(x, y, 1)
        sigma = y.std()
        r = got[store]
        assert math.isclose(r["slope"], slope, rel_tol=1e-6, abs_tol=1e-6)
        mae = np.abs(y - (intercept + slope * x)).mean()
        want_acc = 0.0 if sigma == 0 else max(0.0, 1 - mae / sigma)
        assert math.isclose(r["prediction_accuracy"], want_acc, rel_tol=1e-6, abs_tol=1e-9)
        if abs(slope) < 0.1 * sigma:
            assert r["direction"] == "stable"
        else:
            assert r["direction"] == ("increasing" if slope > 0 else "decreasing")


def test_student_t_series_against_known_values(spark):
    from pyspark.sql import functions as F

    from tillbook.operators.series import student_t_two_sided

    # Two-sided critical values at p = 0.05 for 1, 2, 5, 10 and 30 degrees of freedom.
    cases = [(12.706, 1), (4.303, 2), (2.571, 5), (2.228, 10), (2.042, 30)]
    df = spark.createDataFrame(cases, "t double, dof int")
    rows = df.select(student_t_two_sided(F.col("t"), F.col("dof")).alias("p")).collect()
    for row in rows:
        assert abs(row["p"] - 0.05) < 1e-3


def test_decomposition_components_add_up(spark, sf_dir):
    rows = ledger_series.seasonal_decomposition(spark, sf_dir).where("residual IS NOT NULL").collect()
    assert rows
    for r in rows:
        assert math.isclose(r["trend"] + r["seasonal"] + r["residual"], r["v"], rel_tol=1e-9, abs_tol=1e-6)


def test_periodicity_matches_numpy_fft(spark, sf_dir):
    got = ledger_series.periodicity(spark, sf_dir).collect()
    series = _series(sf_dir)
    by_store = {}
    for r in got:
        by_store.setdefault(r["store_location"], set()).add(r["k"])
    for store, ks in list(by_store.items())[:5]:
        y = np.array([v for _, v in series[store]])
        u = y[6:] - np.convolve(y, np.ones(7) / 7, mode="valid")
        power = np.abs(np.fft.fft(u)[1 : len(u) // 2 + 1]) ** 2
        top = sorted(range(len(power)), key=lambda i: (-power[i], i))[:5]
        want = {i + 1 for i in top if 1 < len(u) / (i + 1) < len(u) / 2}
        assert ks == want


def test_every_series_job_runs(spark, small_dir):
    for name in ("rolling_trend_correlation", "normal_vs_anomalous", "trend_quadratic", "forecast_linear",
                 "trend_scorecard", "trend_significance", "moving_average_signal", "forecast_accuracy",
                 "decomposition_strength", "risk_metrics", "risk_rating", "stationarity_adf", "series_report"):
        df = getattr(ledger_series, name)(spark, small_dir)
        df.collect()


def test_moving_average_signal_matches_moving_stats(spark, sf_dir):
    stats = ledger_series.moving_stats(spark, sf_dir).collect()
    by_store = {}
    for r in stats:
        by_store.setdefault(r["store_location"], []).append(r)
    got = {(r["store_location"], r["window"]): r for r in ledger_series.moving_average_signal(spark, sf_dir).collect()}
    for store, rows in by_store.items():
        rows.sort(key=lambda r: r["day"])
        for n in (7, 30, 90):
            if len(rows) < n:
                assert (store, n) not in got
                continue
            r = got[(store, n)]
            assert math.isclose(r["current_ma"], rows[-1][f"ma_{n}"], rel_tol=1e-9)
            prev = rows[-2][f"ma_{n}"] if len(rows) > 1 else None
            assert (r["previous_ma"] is None) == (prev is None)
            if prev is not None:
                assert math.isclose(r["previous_ma"], prev, rel_tol=1e-9)
                want = "up" if rows[-1][f"ma_{n}"] > prev else "down" if rows[-1][f"ma_{n}"] < prev else "flat"
                assert r["ma_trend"] == want


def test_row_windows_are_not_stored(spark, small_dir, tmp_path):
    # The windows take several times the disk of the rows themselves.
    spark.conf.set("spark.tillbook.output.dir", str(tmp_path))
    try:
        ledger_series.transaction_moving_stats(spark, small_dir).count()
    finally:
        spark.conf.unset("spark.tillbook.output.dir")
    assert [p.name for p in tmp_path.glob("tillbook/transaction_moving_stats/*/*")] == ["blocks"]


@pytest.mark.parametrize("block_rows", [40, 700])
def test_row_windows_do_not_depend_on_blocks(spark, small_dir, block_rows):
    # Blocks of 40 rows are shorter than the longest window, so that one borrows from several.
    df = ledger_series.transaction_moving_stats(spark, small_dir, block_rows)
    assert_rows_match(df, small_dir, ledger_series.TRANSACTION_MOVING_STATS_SQL)
