"""Jobs without a SQL statement, recomputed with pandas and NumPy from their definitions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tests.conftest import duck_rows
from tillbook.plans import ledger_reports, ledger_series

STORE_POINTS = """SELECT store_location, CAST(date AS DATE) AS day, CAST(sum(amount) AS DOUBLE) AS v
FROM ledger_entries WHERE store_location IS NOT NULL AND store_location <> '' GROUP BY 1, 2 ORDER BY 1, 2"""

REVENUE_POINTS = """SELECT store_location, CAST(date AS DATE) AS day, CAST(sum(amount) AS DOUBLE) AS v
FROM ledger_entries WHERE store_location IS NOT NULL AND store_location <> '' AND amount > 0 GROUP BY 1, 2 ORDER BY 1, 2"""


def _frame(data_dir, sql):
    cols, rows = duck_rows(data_dir, sql)
    return pd.DataFrame(rows, columns=cols)


def _close(a, b, rel=1e-6, abs_tol=1e-6):
    if a is None or b is None or (isinstance(b, float) and math.isnan(b)):
        return a is None and (b is None or (isinstance(b, float) and math.isnan(b)))
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)


@pytest.fixture(scope="module")
def points(sf_dir):
    return _frame(sf_dir, STORE_POINTS)


def _scaled(g):
    first, last = g["day"].iloc[0], g["day"].iloc[-1]
    span = (last - first).days
    x = np.array([(d - first).days / span for d in g["day"]])
    return x, g["v"].to_numpy(), span


def test_trend_quadratic(spark, sf_dir, points):
    got = {r["store_location"]: r for r in ledger_series.trend_quadratic(spark, sf_dir).collect()}
    for store, g in points.groupby("store_location"):
        r = got[store]
        if len(g) < 3:
            assert r["direction"] == "stable" and r["slope"] == 0.0
            continue
        x, y, span = _scaled(g)
        c2, c1, c0 = np.polyfit(x, y, 2)
        fitted = c0 + c1 * x + c2 * x * x
        sigma = y.std()
        assert _close(r["slope"], c1, rel=1e-5, abs_tol=1e-4)
        ss_res = ((y - fitted) ** 2).sum()
        ss_tot = ((y - y.mean()) ** 2).sum()
        assert _close(r["r_squared"], 0.0 if ss_tot == 0 else 1 - ss_res / ss_tot, rel=1e-5, abs_tol=1e-6)
        want_dir = "stable" if abs(c1) < 0.1 * sigma else ("increasing" if c1 > 0 else "decreasing")
        assert r["direction"] == want_dir


def _t_two_sided(t, dof):
    # Numerical integral of Student's t density from |t| to a far bound, doubled.
    xs = np.linspace(abs(t), abs(t) + 200, 400001)
    c = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi)
    pdf = c * (1 + xs * xs / dof) ** (-(dof + 1) / 2)
    return float(2 * np.trapezoid(pdf, xs))


def test_trend_significance(spark, sf_dir, points):
    got = {r["store_location"]: r for r in ledger_series.trend_significance(spark, sf_dir).collect()}
    checked = 0
    for store, g in points.groupby("store_location"):
        if len(g) < 3:
            assert store not in got
            continue
        x, y, _ = _scaled(g)
        n = len(y)
        slope, intercept = np.polyfit(x, y, 1)
        ss_res = ((y - intercept - slope * x) ** 2).sum()
        se = math.sqrt(ss_res / (n - 2) / ((x - x.mean()) ** 2).sum())
        r = got[store]
        assert r["n"] == n
        assert _close(r["t_stat"], slope / se, rel=1e-5)
        if checked < 8:
            assert _close(r["p_value"], _t_two_sided(slope / se, n - 2), rel=1e-3, abs_tol=1e-6)
            checked += 1
        assert r["significant"] == (r["p_value"] < 0.05)


def test_forecasts(spark, sf_dir, points):
    fc = pd.DataFrame([r.asDict() for r in ledger_series.forecast_linear(spark, sf_dir).collect()])
    acc = {r["store_location"]: r for r in ledger_series.forecast_accuracy(spark, sf_dir).collect()}
    for store, g in list(points.groupby("store_location"))[:20]:
        if len(g) < 3:
            continue
        x, y, span = _scaled(g)
        slope, intercept = np.polyfit(x, y, 1)
        first, last = g["day"].iloc[0], g["day"].iloc[-1]
        mine = fc[fc["store_location"] == store].sort_values("day")
        assert len(mine) == 30 and mine["day"].iloc[0] == last + pd.Timedelta(days=1)
        want = [intercept + slope * ((last - first).days + k) / span for k in range(1, 31)]
        assert np.allclose(mine["v_forecast"].to_numpy(), want, rtol=1e-6, atol=1e-4)
        resid = y - (intercept + slope * x)
        a = acc[store]
        assert _close(a["mae"], np.abs(resid).mean(), rel=1e-5, abs_tol=1e-4)
        assert _close(a["rmse"], math.sqrt((resid**2).mean()), rel=1e-5, abs_tol=1e-4)
        assert _close(a["forecast_total"], sum(want), rel=1e-6, abs_tol=1e-3)


def test_decomposition_strength(spark, sf_dir):
    dec = pd.DataFrame([r.asDict() for r in ledger_series.seasonal_decomposition(spark, sf_dir).collect()])
    got = {r["store_location"]: r for r in ledger_series.decomposition_strength(spark, sf_dir).collect()}
    for store, g in list(dec.groupby("store_location"))[:20]:
        used = g[g["residual"].notna()]
        var_r = used["residual"].var(ddof=0)
        want_t = None if used["v"].var(ddof=0) == 0 else 1 - var_r / used["v"].var(ddof=0)
        detr = used["v"] - used["trend"]
        want_s = None if detr.var(ddof=0) == 0 else 1 - var_r / detr.var(ddof=0)
        r = got[store]
        assert _close(r["trend_strength"], want_t, rel=1e-6)
        assert _close(r["seasonal_strength"], want_s, rel=1e-6)
        seas = g.drop_duplicates("seasonal")["seasonal"]
        assert _close(r["seasonal_range"], seas.max() - seas.min(), rel=1e-6)


def test_risk_metrics(spark, sf_dir):
    rev = _frame(sf_dir, REVENUE_POINTS)
    got = {r["store_location"]: r for r in ledger_series.risk_metrics(spark, sf_dir).collect()}
    for store, g in rev.groupby("store_location"):
        v = g["v"].to_numpy()
        r = v[1:] / v[:-1] - 1
        if len(r) < 2:
            assert store not in got
            continue
        m = got[store]
        assert _close(m["daily_vol"], r.std(ddof=1), rel=1e-6)
        assert _close(m["var_95"], float(np.percentile(r, 5)), rel=1e-6, abs_tol=1e-9)
        index = v[1:] / v[0]
        peak = np.maximum.accumulate(index)
        assert _close(m["max_drawdown"], float(((index - peak) / peak).min()), rel=1e-6, abs_tol=1e-9)
        neg = r[r < 0]
        assert _close(m["downside_dev"], neg.std(ddof=1) if len(neg) >= 2 else None, rel=1e-6)
        assert _close(m["negative_share"], (r < 0).mean(), rel=1e-9)


def test_calendar_correlation_and_histogram(spark, sf_dir):
    df = _frame(sf_dir, """SELECT CAST(amount AS DOUBLE) AS amount, year(date) AS year, month(date) AS month,
        isodow(date) - 1 AS weekday, day(date) AS day, hour(date) AS hour FROM ledger_entries""").astype(float)
    got = {(r["x"], r["y"]): r for r in ledger_reports.calendar_correlation(spark, sf_dir).collect()}
    corr = df.corr()
    for (x, y), r in got.items():
        want = corr.loc[x, y]
        assert _close(r["r"], None if np.isnan(want) else float(want), rel=1e-6, abs_tol=1e-9)
    ranked = sorted((r for r in got.values() if r["rank_vs_amount"] is not None), key=lambda r: r["rank_vs_amount"])
    assert [r["y"] for r in ranked] == sorted(
        [c for c in df.columns if c != "amount"], key=lambda c: (-abs(corr.loc["amount", c]) if not np.isnan(corr.loc["amount", c]) else 1, c)
    )
    hist = {(r["series"], r["bin"]): r["count"] for r in ledger_reports.amount_histogram(spark, sf_dir).collect()}
    counts, _ = np.histogram(df["amount"], bins=50)
    assert [hist[("amount", b)] for b in range(1, 51)] == list(counts)
    pos = np.log10(df["amount"][df["amount"] > 0])
    counts, _ = np.histogram(pos, bins=50)
    assert sum(hist[("log10_amount", b)] for b in range(1, 51)) == len(pos)


def test_normal_vs_anomalous_and_missing_profile(spark, sf_dir, points):
    flagged = pd.DataFrame([r.asDict() for r in ledger_series.anomalies_iqr(spark, sf_dir).collect()])
    got = {r["store_location"]: r for r in ledger_series.normal_vs_anomalous(spark, sf_dir).collect()}
    for store, g in flagged.groupby("store_location"):
        a = g[g["is_anomaly"]]
        r = got[store]
        assert r["anomaly_count"] == len(a) and r["normal_count"] == len(g) - len(a)
        days = pd.to_datetime(a["day"]).dt.weekday
        assert r["weekday_counts"] == [int((days == i).sum()) for i in range(7)]
    cols, rows = duck_rows(sf_dir, "SELECT * FROM ledger_entries")
    frame = pd.DataFrame(rows, columns=cols)
    want = {c: int(frame[c].isna().sum()) for c in cols if frame[c].isna().any()}
    got = {r["column_name"]: r["null_count"] for r in ledger_reports.missing_profile(spark, sf_dir).collect()}
    assert got == want


def test_rolling_trend_correlation(spark, sf_dir, points):
    got = {(r["store_location"], r["day"]): r["corr"] for r in ledger_series.rolling_trend_correlation(spark, sf_dir).collect()}
    for store, g in list(points.groupby("store_location"))[:25]:
        v = g["v"].to_numpy()
        days = list(g["day"])
        for i, day in enumerate(days):
            want = None
            if len(v) >= 11 and i >= 6:
                window = v[i - 6 : i + 1]
                if window.std() > 0:
                    want = float(np.corrcoef(window, np.arange(7))[0, 1])
            assert _close(got[(store, day)], want, rel=1e-6, abs_tol=1e-9), (store, day)


def test_series_report_agrees_with_its_parts(spark, sf_dir):
    report = {r["store_location"]: r for r in ledger_series.series_report(spark, sf_dir).collect()}
    trend = {r["store_location"]: r for r in ledger_series.trend_linear(spark, sf_dir).collect()}
    flagged = pd.DataFrame([r.asDict() for r in ledger_series.anomalies_iqr(spark, sf_dir).collect()])
    acf = {r["store_location"]: r["strength"] for r in ledger_series.autocorrelation(spark, sf_dir).collect() if r["lag"] == 1}
    risk = {r["store_location"]: r["risk_level"] for r in ledger_series.risk_rating(spark, sf_dir).collect()}
    counts = flagged.groupby("store_location")["day"].count()
    assert set(report) == {s for s, n in counts.items() if n >= 3}
    for store, r in report.items():
        assert r["direction"] == trend[store]["direction"]
        assert _close(r["slope"], trend[store]["slope"], rel=1e-9)
        mine = flagged[(flagged["store_location"] == store) & flagged["is_anomaly"]]
        assert r["anomaly_count"] == len(mine)
        assert r["acf1_strength"] == acf.get(store)
        assert r["risk_level"] == risk.get(store)
