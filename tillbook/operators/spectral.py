"""Per-store tests that need a small numeric solve: unit roots and dominant cycles.

Spark groups each store's daily series (at most one row per calendar day) and
hands it to a grouped-map pandas function.  The Python work per group is a
handful of least-squares fits or one FFT on at most a few thousand points.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STORE = "store_location"

# MacKinnon (1994) response-surface coefficients for the Dickey-Fuller tau
# statistic, regression with a constant and one variable: bounds, switch point,
# and the polynomial coefficients (constant term first) below and above it.
ADF_TAU_MAX = 2.74
ADF_TAU_MIN = -18.83
ADF_TAU_STAR = -1.61
ADF_SMALL_P = (2.1659, 1.4412, 0.038269)
ADF_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)


def _normal_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def mackinnon_p(tau: float) -> float:
    """Approximate p-value of the Dickey-Fuller statistic (constant, no trend)."""
    if tau > ADF_TAU_MAX:
        return 1.0
    if tau < ADF_TAU_MIN:
        return 0.0
    coefs = ADF_SMALL_P if tau <= ADF_TAU_STAR else ADF_LARGE_P
    return _normal_cdf(sum(c * tau**i for i, c in enumerate(coefs)))


def _ols(y: np.ndarray, x: np.ndarray):
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    return beta, float(resid @ resid)


def _design(v: np.ndarray, dv: np.ndarray, p: int, start: int):
    """Rows t = start .. len(dv)-1: dv[t] on 1, v[t], dv[t-1..t-p]."""
    rows = range(start, len(dv))
    y = dv[start:]
    cols = [np.ones(len(y)), v[start : len(dv)]]
    for j in range(1, p + 1):
        cols.append(dv[start - j : len(dv) - j])
    _ = rows
    return y, np.column_stack(cols)


def adf_test(values: np.ndarray):
    """Augmented Dickey-Fuller test with the lag chosen by AIC on a common sample.

    Returns (n, used_lag, tau, p_value) or None when the series is too short.
    """
    v = np.asarray(values, dtype=float)
    n = len(v)
    if n < 4:
        return None
    maxlag = int(math.floor(12.0 * (n / 100.0) ** 0.25))
    dv = np.diff(v)
    nobs = len(dv) - maxlag
    if nobs <= maxlag + 2:
        return None
    best_p, best_aic = 0, math.inf
    for p in range(maxlag + 1):
        y, x = _design(v, dv, p, maxlag)
        _, ssr = _ols(y, x)
        if ssr <= 0:
            aic = -math.inf
        else:
            aic = nobs * math.log(ssr / nobs) + 2 * x.shape[1]
        if aic < best_aic:
            best_p, best_aic = p, aic
    y, x = _design(v, dv, best_p, best_p)
    beta, ssr = _ols(y, x)
    dof = len(y) - x.shape[1]
    if dof <= 0 or ssr <= 0:
        return None
    sigma2 = ssr / dof
    cov = sigma2 * np.linalg.pinv(x.T @ x)
    se = math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else float("nan")
    tau = beta[1] / se
    if not math.isfinite(tau):
        return None
    return n, best_p, float(tau), mackinnon_p(float(tau))


ADF_SCHEMA = f"{STORE} string, n long, used_lag int, adf_stat double, p_value double, stationary boolean"


def _adf_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("day")
    res = adf_test(pdf["v"].to_numpy(dtype=float))
    cols = [STORE, "n", "used_lag", "adf_stat", "p_value", "stationary"]
    if res is None:
        return pd.DataFrame(columns=cols)
    n, lag, tau, p = res
    return pd.DataFrame([[pdf[STORE].iloc[0], n, lag, tau, p, p < 0.05]], columns=cols)


def stationarity_adf(points: DataFrame, store: str = STORE) -> DataFrame:
    """Augmented Dickey-Fuller test per store of the daily series."""
    series = points.select(F.col(store).alias(STORE), "day", F.col("v").cast("double").alias("v"))
    out = series.groupBy(STORE).applyInPandas(_adf_group, ADF_SCHEMA)
    return out.withColumnRenamed(STORE, store) if store != STORE else out


def dominant_cycles(values: np.ndarray, top: int = 5, smooth: int = 7):
    """Cycles of the series after removing its trailing ``smooth``-point mean.

    Returns (k, period, power) for the ``top`` strongest one-sided frequency
    bins (ties to smaller k) whose period N/k lies strictly between 1 and N/2.
    """
    v = np.asarray(values, dtype=float)
    if len(v) < smooth:
        return []
    kernel = np.ones(smooth) / smooth
    trailing = np.convolve(v, kernel, mode="valid")
    u = v[smooth - 1 :] - trailing
    n = len(u)
    half = n // 2
    if half < 1:
        return []
    spectrum = np.fft.fft(u)
    ks = np.arange(1, half + 1)
    power = np.abs(spectrum[1 : half + 1]) ** 2
    order = np.lexsort((ks, -power))[:top]
    out = []
    for i in order:
        k = int(ks[i])
        period = n / k
        if 1 < period < n / 2:
            out.append((k, float(period), float(power[i])))
    return out


PERIODICITY_SCHEMA = f"{STORE} string, k int, period double, power double"


def _cycles_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("day")
    rows = [(pdf[STORE].iloc[0], k, p, w) for k, p, w in dominant_cycles(pdf["v"].to_numpy(dtype=float))]
    return pd.DataFrame(rows, columns=[STORE, "k", "period", "power"])


def periodicity(points: DataFrame, min_points: int = 15, store: str = STORE) -> DataFrame:
    """Dominant cycles per store, for series with at least ``min_points`` points."""
    from pyspark.sql import Window

    n = F.count(F.lit(1)).over(Window.partitionBy(store))
    series = points.select(F.col(store).alias(STORE), "day", F.col("v").cast("double").alias("v"), n.alias("_n"))
    series = series.where(F.col("_n") >= min_points).drop("_n")
    out = series.groupBy(STORE).applyInPandas(_cycles_group, PERIODICITY_SCHEMA)
    return out.withColumnRenamed(STORE, store) if store != STORE else out
