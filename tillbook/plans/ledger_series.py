"""Per-store daily-series jobs over the stored ledger.

Each job reduces the ledger to one point per store and day first, so every
later window and join works on a table bounded by stores x calendar days.
The ``*_SQL`` constants restate the window-based results in DuckDB's dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import long_series, metrics, series, spectral
from tillbook.session import ensure_checkpoint_dir, new_run_dir
from tillbook.sources.tables import ledger

STORE = "store_location"

_POINTS_SQL = """points AS (SELECT store_location, CAST(date AS DATE) AS day, CAST(sum(amount) AS DECIMAL(38,2)) AS v
     FROM ledger_entries WHERE store_location IS NOT NULL AND store_location <> '' GROUP BY 1, 2)"""

_REVENUE_SQL = """rev AS (SELECT store_location, CAST(date AS DATE) AS day, CAST(sum(amount) AS DECIMAL(38,2)) AS v
     FROM ledger_entries WHERE store_location IS NOT NULL AND store_location <> '' AND amount > 0 GROUP BY 1, 2),
ret AS (SELECT *, CASE WHEN lag(v) OVER (PARTITION BY store_location ORDER BY day) = 0 THEN NULL
                       ELSE CAST(v AS DOUBLE) / CAST(lag(v) OVER (PARTITION BY store_location ORDER BY day) AS DOUBLE) - 1 END AS returns FROM rev)"""


def _daily_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-store daily table, computed in one scan of the ledger and checkpointed.

    Jobs that combine several series results read this materialised table
    instead of scanning and aggregating the ledger once per part.  It holds at
    most stores x calendar days rows, and is written to the session's
    checkpoint folder.
    """
    ensure_checkpoint_dir(spark)
    return series.daily_book(ledger(spark, data_dir)).checkpoint(eager=True)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_points(ledger(spark, data_dir))


def _revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.revenue_points(ledger(spark, data_dir))


def calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store daily series with every calendar day between the store's first and last day."""
    return series.calendar_fill(ledger(spark, data_dir))


CALENDAR_FILL_SQL = """
WITH d AS (SELECT store_location, CAST(date AS DATE) AS day, sum(amount) AS t, count(*) AS c
           FROM ledger_entries WHERE store_location IS NOT NULL AND store_location <> '' GROUP BY 1, 2),
s AS (SELECT store_location, min(day) AS f, max(day) AS l FROM d GROUP BY 1),
g AS (SELECT store_location, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT g.store_location, g.day, CAST(coalesce(d.t, 0) AS DECIMAL(38,2)) AS total_amount, d.c AS transaction_count,
       CAST(d.t AS DOUBLE) / d.c AS avg_amount
FROM g LEFT JOIN d ON d.store_location = g.store_location AND d.day = g.day
"""


def growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and month: totals, growth against the previous month present, running totals."""
    return metrics.monthly_growth(ledger(spark, data_dir), by=[STORE])


GROWTH_SQL = """
WITH m AS (SELECT store_location, strftime(date, '%Y-%m') AS period, sum(amount) AS t, count(*) AS c, CAST(sum(amount) AS DOUBLE) / count(*) AS a
           FROM ledger_entries WHERE store_location IS NOT NULL AND store_location <> '' GROUP BY 1, 2)
SELECT store_location, period, CAST(t AS DECIMAL(38,2)) AS total_amount, c AS transaction_count, a AS average_amount,
       CASE WHEN lag(t) OVER w = 0 THEN NULL ELSE 100.0 * (CAST(t AS DOUBLE) / CAST(lag(t) OVER w AS DOUBLE) - 1) END AS amount_growth_rate,
       CASE WHEN lag(c) OVER w = 0 THEN NULL ELSE 100.0 * (CAST(c AS DOUBLE) / lag(c) OVER w - 1) END AS count_growth_rate,
       CASE WHEN lag(a) OVER w = 0 THEN NULL ELSE 100.0 * (a / lag(a) OVER w - 1) END AS average_growth_rate,
       CAST(sum(t) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_amount,
       sum(c) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_count
FROM m WINDOW w AS (PARTITION BY store_location ORDER BY period)
"""


def moving_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store daily series with trailing means and deviations over 7, 30 and 90 points."""
    return series.moving_stats(_points(spark, data_dir), (7, 30, 90))


MOVING_STATS_SQL = f"""
WITH {_POINTS_SQL},
p AS (SELECT *, count(*) OVER (PARTITION BY store_location) AS n FROM points)
SELECT store_location, day, v,
  CASE WHEN n >= 7 THEN avg(CAST(v AS DOUBLE)) OVER (PARTITION BY store_location ORDER BY day ROWS 6 PRECEDING) END AS ma_7,
  CASE WHEN n >= 7 THEN stddev_samp(CAST(v AS DOUBLE)) OVER (PARTITION BY store_location ORDER BY day ROWS 6 PRECEDING) END AS ma_7_std,
  CASE WHEN n >= 30 THEN avg(CAST(v AS DOUBLE)) OVER (PARTITION BY store_location ORDER BY day ROWS 29 PRECEDING) END AS ma_30,
  CASE WHEN n >= 30 THEN stddev_samp(CAST(v AS DOUBLE)) OVER (PARTITION BY store_location ORDER BY day ROWS 29 PRECEDING) END AS ma_30_std,
  CASE WHEN n >= 90 THEN avg(CAST(v AS DOUBLE)) OVER (PARTITION BY store_location ORDER BY day ROWS 89 PRECEDING) END AS ma_90,
  CASE WHEN n >= 90 THEN stddev_samp(CAST(v AS DOUBLE)) OVER (PARTITION BY store_location ORDER BY day ROWS 89 PRECEDING) END AS ma_90_std
FROM p
"""


def transaction_moving_stats(spark: SparkSession, data_dir: str, block_rows: int = long_series.BLOCK_ROWS) -> DataFrame:
    """Trailing means, deviations and volatility over the single transactions of the whole ledger, by date and id."""
    rows = ledger(spark, data_dir).select("id", "date", "amount")
    target = new_run_dir(spark, "transaction_moving_stats")
    blocks = max(spark.sparkContext.defaultParallelism, 1 + rows.count() // block_rows)
    long_series.in_blocks(rows, ["date", "id"], blocks).write.parquet(f"{target}/blocks")
    return long_series.with_running_mean(long_series.moving_stats(spark.read.parquet(f"{target}/blocks"), ["date", "id"], "amount"))


TRANSACTION_MOVING_STATS_SQL = """
WITH r AS (SELECT id, date, amount, CAST(amount AS DOUBLE) AS v, CAST(lag(amount) OVER (ORDER BY date, id) AS DOUBLE) AS p, count(*) OVER () AS n FROM ledger_entries),
m AS (SELECT *, CASE WHEN p <> 0 THEN v / p - 1 END AS returns,
  CAST(sum(amount) OVER (ORDER BY date, id ROWS 6 PRECEDING) AS DOUBLE) / count(*) OVER (ORDER BY date, id ROWS 6 PRECEDING) AS m7,
  stddev_samp(v) OVER (ORDER BY date, id ROWS 6 PRECEDING) AS s7,
  CAST(sum(amount) OVER (ORDER BY date, id ROWS 29 PRECEDING) AS DOUBLE) / count(*) OVER (ORDER BY date, id ROWS 29 PRECEDING) AS m30,
  stddev_samp(v) OVER (ORDER BY date, id ROWS 29 PRECEDING) AS s30,
  CAST(sum(amount) OVER (ORDER BY date, id ROWS 89 PRECEDING) AS DOUBLE) / count(*) OVER (ORDER BY date, id ROWS 89 PRECEDING) AS m90,
  stddev_samp(v) OVER (ORDER BY date, id ROWS 89 PRECEDING) AS s90 FROM r),
t AS (SELECT *, stddev_samp(returns) OVER (ORDER BY date, id ROWS 29 PRECEDING) AS volatility, var_samp(returns) OVER (ORDER BY date, id ROWS 29 PRECEDING) AS variance FROM m)
SELECT id, date, amount, CASE WHEN n >= 7 THEN m7 END AS ma_7, CASE WHEN n >= 7 THEN s7 END AS ma_7_std, CASE WHEN n >= 30 THEN m30 END AS ma_30,
  CASE WHEN n >= 30 THEN s30 END AS ma_30_std, CASE WHEN n >= 90 THEN m90 END AS ma_90, CASE WHEN n >= 90 THEN s90 END AS ma_90_std,
  returns, volatility, variance, avg(volatility) OVER (ORDER BY date, id ROWS UNBOUNDED PRECEDING) AS avg_volatility FROM t
"""


def moving_average_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store daily series with 7-, 14- and 30-point means where the window is full."""
    return series.moving_average_full(_points(spark, data_dir), (7, 14, 30))


MOVING_AVERAGE_FULL_SQL = f"""
WITH {_POINTS_SQL}
SELECT store_location, day, v,
  CASE WHEN count(*) OVER (PARTITION BY store_location ORDER BY day ROWS 6 PRECEDING) = 7 THEN avg(CAST(v AS DOUBLE)) OVER (PARTITION BY store_location ORDER BY day ROWS 6 PRECEDING) END AS ma_7,
  CASE WHEN count(*) OVER (PARTITION BY store_location ORDER BY day ROWS 13 PRECEDING) = 14 THEN avg(CAST(v AS DOUBLE)) OVER (PARTITION BY store_location ORDER BY day ROWS 13 PRECEDING) END AS ma_14,
  CASE WHEN count(*) OVER (PARTITION BY store_location ORDER BY day ROWS 29 PRECEDING) = 30 THEN avg(CAST(v AS DOUBLE)) OVER (PARTITION BY store_location ORDER BY day ROWS 29 PRECEDING) END AS ma_30
FROM points
"""


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store daily revenue returns with 30-point rolling volatility, variance and their running mean."""
    return series.volatility(_revenue(spark, data_dir), 30)


VOLATILITY_SQL = f"""
WITH {_REVENUE_SQL},
v AS (SELECT store_location, day, v, returns,
             stddev_samp(returns) OVER (PARTITION BY store_location ORDER BY day ROWS 29 PRECEDING) AS volatility,
             var_samp(returns) OVER (PARTITION BY store_location ORDER BY day ROWS 29 PRECEDING) AS variance FROM ret)
SELECT *, avg(volatility) OVER (PARTITION BY store_location ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS avg_volatility FROM v
"""


def rolling_volatility_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store 7-point deviation of daily revenue returns over full windows."""
    return series.rolling_volatility_full(_revenue(spark, data_dir), 7)


ROLLING_VOLATILITY_FULL_SQL = f"""
WITH {_REVENUE_SQL}
SELECT store_location, day, returns,
  CASE WHEN count(returns) OVER (PARTITION BY store_location ORDER BY day ROWS 6 PRECEDING) = 7
       THEN stddev_samp(returns) OVER (PARTITION BY store_location ORDER BY day ROWS 6 PRECEDING) END AS vol_7
FROM ret
"""


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store drawdown of daily revenue from its running peak."""
    return series.drawdown(_revenue(spark, data_dir))


DRAWDOWN_SQL = f"""
WITH {_REVENUE_SQL},
i AS (SELECT store_location, day, row_number() OVER (PARTITION BY store_location ORDER BY day) AS pos,
             CAST(v AS DOUBLE) / CAST(first_value(v) OVER (PARTITION BY store_location ORDER BY day) AS DOUBLE) AS idx FROM rev),
k AS (SELECT store_location, day, idx, max(idx) OVER (PARTITION BY store_location ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
      FROM i WHERE pos >= 2)
SELECT store_location, day, idx AS "index", peak, (idx - peak) / peak AS drawdown FROM k
"""


def rolling_trend_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store 7-point correlation of the daily total with time."""
    return series.rolling_trend_correlation(_points(spark, data_dir), 7, 11)


def anomalies_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store day with its interquartile anomaly flag and score."""
    return series.anomalies_iqr(_points(spark, data_dir))


ANOMALIES_IQR_SQL = f"""
WITH {_POINTS_SQL},
q AS (SELECT store_location, quantile_cont(CAST(v AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(v AS DOUBLE), 0.75) AS q3 FROM points GROUP BY 1),
j AS (SELECT p.*, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi, q3 - q1 AS iqr FROM points p JOIN q USING (store_location))
SELECT store_location, day, v, CAST(v AS DOUBLE) < lo OR CAST(v AS DOUBLE) > hi AS is_anomaly,
       CASE WHEN CAST(v AS DOUBLE) < lo THEN CASE WHEN iqr = 0 THEN NULL ELSE (lo - CAST(v AS DOUBLE)) / iqr END
            WHEN CAST(v AS DOUBLE) > hi THEN CASE WHEN iqr = 0 THEN NULL ELSE (CAST(v AS DOUBLE) - hi) / iqr END
            ELSE 0.0 END AS anomaly_score
FROM j
"""


def anomalies_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store day with its z-score anomaly flag and score."""
    return series.anomalies_zscore(_points(spark, data_dir))


ANOMALIES_ZSCORE_SQL = f"""
WITH {_POINTS_SQL},
s AS (SELECT store_location, avg(CAST(v AS DOUBLE)) AS m, stddev_samp(CAST(v AS DOUBLE)) AS s FROM points GROUP BY 1),
j AS (SELECT p.*, CASE WHEN s IS NULL OR s = 0 THEN 0.0 ELSE abs(CAST(v AS DOUBLE) - m) / s END AS score, s FROM points p JOIN s USING (store_location))
SELECT store_location, day, v, coalesce(s <> 0 AND score > 1.5, false) AS is_anomaly, score AS anomaly_score FROM j
"""


def normal_vs_anomalous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: normal against anomalous days, with anomaly counts by weekday."""
    return series.normal_vs_anomalous(series.anomalies_iqr(_points(spark, data_dir)))


def trend_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: least-squares line on scaled time, its direction, strength and fit."""
    return series.trend_linear(_points(spark, data_dir))


def trend_quadratic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: least-squares quadratic, classified by its gradient at the start."""
    return series.trend_quadratic(_points(spark, data_dir))


def seasonality_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: whether monthly means vary enough to call the series seasonal."""
    return series.seasonality_flag(_points(spark, data_dir))


SEASONALITY_FLAG_SQL = f"""
WITH {_POINTS_SQL},
m AS (SELECT store_location, month(day) AS k, avg(CAST(v AS DOUBLE)) AS mean FROM points GROUP BY 1, 2),
a AS (SELECT store_location, CAST(count(*) AS INTEGER) AS months, var_samp(mean) AS vm FROM m GROUP BY 1),
b AS (SELECT store_location, var_samp(CAST(v AS DOUBLE)) AS vv FROM points GROUP BY 1)
SELECT store_location, months, coalesce(months >= 3 AND vm > 0.1 * vv, false) AS seasonal FROM a JOIN b USING (store_location)
"""


def forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: the fitted line extended 30 calendar days past the last day."""
    return series.forecast_linear(_points(spark, data_dir), 30)


def trend_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend direction and fit, mean monthly growth and mean revenue volatility per store."""
    book = _daily_book(spark, data_dir)
    trend = series.trend_linear(series.points_of(book)).select(STORE, "direction", "strength", "r_squared")
    growth_mean = metrics.monthly_growth(ledger(spark, data_dir), by=[STORE]).groupBy(STORE).agg(
        F.avg("amount_growth_rate").alias("mean_monthly_growth")
    )
    vol_mean = series.volatility(series.revenue_of(book), 30).groupBy(STORE).agg(
        F.avg("volatility").alias("mean_volatility")
    )
    return trend.join(growth_mean, STORE, "left").join(vol_mean, STORE, "left")


def trend_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: t-test of the linear slope with its two-sided p-value."""
    return series.trend_significance(_points(spark, data_dir))


def moving_average_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and window: latest moving average, its change, direction and deviation."""
    return series.moving_average_signal(_points(spark, data_dir), (7, 30, 90))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: in-sample error of the line and a 95% band and summary of its forecast."""
    return series.forecast_accuracy(_points(spark, data_dir), 30)


def trend_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: the daily history on its trend line, and the forecast days with their interval."""
    return series.trend_outlook(_daily_book(spark, data_dir))


TREND_OUTLOOK_SQL = """
WITH b AS (SELECT store_location, CAST(date AS DATE) AS day, CAST(sum(amount) AS DOUBLE) AS total_amount, CAST(count(*) AS DOUBLE) AS transaction_count
           FROM ledger_entries WHERE store_location IS NOT NULL AND store_location <> '' GROUP BY 1, 2),
p AS (SELECT *, date_diff('day', min(day) OVER (PARTITION BY store_location), day) AS x FROM b UNPIVOT (v FOR measure IN (total_amount, transaction_count))),
f AS (SELECT store_location, measure, count(*) AS n, max(day) AS last_day, max(x) AS last_x, regr_slope(v, x) AS slope, regr_intercept(v, x) AS start
      FROM p GROUP BY 1, 2 HAVING count(*) >= 3),
h AS (SELECT store_location, measure, day, v, start + slope * x AS expected FROM p JOIN f USING (store_location, measure)),
r AS (SELECT store_location, measure, sqrt(avg((v - expected) ** 2)) AS rmse FROM h GROUP BY 1, 2),
a AS (SELECT *, unnest(range(1, least(30, n // 4) + 1)) AS k FROM f JOIN r USING (store_location, measure) WHERE n >= 10 AND measure = 'total_amount')
SELECT store_location, measure, day, 'history' AS kind, v AS observed, expected, NULL AS lower, NULL AS upper FROM h
UNION ALL
SELECT store_location, measure, CAST(last_day + k * INTERVAL 1 DAY AS DATE), 'forecast', NULL, start + slope * (last_x + k),
       start + slope * (last_x + k) - 1.96 * rmse, start + slope * (last_x + k) + 1.96 * rmse FROM a
"""


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: weekly additive decomposition of the gap-filled daily series."""
    return series.seasonal_decomposition(series.calendar_fill(ledger(spark, data_dir)))


SEASONAL_DECOMPOSITION_SQL = """
WITH d AS (SELECT store_location, CAST(date AS DATE) AS day, sum(amount) AS t
           FROM ledger_entries WHERE store_location IS NOT NULL AND store_location <> '' GROUP BY 1, 2),
s AS (SELECT store_location, min(day) AS f, max(day) AS l FROM d GROUP BY 1 HAVING count(*) > 0 AND datediff('day', min(day), max(day)) + 1 >= 30),
g AS (SELECT store_location, f, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM s),
v AS (SELECT g.store_location, g.day, datediff('day', g.f, g.day) % 7 AS phase, CAST(coalesce(d.t, 0) AS DOUBLE) AS v
      FROM g LEFT JOIN d ON d.store_location = g.store_location AND d.day = g.day),
t AS (SELECT *, CASE WHEN count(*) OVER w = 7 THEN avg(v) OVER w END AS trend FROM v
      WINDOW w AS (PARTITION BY store_location ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
pm AS (SELECT store_location, phase, avg(v - trend) AS m FROM t GROUP BY 1, 2),
se AS (SELECT store_location, phase, m - avg(m) OVER (PARTITION BY store_location) AS seasonal FROM pm)
SELECT t.store_location, t.day, t.v, t.trend, se.seasonal, CASE WHEN t.trend IS NOT NULL THEN t.v - t.trend - se.seasonal END AS residual
FROM t JOIN se ON se.store_location = t.store_location AND se.phase = t.phase
"""


def decomposition_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: strength of trend and of weekly seasonality from the decomposition."""
    return series.decomposition_strength(series.seasonal_decomposition(series.calendar_fill(ledger(spark, data_dir))))


def risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: volatility, value at risk, maximum drawdown and downside deviation of daily revenue."""
    return series.risk_metrics(series.revenue_of(_daily_book(spark, data_dir)))


def risk_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: risk labels and warning flags from the revenue risk metrics."""
    return series.risk_rating(series.risk_metrics(series.revenue_of(_daily_book(spark, data_dir))))


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: autocorrelation of the daily series for lags up to twenty."""
    return series.autocorrelation(_points(spark, data_dir), 20)


AUTOCORRELATION_SQL = f"""
WITH {_POINTS_SQL},
c AS (SELECT store_location, day, CAST(v AS DOUBLE) - avg(CAST(v AS DOUBLE)) OVER (PARTITION BY store_location) AS c,
             count(*) OVER (PARTITION BY store_location) AS n,
             row_number() OVER (PARTITION BY store_location ORDER BY day) AS t FROM points),
l AS (SELECT store_location, CAST(unnest(range(0, 21)) AS INTEGER) AS lag FROM (SELECT DISTINCT store_location FROM c)),
s AS (SELECT a.store_location, l.lag, sum(a.c * b.c) AS num FROM c a JOIN l ON l.store_location = a.store_location AND l.lag <= a.n // 4
      JOIN c b ON b.store_location = a.store_location AND b.t = a.t - l.lag GROUP BY 1, 2),
r AS (SELECT s.store_location, s.lag, CASE WHEN z.num = 0 THEN NULL ELSE s.num / z.num END AS acf FROM s JOIN s z ON z.store_location = s.store_location AND z.lag = 0)
SELECT store_location, lag, acf, CASE WHEN abs(acf) > 0.3 THEN 'strong' WHEN abs(acf) > 0.1 THEN 'moderate' ELSE 'low' END AS strength FROM r
"""


def stationarity_adf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: augmented Dickey-Fuller test with the lag chosen by AIC."""
    return spectral.stationarity_adf(_points(spark, data_dir))


def periodicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: dominant cycles of the detrended daily series."""
    return spectral.periodicity(_points(spark, data_dir), 15)


def series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per store with at least 3 daily points, joining the series results."""
    book = _daily_book(spark, data_dir)
    points = series.points_of(book)
    revenue = series.revenue_of(book)
    span = points.groupBy(STORE).agg(
        F.count(F.lit(1)).alias("_n"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    ).where(F.col("_n") >= 3)
    trend = series.trend_linear(points).select(STORE, "direction", "slope")
    risk = series.risk_rating(series.risk_metrics(revenue)).select(STORE, "risk_level")
    flagged = series.anomalies_iqr(points)
    anomalies = flagged.groupBy(STORE).agg(
        F.count_if("is_anomaly").alias("anomaly_count"),
        F.max(F.when(F.col("is_anomaly"), F.col("v").cast("double"))).alias("largest_anomaly"),
    )
    forecast = series.forecast_accuracy(points, 30).select(STORE, "forecast_mean")
    adf = spectral.stationarity_adf(points).select(STORE, "stationary")
    acf1 = series.autocorrelation(points, 1).where(F.col("lag") == 1).select(STORE, F.col("strength").alias("acf1_strength"))
    out = span
    for part in (trend, risk, anomalies, forecast, adf, acf1):
        out = out.join(part, STORE, "left")
    return out.select(
        STORE, "direction", "slope", "risk_level", "anomaly_count", "largest_anomaly", "forecast_mean",
        "first_day", "last_day", "stationary", "acf1_strength",
    )
