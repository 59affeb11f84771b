"""Per-store daily series: gap filling, moving windows, trends, anomalies and risk.

Raw transactions are first reduced to one point per store and calendar day
with a partial aggregate.  A series then has at most one row per day of the
ledger's span, whatever the number of transactions, so every window below is
partitioned by store and bounded by the calendar.  Windows count points, not
calendar days; the gap-filled series of :func:`calendar_fill` gives day
windows where those are wanted.  The series key is one column (``store``);
several keys are combined into one column first (for example with
``concat_ws``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.calendar import day_of, weekday_number
from tillbook.functions.stats import money_sum, ratio
from tillbook.operators.metrics import known_stores

STORE = "store_location"


def _w(store: str = STORE) -> Window:
    return Window.partitionBy(store).orderBy("day")


def _last(n: int, store: str = STORE) -> Window:
    return _w(store).rowsBetween(-(n - 1), Window.currentRow)


def _running(store: str = STORE) -> Window:
    return _w(store).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _whole(store: str = STORE) -> Window:
    return Window.partitionBy(store)


def daily_points(ledger: DataFrame, store: str = STORE, date: str = "date", amount: str = "amount") -> DataFrame:
    """(store, day, v): v is the signed sum of a known store's rows on that calendar day."""
    return known_stores(ledger, store).groupBy(store, day_of(date).alias("day")).agg(money_sum(amount).alias("v"))


def revenue_points(ledger: DataFrame, store: str = STORE, date: str = "date", amount: str = "amount") -> DataFrame:
    """(store, day, v): v is the sum of positive amounts, on days that have one."""
    rows = known_stores(ledger, store).where(F.col(amount) > 0)
    return rows.groupBy(store, day_of(date).alias("day")).agg(money_sum(amount).alias("v"))


def daily_book(ledger: DataFrame, store: str = STORE, date: str = "date", amount: str = "amount") -> DataFrame:
    """Per known store and day, in one pass: ``v`` (signed sum), ``n`` (rows) and ``rv`` (sum of
    positive amounts, NULL on a day without one).  Both series below derive from it."""
    a = F.col(amount)
    return known_stores(ledger, store).groupBy(store, day_of(date).alias("day")).agg(
        money_sum(amount).alias("v"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(a > 0, a)).cast("decimal(38,2)").alias("rv"),
    )


def points_of(book: DataFrame, store: str = STORE) -> DataFrame:
    """The signed daily series (store, day, v) of a daily book."""
    return book.select(store, "day", "v")


def revenue_of(book: DataFrame, store: str = STORE) -> DataFrame:
    """The daily revenue series (store, day, v) of a daily book, days with revenue only."""
    return book.where(F.col("rv").isNotNull()).select(store, "day", F.col("rv").alias("v"))


def with_returns(points: DataFrame, store: str = STORE) -> DataFrame:
    """Adds r = v/previous v - 1 (NULL at the first point or on a zero base)."""
    prev = F.lag("v").over(_w(store))
    return points.withColumn("returns", ratio(F.col("v"), prev) - F.lit(1.0))


def calendar_fill(ledger: DataFrame, store: str = STORE, date: str = "date", amount: str = "amount") -> DataFrame:
    """Every calendar day between a store's first and last day; totals 0 on empty days."""
    daily = (
        known_stores(ledger, store)
        .groupBy(store, day_of(date).alias("day"))
        .agg(money_sum(amount).alias("total_amount"), F.count(F.lit(1)).alias("transaction_count"))
        .withColumn("avg_amount", ratio(F.col("total_amount"), F.col("transaction_count")))
    )
    spans = daily.groupBy(store).agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    days = spans.select(store, F.explode(F.sequence("_first", "_last")).alias("day"))
    return days.join(daily, [store, "day"], "left").select(
        store,
        "day",
        F.coalesce(F.col("total_amount"), F.lit(0).cast("decimal(38,2)")).alias("total_amount"),
        "transaction_count",
        "avg_amount",
    )


def _trailing(points: DataFrame, sizes: Sequence[int], store: str = STORE) -> DataFrame:
    """Adds, per N in ``sizes``, the count, sum and sum of squares of v over the last N points.

    Running totals of v and v^2 are exact decimals; a trailing window is the
    running total minus the total N points back, so each point costs O(1)
    whatever N is, and a constant series has exactly zero variance.
    """
    w = _w(store)
    run = _running(store)
    v = F.col("v")
    base = points.select(
        store,
        "day",
        "v",
        F.row_number().over(w).alias("_pos"),
        F.count(F.lit(1)).over(_whole(store)).alias("_n"),
        F.sum(v).over(run).alias("_s"),
        F.sum(v * v).over(run).alias("_q"),
    )
    cols = []
    for size in sizes:
        cols += [
            F.least(F.col("_pos"), F.lit(size)).alias(f"_k{size}"),
            (F.col("_s") - F.coalesce(F.lag("_s", size).over(w), F.lit(0))).alias(f"_s{size}"),
            (F.col("_q") - F.coalesce(F.lag("_q", size).over(w), F.lit(0))).alias(f"_q{size}"),
        ]
    return base.select("*", *cols)


def _trailing_mean(size: int) -> Column:
    return (F.col(f"_s{size}") / F.col(f"_k{size}")).cast("double")


def _trailing_std(size: int) -> Column:
    k = F.col(f"_k{size}")
    # The numerator is exact; only the division is done in floating point.
    exact = k * F.col(f"_q{size}") - F.col(f"_s{size}") * F.col(f"_s{size}")
    return F.when(k > 1, F.sqrt(exact.cast("double") / (k * (k - 1))))


def moving_stats(points: DataFrame, windows: Sequence[int] = (7, 30, 90), store: str = STORE) -> DataFrame:
    """Trailing means and sample deviations over N points, partial frames allowed.

    Both are NULL on every point of a series shorter than N, so the schema is stable.
    """
    t = _trailing(points, windows, store)
    cols = []
    for size in windows:
        long_enough = F.col("_n") >= size
        cols.append(F.when(long_enough, _trailing_mean(size)).alias(f"ma_{size}"))
        cols.append(F.when(long_enough, _trailing_std(size)).alias(f"ma_{size}_std"))
    return t.select(store, "day", "v", *cols)


def moving_average_full(points: DataFrame, windows: Sequence[int] = (7, 14, 30), store: str = STORE) -> DataFrame:
    """Trailing means over N points, NULL until the frame is full."""
    t = _trailing(points, windows, store)
    cols = [F.when(F.col(f"_k{size}") == size, _trailing_mean(size)).alias(f"ma_{size}") for size in windows]
    return t.select(store, "day", "v", *cols)


def volatility(revenue: DataFrame, window: int = 30, store: str = STORE) -> DataFrame:
    """Returns, rolling sample deviation and variance of returns, and the running mean deviation."""
    r = with_returns(revenue, store)
    frame = _last(window, store)
    rolled = r.select(
        store,
        "day",
        "v",
        "returns",
        F.stddev_samp("returns").over(frame).alias("volatility"),
        F.var_samp("returns").over(frame).alias("variance"),
    )
    return rolled.withColumn("avg_volatility", F.avg("volatility").over(_running(store)))


def rolling_volatility_full(revenue: DataFrame, window: int = 7, store: str = STORE) -> DataFrame:
    """Returns and their trailing sample deviation over full windows of ``window`` points."""
    r = with_returns(revenue, store)
    frame = _last(window, store)
    return r.select(
        store,
        "day",
        "returns",
        F.when(F.count("returns").over(frame) == window, F.stddev_samp("returns").over(frame)).alias(f"vol_{window}"),
    )


def drawdown(revenue: DataFrame, store: str = STORE) -> DataFrame:
    """Index v/first v, its running peak and the drawdown from it, from the second point on."""
    w = _w(store)
    indexed = revenue.select(
        store,
        "day",
        F.row_number().over(w).alias("_pos"),
        ratio(F.col("v"), F.first("v").over(_running(store))).alias("index"),
    ).where(F.col("_pos") >= 2)
    peak = F.max("index").over(_running(store))
    return indexed.select(store, "day", "index", peak.alias("peak")).withColumn(
        "drawdown", (F.col("index") - F.col("peak")) / F.col("peak")
    )


def rolling_trend_correlation(points: DataFrame, window: int = 7, min_points: int = 11, store: str = STORE) -> DataFrame:
    """Pearson r of v with position over the last ``window`` points (full frames, series of
    at least ``min_points`` points)."""
    pos = F.row_number().over(_w(store))
    with_pos = points.select(store, "day", F.col("v").cast("double").alias("v"), pos.cast("double").alias("_pos"))
    frame = _last(window, store)
    corr = F.try_divide(
        F.covar_samp("v", "_pos").over(frame), F.stddev_samp("v").over(frame) * F.stddev_samp("_pos").over(frame)
    )
    full = F.count(F.lit(1)).over(frame) == window
    long_enough = F.count(F.lit(1)).over(_whole(store)) >= min_points
    return with_pos.select(store, "day", F.when(full & long_enough, corr).alias("corr"))


def anomalies_iqr(points: DataFrame, threshold: float = 1.5, store: str = STORE) -> DataFrame:
    """Every point with is_anomaly (strictly outside the t*IQR fences) and its score.

    Quartiles are exact per store; a store's series is bounded by the calendar,
    so the ``percentile`` buffer stays small.
    """
    v = F.col("v").cast("double")
    q = points.groupBy(store).agg(F.percentile(v, F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
    q = q.select(store, F.col("_q")[0].alias("_q1"), F.col("_q")[1].alias("_q3"))
    j = points.join(q, store)
    iqr = F.col("_q3") - F.col("_q1")
    lo = F.col("_q1") - threshold * iqr
    hi = F.col("_q3") + threshold * iqr
    below = v < lo
    above = v > hi
    score = F.when(below, F.try_divide(lo - v, iqr)).when(above, F.try_divide(v - hi, iqr)).otherwise(F.lit(0.0))
    return j.select(store, "day", "v", (below | above).alias("is_anomaly"), score.alias("anomaly_score"))


def anomalies_zscore(points: DataFrame, threshold: float = 1.5, store: str = STORE) -> DataFrame:
    """Every point with its z-score and flag (above the threshold); no flags when the deviation is 0."""
    v = F.col("v").cast("double")
    stats = points.groupBy(store).agg(F.avg(v).alias("_m"), F.stddev_samp(v).alias("_s"))
    j = points.join(stats, store)
    usable = F.col("_s").isNotNull() & (F.col("_s") != 0)
    score = F.when(usable, F.abs(v - F.col("_m")) / F.col("_s")).otherwise(F.lit(0.0))
    return j.select(store, "day", "v", (usable & (score > threshold)).alias("is_anomaly"), score.alias("anomaly_score"))


def normal_vs_anomalous(flagged: DataFrame, store: str = STORE) -> DataFrame:
    """Normal against anomalous points per store, with anomaly counts Monday..Sunday."""
    v = F.col("v").cast("double")
    a = F.col("is_anomaly")
    wd = weekday_number(F.col("day"))
    return flagged.groupBy(store).agg(
        F.count_if(~a).alias("normal_count"),
        F.avg(F.when(~a, v)).alias("normal_mean"),
        F.count_if(a).alias("anomaly_count"),
        ratio(F.count_if(a), F.count(F.lit(1))).alias("anomaly_rate"),
        F.avg(F.when(a, v)).alias("anomaly_mean"),
        F.min(F.when(a, v)).alias("anomaly_min"),
        F.max(F.when(a, v)).alias("anomaly_max"),
        F.array(*[F.count_if(a & (wd == i)) for i in range(7)]).alias("weekday_counts"),
    )


def _scaled_time(points: DataFrame, store: str = STORE) -> DataFrame:
    """Adds x = (day - first)/(last - first), n, span (days) and sigma per store."""
    whole = _whole(store)
    first = F.min("day").over(whole)
    last = F.max("day").over(whole)
    span = F.datediff(last, first)
    return points.select(
        store,
        "day",
        F.col("v").cast("double").alias("v"),
        ratio(F.datediff(F.col("day"), first), span).alias("x"),
        F.count(F.lit(1)).over(whole).alias("n"),
        span.alias("span"),
        F.stddev_pop(F.col("v").cast("double")).over(whole).alias("sigma"),
        first.alias("first_day"),
        last.alias("last_day"),
    )


def linear_fit(points: DataFrame, store: str = STORE) -> DataFrame:
    """Least squares v = intercept + slope*x per store, with fit errors.

    One row per store: n, span, sigma, slope, intercept, ss_res, ss_tot, mae, rmse,
    first_day, last_day.  The line's coefficients are window aggregates over
    the store's partition, so residuals need no second join.
    """
    t = _scaled_time(points, store)
    whole = _whole(store)
    slope = F.regr_slope("v", "x").over(whole)
    intercept = F.regr_intercept("v", "x").over(whole)
    fitted = t.select("*", slope.alias("slope"), intercept.alias("intercept"))
    resid = F.col("v") - (F.col("intercept") + F.col("slope") * F.col("x"))
    mean_v = F.avg("v").over(whole)
    per_point = fitted.select("*", resid.alias("_res"), (F.col("v") - mean_v).alias("_dev"))
    return per_point.groupBy(store).agg(
        F.first("n").alias("n"),
        F.first("span").alias("span"),
        F.first("sigma").alias("sigma"),
        F.first("slope").alias("slope"),
        F.first("intercept").alias("intercept"),
        F.sum(F.col("_res") * F.col("_res")).alias("ss_res"),
        F.sum(F.col("_dev") * F.col("_dev")).alias("ss_tot"),
        F.avg(F.abs("_res")).alias("mae"),
        F.sqrt(F.avg(F.col("_res") * F.col("_res"))).alias("rmse"),
        F.first("first_day").alias("first_day"),
        F.first("last_day").alias("last_day"),
        F.sum(F.pow(F.col("x") - F.lit(0.0), 2)).alias("_sxx_raw"),
        F.var_pop("x").alias("_var_x"),
    )


def quadratic_fit(points: DataFrame, store: str = STORE) -> DataFrame:
    """Least squares v = a + slope*x + c*x^2 per store (slope is the gradient at the start)."""
    t = _scaled_time(points, store).withColumn("x2", F.col("x") * F.col("x"))
    whole = _whole(store)
    sxx = F.covar_pop("x", "x").over(whole)
    sx2 = F.covar_pop("x", "x2").over(whole)
    s22 = F.covar_pop("x2", "x2").over(whole)
    sxv = F.covar_pop("x", "v").over(whole)
    s2v = F.covar_pop("x2", "v").over(whole)
    det = sxx * s22 - sx2 * sx2
    b = F.try_divide(sxv * s22 - s2v * sx2, det)
    c = F.try_divide(s2v * sxx - sxv * sx2, det)
    a = F.avg("v").over(whole) - b * F.avg("x").over(whole) - c * F.avg("x2").over(whole)
    fitted = t.select("*", a.alias("_a"), b.alias("slope"), c.alias("_c"), F.avg("v").over(whole).alias("_mean"))
    resid = F.col("v") - (F.col("_a") + F.col("slope") * F.col("x") + F.col("_c") * F.col("x2"))
    per_point = fitted.select("*", resid.alias("_res"), (F.col("v") - F.col("_mean")).alias("_dev"))
    return per_point.groupBy(store).agg(
        F.first("n").alias("n"),
        F.first("span").alias("span"),
        F.first("sigma").alias("sigma"),
        F.first("slope").alias("slope"),
        F.sum(F.col("_res") * F.col("_res")).alias("ss_res"),
        F.sum(F.col("_dev") * F.col("_dev")).alias("ss_tot"),
        F.avg(F.abs("_res")).alias("mae"),
    )


def seasonality_flag(points: DataFrame, store: str = STORE) -> DataFrame:
    """Seasonal when at least 3 months of year occur and the variance of the monthly means
    exceeds a tenth of the variance of the series."""
    v = F.col("v").cast("double")
    monthly = points.groupBy(store, F.month("day").alias("_m")).agg(F.avg(v).alias("_mean"))
    per_store = monthly.groupBy(store).agg(
        F.count(F.lit(1)).cast("int").alias("months"), F.var_samp("_mean").alias("_var_means")
    )
    spread = points.groupBy(store).agg(F.var_samp(v).alias("_var_v"))
    seasonal = (F.col("months") >= 3) & F.coalesce((F.col("_var_v") > 0) & (F.col("_var_means") > 0.1 * F.col("_var_v")), F.lit(False))
    return per_store.join(spread, store).select(store, "months", seasonal.alias("seasonal"))


def _classify(slope: Column, sigma: Column) -> tuple[Column, Column]:
    stable = (sigma == 0) | (F.abs(slope) < 0.1 * sigma)
    direction = F.when(stable, F.lit("stable")).when(slope > 0, F.lit("increasing")).otherwise(F.lit("decreasing"))
    strength = F.when(stable, F.lit(0.0)).otherwise(F.least(F.abs(slope) / sigma, F.lit(1.0)))
    return direction, strength


def _trend_card(fit: DataFrame, season: DataFrame, store: str) -> DataFrame:
    enough = F.col("n") >= 3
    direction, strength = _classify(F.col("slope"), F.col("sigma"))
    r2 = F.when(F.col("sigma") == 0, F.lit(0.0)).otherwise(1.0 - F.col("ss_res") / F.col("ss_tot"))
    acc = F.when(F.col("sigma") == 0, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), 1.0 - F.col("mae") / F.col("sigma")))
    j = fit.join(season, store, "left")
    return j.select(
        store,
        F.when(enough, direction).otherwise(F.lit("stable")).alias("direction"),
        F.when(enough, strength).otherwise(F.lit(0.0)).alias("strength"),
        F.when(enough, F.col("slope")).otherwise(F.lit(0.0)).alias("slope"),
        F.when(enough, ratio(F.col("slope"), F.col("span"))).otherwise(F.lit(0.0)).alias("slope_per_day"),
        F.when(enough, r2).otherwise(F.lit(0.0)).alias("r_squared"),
        F.when(enough, acc).otherwise(F.lit(0.0)).alias("prediction_accuracy"),
        F.when(enough, F.coalesce(F.col("seasonal"), F.lit(False))).otherwise(F.lit(False)).alias("seasonal"),
    )


def trend_linear(points: DataFrame, store: str = STORE) -> DataFrame:
    """Per store: direction, strength, slope, fit and seasonality of a least-squares line."""
    return _trend_card(linear_fit(points, store), seasonality_flag(points, store), store)


def trend_quadratic(points: DataFrame, store: str = STORE) -> DataFrame:
    """Per store: the same trend card from a least-squares quadratic."""
    return _trend_card(quadratic_fit(points, store), seasonality_flag(points, store), store)


def forecast_linear(points: DataFrame, periods: int = 30, store: str = STORE) -> DataFrame:
    """The fitted line extended over ``periods`` calendar days after the last day (n >= 3)."""
    fit = linear_fit(points, store).where(F.col("n") >= 3)
    ahead = fit.select(
        store, "slope", "intercept", "span", "first_day",
        F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("_k"), "last_day",
    )
    day = F.date_add(F.col("last_day"), F.col("_k"))
    x = ratio(F.datediff(day, F.col("first_day")), F.col("span"))
    return ahead.select(
        store,
        day.alias("day"),
        (F.col("intercept") + F.col("slope") * x).alias("v_forecast"),
        F.lit("linear_trend").alias("forecast_type"),
    )


def forecast_accuracy(points: DataFrame, periods: int = 30, store: str = STORE) -> DataFrame:
    """Per store: in-sample MAE and RMSE, the 95% band and the forecast's mean, total and direction."""
    fit = linear_fit(points, store).where(F.col("n") >= 3)
    fc = forecast_linear(points, periods, store).groupBy(store).agg(
        F.avg("v_forecast").alias("forecast_mean"), F.sum("v_forecast").alias("forecast_total")
    )
    direction = F.when(F.col("slope") > 0, F.lit("increasing")).when(F.col("slope") < 0, F.lit("decreasing")).otherwise(F.lit("stable"))
    return fit.join(fc, store).select(
        store, "mae", "rmse", (F.col("rmse") * 1.96).alias("band"), "forecast_mean", "forecast_total", direction.alias("direction")
    )


def trend_outlook(book: DataFrame, most_days: int = 30, store: str = STORE) -> DataFrame:
    """Each store's daily history with its trend line, and the days ahead with a 95% interval.

    ``book`` is a daily book. Daily totals and daily row counts get a line each; stores with fewer than 3 days have none.
    Totals are carried on for a quarter as many days as there are, ``most_days`` at most, where there are 10 or more.
    """
    measures = F.expr("stack(2, 'total_amount', cast(v as double), 'transaction_count', cast(n as double)) as (measure, v)")
    points = book.select(store, "day", measures).select(F.struct(store, "measure").alias("series"), "day", "v")
    fit = linear_fit(points, "series").where(F.col("n") >= 3)
    line = F.col("intercept") + F.col("slope") * ratio(F.datediff("day", "first_day"), F.col("span"))
    none = F.lit(None).cast("double")
    history = points.join(fit, "series").select("series.*", "day", F.lit("history").alias("kind"), F.col("v").alias("observed"), line.alias("expected"), none.alias("lower"), none.alias("upper"))
    days = F.sequence(F.lit(1), F.least(F.lit(most_days), (F.col("n") / 4).cast("int")))
    ahead = fit.where((F.col("n") >= 10) & (F.col("series.measure") == "total_amount")).withColumn("_k", F.explode(days))
    ahead = ahead.withColumn("day", F.date_add("last_day", F.col("_k"))).withColumn("expected", line)
    band = 1.96 * F.col("rmse")
    forecast = ahead.select("series.*", "day", F.lit("forecast"), none, "expected", F.col("expected") - band, F.col("expected") + band)
    return history.union(forecast)


def student_t_two_sided(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t with integer degrees of freedom.

    Uses the finite series for integer degrees of freedom (Abramowitz and
    Stegun 26.7.3 and 26.7.4) as a higher-order column expression.
    """
    theta = F.atan(F.abs(t) / F.sqrt(dof.cast("double")))
    c2 = F.pow(F.cos(theta), 2)
    s = F.sin(theta)
    # Even dof: A = sin(theta) * sum_{j=0}^{(dof-2)/2} c_j cos^{2j}, c_j = c_{j-1}(2j-1)/(2j).
    even_terms = F.aggregate(
        F.sequence(F.lit(1), F.greatest(((dof - 2) / 2).cast("int"), F.lit(0))),
        F.struct(F.lit(1.0).alias("t"), F.lit(1.0).alias("s")),
        lambda acc, j: F.struct(
            (acc["t"] * (2 * j - 1) / (2 * j) * c2).alias("t"), (acc["s"] + acc["t"] * (2 * j - 1) / (2 * j) * c2).alias("s")
        ),
    )["s"]
    even_a = s * F.when(dof >= 4, even_terms).otherwise(F.lit(1.0))
    # Odd dof > 1: A = 2/pi (theta + sin(theta) * sum_{j=0}^{(dof-3)/2} d_j cos^{2j+1}), d_j = d_{j-1}(2j)/(2j+1).
    cos_t = F.cos(theta)
    odd_terms = F.aggregate(
        F.sequence(F.lit(1), F.greatest(((dof - 3) / 2).cast("int"), F.lit(0))),
        F.struct(cos_t.alias("t"), cos_t.alias("s")),
        lambda acc, j: F.struct(
            (acc["t"] * (2 * j) / (2 * j + 1) * c2).alias("t"), (acc["s"] + acc["t"] * (2 * j) / (2 * j + 1) * c2).alias("s")
        ),
    )["s"]
    odd_sum = F.when(dof >= 5, odd_terms).otherwise(cos_t)
    odd_a = F.when(dof == 1, 2.0 * theta / F.pi()).otherwise(2.0 / F.pi() * (theta + s * odd_sum))
    a = F.when(dof % 2 == 0, even_a).otherwise(odd_a)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1.0 - a))


def trend_significance(points: DataFrame, store: str = STORE) -> DataFrame:
    """Per store with at least 3 points: t statistic and two-sided p-value of the slope."""
    fit = linear_fit(points, store).where(F.col("n") >= 3)
    sxx = F.col("_var_x") * F.col("n")
    se = F.sqrt(F.col("ss_res") / (F.col("n") - 2) / sxx)
    exact = F.col("ss_res") == 0
    t = F.when(~exact, F.try_divide(F.col("slope"), se))
    p = F.when(exact, F.when(F.col("slope") != 0, F.lit(0.0)).otherwise(F.lit(1.0))).otherwise(
        student_t_two_sided(t, F.col("n") - 2)
    )
    out = fit.select(store, "n", "slope", t.alias("t_stat"), p.alias("p_value"))
    return out.withColumn("significant", F.col("p_value") < 0.05)


def moving_average_signal(points: DataFrame, windows: Sequence[int] = (7, 30, 90), store: str = STORE) -> DataFrame:
    """Latest moving average per store and window, its change and direction, latest deviation.

    One window pass: every ma_N and its previous value are computed together,
    the last point of each store is kept, and the windows are unpivoted to rows.
    """
    ms = moving_stats(points, windows, store)
    w = _w(store)
    cols = [store, F.count(F.lit(1)).over(_whole(store)).alias("_n"),
            F.row_number().over(Window.partitionBy(store).orderBy(F.col("day").desc())).alias("_last")]
    for size in windows:
        cols += [
            F.col(f"ma_{size}").alias(f"cur_{size}"),
            F.lag(f"ma_{size}").over(w).alias(f"prev_{size}"),
            F.col(f"ma_{size}_std").alias(f"vol_{size}"),
        ]
    last = ms.select(*cols).where(F.col("_last") == 1)
    per_window = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(size).alias("window"),
                    F.col(f"cur_{size}").alias("current_ma"),
                    F.col(f"prev_{size}").alias("previous_ma"),
                    F.col(f"vol_{size}").alias("volatility"),
                )
                for size in windows
            ]
        )
    )
    out = last.select(store, "_n", per_window.alias("_w")).select(store, "_n", "_w.*").where(F.col("_n") >= F.col("window"))
    change = F.col("current_ma") - F.col("previous_ma")
    trend = F.when(change > 0, F.lit("up")).when(change < 0, F.lit("down")).otherwise(F.lit("flat"))
    return out.select(store, "window", "current_ma", "previous_ma", change.alias("ma_change"), trend.alias("ma_trend"), "volatility")


def seasonal_decomposition(filled: DataFrame, period: int = 7, min_days: int = 30, store: str = STORE) -> DataFrame:
    """Additive decomposition of a gap-filled daily series: centred moving-average trend,
    per-phase seasonal means re-centred to sum to zero, and the residual."""
    half = period // 2
    whole = _whole(store)
    base = filled.select(
        store, "day", F.col("total_amount").cast("double").alias("v"),
        F.count(F.lit(1)).over(whole).alias("_n"),
        (F.datediff(F.col("day"), F.min("day").over(whole)) % period).alias("_phase"),
    ).where(F.col("_n") >= min_days)
    frame = _w(store).rowsBetween(-half, half)
    trend = F.when(F.count(F.lit(1)).over(frame) == period, F.avg("v").over(frame))
    with_trend = base.withColumn("trend", trend)
    phase_means = with_trend.groupBy(store, "_phase").agg(F.avg(F.col("v") - F.col("trend")).alias("_pm"))
    centred = phase_means.withColumn("seasonal", F.col("_pm") - F.avg("_pm").over(Window.partitionBy(store)))
    j = with_trend.join(centred.select(store, "_phase", "seasonal"), [store, "_phase"])
    resid = F.when(F.col("trend").isNotNull(), F.col("v") - F.col("trend") - F.col("seasonal"))
    return j.select(store, "day", "v", "trend", "seasonal", resid.alias("residual"))


def decomposition_strength(decomposed: DataFrame, store: str = STORE) -> DataFrame:
    """Per store: trend and seasonal strength over the decomposed days, and the seasonal range."""
    used = decomposed.where(F.col("residual").isNotNull())
    strength = used.groupBy(store).agg(
        (1.0 - F.try_divide(F.var_pop("residual"), F.var_pop("v"))).alias("trend_strength"),
        (1.0 - F.try_divide(F.var_pop("residual"), F.var_pop(F.col("v") - F.col("trend")))).alias("seasonal_strength"),
    )
    season_range = decomposed.groupBy(store).agg((F.max("seasonal") - F.min("seasonal")).alias("seasonal_range"))
    return strength.join(season_range, store, "left")


def risk_metrics(revenue: DataFrame, store: str = STORE) -> DataFrame:
    """Volatility, value at risk, maximum drawdown and downside deviation of revenue returns."""
    r = with_returns(revenue, store).where(F.col("returns").isNotNull())
    neg = F.when(F.col("returns") < 0, F.col("returns"))
    stats = r.groupBy(store).agg(
        F.count("returns").alias("_n"),
        F.stddev_samp("returns").alias("daily_vol"),
        F.percentile("returns", F.array(F.lit(0.05), F.lit(0.01))).alias("_var"),
        F.stddev_samp(neg).alias("downside_dev"),
        ratio(F.count(neg), F.count("returns")).alias("negative_share"),
    ).where(F.col("_n") >= 2)
    dd = drawdown(revenue, store).groupBy(store).agg(F.min("drawdown").alias("max_drawdown"))
    return stats.join(dd, store, "left").select(
        store,
        "daily_vol",
        (F.col("daily_vol") * F.sqrt(F.lit(365.0))).alias("annual_vol"),
        F.col("_var")[0].alias("var_95"),
        F.col("_var")[1].alias("var_99"),
        "max_drawdown",
        "downside_dev",
        "negative_share",
    )


def risk_rating(metrics: DataFrame, store: str = STORE) -> DataFrame:
    """Per store: risk, volatility and downside labels and warning flags."""
    av, dv, md = F.col("annual_vol"), F.col("daily_vol"), F.abs(F.col("max_drawdown"))
    return metrics.select(
        store,
        F.when(av < 0.1, "Low").when(av < 0.2, "Medium").otherwise("High").alias("risk_level"),
        F.when(dv < 0.05, "Stable").when(dv < 0.1, "Volatile").otherwise("Highly Volatile").alias("volatility_label"),
        F.when(md < 0.05, "Low").when(md < 0.15, "Medium").otherwise("High").alias("downside_label"),
        (dv > 0.1).alias("high_volatility"),
        (md > 0.1).alias("deep_drawdown"),
        (F.col("negative_share") > 0.4).alias("frequent_losses"),
        (F.abs(F.col("var_95")) > 0.05).alias("high_var"),
    )


def autocorrelation(points: DataFrame, max_lag: int = 20, store: str = STORE) -> DataFrame:
    """Sample autocorrelation for lags 0..min(max_lag, n div 4), normalised by the lag-0 sum.

    NULL for a constant series, also one whose value has no exact binary form.
    """
    whole = _whole(store)
    w = _w(store)
    v = F.col("v").cast("double")
    varies = F.min("v").over(whole) < F.max("v").over(whole)
    centred = points.select(store, "day", F.when(varies, v - F.avg(v).over(whole)).otherwise(0.0).alias("_c"), F.count(F.lit(1)).over(whole).alias("_n"))
    lagged = centred.select(store, "_c", "_n", *[F.lag("_c", k).over(w).alias(f"_p{k}") for k in range(max_lag + 1)])
    lags = F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"_p{k}").alias("_prev")) for k in range(max_lag + 1)])
    pairs = lagged.select(store, "_c", "_n", F.explode(lags).alias("_l")).select(store, "_c", "_n", "_l.lag", "_l._prev")
    sums = pairs.where(F.col("_prev").isNotNull() & (F.col("lag") <= F.floor(F.col("_n") / 4))).groupBy(store, "lag").agg(
        F.sum(F.col("_c") * F.col("_prev")).alias("_num")
    )
    denom = sums.where(F.col("lag") == 0).select(store, F.col("_num").alias("_den"))
    acf = sums.join(denom, store).select(store, F.col("lag").cast("int").alias("lag"), F.try_divide(F.col("_num"), F.col("_den")).alias("acf"))
    a = F.abs(F.col("acf"))
    return acf.withColumn("strength", F.when(a > 0.3, "strong").when(a > 0.1, "moderate").otherwise("low"))
