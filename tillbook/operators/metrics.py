"""Profit-and-loss and store metrics over the ledger.

Every operator here is a partial + final aggregate on the ledger, so a hot
store or category is combined map-side before any shuffle.  Second-level
summaries (scorecards, extremes) run on the small aggregated result.  Grand
totals are attached through a join with a one-row aggregate, whose size is
fixed, rather than a cross join or an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.calendar import (
    WEEKDAY_NAMES,
    day_of,
    month_label,
    period_start,
    weekday_name,
    weekday_number,
)
from tillbook.functions.stats import counted_stats, exact_quantiles, money_sum, ratio, value_counts

DEFAULT_TARGETS = {"monthly_revenue": 10000.0, "transaction_count": 100.0, "average_transaction": 100.0}


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    The one-row side has a fixed size, so it is broadcast; the join is an
    equi-join on a constant key, not a cross join.
    """
    left = df.withColumn("_one", F.lit(0))
    right = F.broadcast(one_row.withColumn("_one", F.lit(0)))
    return left.join(right, "_one").drop("_one")


def pnl_aggregates(amount: str = "amount") -> list[Column]:
    """Revenue, expenses, net income, margin, mean and count of a group of ledger rows."""
    a = F.col(amount)
    revenue = F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0)).cast("decimal(38,2)")
    expenses = F.abs(F.coalesce(F.sum(F.when(a < 0, a)), F.lit(0))).cast("decimal(38,2)")
    return [
        revenue.alias("total_revenue"),
        expenses.alias("total_expenses"),
        (revenue - expenses).cast("decimal(38,2)").alias("net_income"),
        F.when(revenue == 0, F.lit(0.0))
        .otherwise(ratio(revenue - expenses, revenue) * 100.0)
        .alias("gross_margin"),
        F.avg(a).cast("double").alias("average_transaction"),
        F.count(F.lit(1)).alias("transaction_count"),
    ]


def pnl_summary(ledger: DataFrame, by: Sequence[str] = ("store_location",), date: str = "date") -> DataFrame:
    """Profit-and-loss per group, with the date span; NULL group keys are left out."""
    by = list(by)
    rows = ledger
    for k in by:
        rows = rows.where(F.col(k).isNotNull())
    aggs = [*pnl_aggregates(), F.min(date).alias("period_start"), F.max(date).alias("period_end")]
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)


def monthly_pnl(ledger: DataFrame, date: str = "date") -> DataFrame:
    """The profit-and-loss measures for each calendar month present."""
    return (
        ledger.groupBy(month_label(date).alias("period"))
        .agg(
            F.min(F.year(date)).alias("year"),
            F.min(F.month(date)).alias("month"),
            *pnl_aggregates(),
        )
        .orderBy("period")
    )


def category_metrics(ledger: DataFrame, category: str = "category", amount: str = "amount") -> DataFrame:
    """Per category: total, count, mean, extremes and share of the signed grand total.

    The grand total includes uncategorised rows; their group is removed last.
    """
    grouped = ledger.groupBy(category).agg(
        money_sum(amount).alias("total_amount"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg(amount).cast("double").alias("average_amount"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
    )
    grand = grouped.agg(F.sum("total_amount").alias("_grand"))
    out = attach_one_row(grouped, grand).withColumn(
        "percentage_of_total",
        F.when(F.col("_grand") == 0, F.lit(0.0)).otherwise(ratio(F.col("total_amount"), F.col("_grand")) * 100.0),
    )
    return out.where(F.col(category).isNotNull()).select(
        category,
        "total_amount",
        "transaction_count",
        "average_amount",
        "percentage_of_total",
        "min_amount",
        "max_amount",
    )


def ratios(ledger: DataFrame, amount: str = "amount") -> DataFrame:
    """One row: revenue-to-expense ratio, mean inflow and outflow, variance, deviation and coefficient of variation."""
    a = F.col(amount)
    pos_sum = F.sum(F.when(a > 0, a))
    neg_sum = F.sum(F.when(a < 0, a))
    mean = F.avg(a).cast("double")
    std = F.stddev_samp(a)
    return ledger.agg(
        ratio(F.coalesce(pos_sum, F.lit(0)), F.abs(neg_sum)).alias("revenue_to_expense_ratio"),
        F.coalesce(F.avg(F.when(a > 0, a)).cast("double"), F.lit(0.0)).alias("average_positive_transaction"),
        F.coalesce(F.avg(F.when(a < 0, a)).cast("double"), F.lit(0.0)).alias("average_negative_transaction"),
        F.var_samp(a).alias("transaction_value_variance"),
        std.alias("transaction_value_std"),
        F.when(mean == 0, F.lit(0.0)).otherwise(F.try_divide(std, mean)).alias("coefficient_of_variation"),
    )


def _calendar_parts(ledger: DataFrame, date: str) -> DataFrame:
    return ledger.select(
        "*",
        F.month(date).alias("_month"),
        F.quarter(date).alias("_quarter"),
        weekday_number(date).alias("_wd"),
        F.hour(date).alias("_hour"),
    )


def seasonal_metrics(ledger: DataFrame, date: str = "date", amount: str = "amount") -> DataFrame:
    """Sum, count and mean by month of year, quarter and weekday, pooled over years.

    One scan: the ledger is reduced to (month, weekday) partial sums, and the
    three families are rolled up from that small table.
    """
    base = (
        _calendar_parts(ledger, date)
        .groupBy("_month", "_wd")
        .agg(F.sum(amount).alias("_sum"), F.count(F.lit(1)).alias("_cnt"))
    )
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    families = [
        ("monthly", F.col("_month").cast("string")),
        ("quarterly", F.ceil(F.col("_month") / 3).cast("string")),
        ("day_of_week", F.element_at(names, F.col("_wd") + 1)),
    ]
    parts = [
        base.groupBy(F.lit(kind).alias("season_type"), value.alias("season_value")).agg(
            F.sum("_sum").cast("decimal(38,2)").alias("sum"), F.sum("_cnt").alias("count")
        )
        for kind, value in families
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("mean", ratio(F.col("sum"), F.col("count")))


def target_attainment(
    ledger: DataFrame, targets: Mapping[str, float] | None = None, date: str = "date", amount: str = "amount"
) -> DataFrame:
    """Mean monthly revenue, mean monthly count and mean transaction against targets."""
    t = {**DEFAULT_TARGETS, **(targets or {})}
    a = F.col(amount)
    monthly = ledger.groupBy(month_label(date).alias("_period")).agg(
        F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0)).alias("_rev"),
        F.sum(a).alias("_sum"),
        F.count(F.lit(1)).alias("_cnt"),
    )
    actual = monthly.agg(
        F.avg(F.col("_rev").cast("double")).alias("monthly_revenue"),
        F.avg(F.col("_cnt").cast("double")).alias("transaction_count"),
        ratio(F.sum("_sum"), F.sum("_cnt")).alias("average_transaction"),
    )
    metrics = ["monthly_revenue", "transaction_count", "average_transaction"]
    long = actual.unpivot([], metrics, "metric", "actual")
    target = F.create_map(*[x for m in metrics for x in (F.lit(m), F.lit(float(t[m])))])
    return long.select(
        "metric",
        "actual",
        target[F.col("metric")].alias("target"),
    ).select(
        "metric",
        "actual",
        "target",
        (F.col("actual") - F.col("target")).alias("variance"),
        (F.try_divide(F.col("actual"), F.col("target")) * 100.0).alias("achievement_rate"),
    )


def cycle_profile(ledger: DataFrame, date: str = "date", amount: str = "amount") -> DataFrame:
    """Mean, sample deviation and count by hour, weekday, month and quarter.

    One scan through grouping sets.  The hour family is kept only when the
    ledger has more than one distinct hour.
    """
    parts = _calendar_parts(ledger, date).withColumn("_wdname", weekday_name(date))
    a = F.col(amount)
    grouped = parts.groupingSets(
        [["_hour"], ["_wdname"], ["_month"], ["_quarter"]], "_hour", "_wdname", "_month", "_quarter"
    ).agg(
        F.avg(a).cast("double").alias("mean"),
        F.stddev_samp(a).alias("std"),
        F.count(F.lit(1)).alias("count"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id bits follow the column order: hour, weekday, month, quarter.
    cycle = (
        F.when(F.col("_gid") == 7, F.lit("hour"))
        .when(F.col("_gid") == 11, F.lit("day_of_week"))
        .when(F.col("_gid") == 13, F.lit("month"))
        .otherwise(F.lit("quarter"))
    )
    value = F.coalesce(
        F.col("_hour").cast("string"), F.col("_wdname"), F.col("_month").cast("string"), F.col("_quarter").cast("string")
    )
    out = grouped.select(cycle.alias("cycle"), value.alias("value"), "mean", "std", "count")
    n_in_family = F.count(F.lit(1)).over(Window.partitionBy("cycle"))
    return out.withColumn("_k", n_in_family).where((F.col("cycle") != "hour") | (F.col("_k") > 1)).drop("_k")


def period_comparison(
    ledger: DataFrame,
    period1: tuple[str, str],
    period2: tuple[str, str],
    date: str = "date",
    amount: str = "amount",
) -> DataFrame:
    """Compare two inclusive date periods on total, mean, median, std, count, min and max."""
    from tillbook.functions.calendar import whole_day_bounds

    d = F.col(date)
    in1 = whole_day_bounds(d, *period1)
    in2 = whole_day_bounds(d, *period2)
    tagged = ledger.where(in1 | in2).select(
        F.explode(
            F.array_compact(F.array(F.when(in1, F.lit(1)), F.when(in2, F.lit(2))))
        ).alias("_p"),
        F.col(amount).alias("_v"),
    )
    found = counted_stats(value_counts(tagged, ["_p"], "_v"), ["_p"], "_v")
    stats = found.select("_p", F.col("sum").cast("double").alias("total"), "mean", "std", F.col("count").cast("double").alias("count"), "min", "max")
    medians = exact_quantiles(tagged, ["_p"], "_v", {"median": 0.5}).drop("n")
    per_period = stats.join(medians, "_p")
    measures = ["total", "mean", "median", "std", "count", "min", "max"]
    long = per_period.unpivot(["_p"], measures, "measure", "_val")
    wide = long.groupBy("measure").agg(
        F.max(F.when(F.col("_p") == 1, F.col("_val"))).alias("period1"),
        F.max(F.when(F.col("_p") == 2, F.col("_val"))).alias("period2"),
    )
    # Keep all seven measures even when a period is empty.
    skeleton = wide.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    wide = skeleton.join(wide, "measure", "left")
    changes = F.col("measure").isin("total", "mean", "median", "count")
    change = F.col("period2") - F.col("period1")
    change_pct = (
        F.when(F.col("period1") == 0, F.when(F.col("period2") > 0, F.lit(None).cast("double")).otherwise(F.lit(0.0)))
        .otherwise(F.try_divide(change, F.col("period1")) * 100.0)
    )
    return wide.select(
        "measure",
        "period1",
        "period2",
        F.when(changes, change).alias("change"),
        F.when(changes, change_pct).alias("change_pct"),
    )


def resample(ledger: DataFrame, units: Sequence[str] = ("D", "W", "M", "Q"), date: str = "date", amount: str = "amount") -> DataFrame:
    """Sum, count and mean per day, week (Monday), month and quarter, labelled by period start.

    The ledger is reduced to daily partial sums once; coarser units roll up
    from the daily table.
    """
    daily = ledger.groupBy(day_of(date).alias("_day")).agg(
        F.sum(amount).alias("_sum"), F.count(F.lit(1)).alias("_cnt")
    )
    parts = []
    for unit in units:
        parts.append(
            daily.groupBy(F.lit(unit).alias("unit"), period_start(F.col("_day"), unit).alias("period_start")).agg(
                F.sum("_sum").cast("decimal(38,2)").alias("total"), F.sum("_cnt").alias("count")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("average", ratio(F.col("total"), F.col("count")))


def known_stores(ledger: DataFrame, store: str = "store_location") -> DataFrame:
    """Rows whose store is neither NULL nor the empty string."""
    return ledger.where(F.col(store).isNotNull() & (F.col(store) != ""))


def daily_series(ledger: DataFrame, store: str = "store_location", date: str = "date", amount: str = "amount") -> DataFrame:
    """Per store and calendar day with rows: signed total, row count and mean."""
    return (
        known_stores(ledger, store)
        .groupBy(store, day_of(date).alias("day"))
        .agg(money_sum(amount).alias("total_amount"), F.count(F.lit(1)).alias("transaction_count"))
        .withColumn("avg_amount", ratio(F.col("total_amount"), F.col("transaction_count")))
    )


def dimension_totals(
    ledger: DataFrame, dimensions: Sequence[str] = ("category", "store_location", "payment_method"), amount: str = "amount"
) -> DataFrame:
    """Net total, count, mean and share of the ledger total by each dimension (one scan)."""
    dims = list(dimensions)
    grouped = ledger.groupingSets([[d] for d in dims], *dims).agg(
        F.sum(amount).cast("decimal(38,2)").alias("total"),
        F.count(F.lit(1)).alias("count"),
        F.grouping_id().alias("_gid"),
    )
    n = len(dims)
    dim_name = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        dim_name = F.when(F.col("_gid") == gid, F.lit(d)).otherwise(dim_name)
        value = F.when(F.col("_gid") == gid, F.col(d)).otherwise(value)
    long = grouped.select(dim_name.alias("dimension"), value.alias("value"), "total", "count")
    grand = ledger.agg(F.sum(amount).alias("_grand"))
    return (
        attach_one_row(long, grand)
        .where(F.col("value").isNotNull())
        .select(
            "dimension",
            "value",
            "total",
            "count",
            ratio(F.col("total"), F.col("count")).alias("mean"),
            (ratio(F.col("total"), F.col("_grand")) * 100.0).alias("share"),
        )
    )


def store_details(ledger: DataFrame, store: str = "store_location", date: str = "date", amount: str = "amount") -> DataFrame:
    """Per store: total, count, mean, sample deviation, first and last date."""
    return (
        ledger.where(F.col(store).isNotNull())
        .groupBy(store)
        .agg(
            money_sum(amount).alias("total"),
            F.count(F.lit(1)).alias("count"),
            F.avg(amount).cast("double").alias("mean"),
            F.stddev_samp(amount).alias("std"),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
        )
    )


def _first_by(key: str, *order: Column) -> Column:
    """The ``key`` of the row with the smallest ``order`` tuple (ties broken by ``key``)."""
    return F.min_by(F.col(key), F.struct(*order, F.col(key)))


def store_scorecard(ledger: DataFrame, store: str = "store_location", amount: str = "amount") -> DataFrame:
    """One-row comparison of stores; ties go to the store first in text order."""
    per_store = (
        ledger.where(F.col(store).isNotNull())
        .groupBy(store)
        .agg(money_sum(amount).alias("total"), F.count(F.lit(1)).alias("count"))
        .withColumn("mean", ratio(F.col("total"), F.col("count")))
    )
    mean_total = F.avg(F.col("total").cast("double"))
    return per_store.agg(
        _first_by(store, -F.col("total")).alias("top_store"),
        F.max("total").alias("top_total"),
        F.count(F.lit(1)).alias("store_count"),
        mean_total.alias("mean_store_total"),
        F.avg("mean").alias("efficiency"),
        _first_by(store, -F.col("count")).alias("most_active_store"),
        _first_by(store, -F.col("mean")).alias("highest_mean_store"),
        F.when(mean_total == 0, F.lit(None).cast("double"))
        .otherwise(F.try_divide(F.stddev_samp(F.col("total").cast("double")), mean_total))
        .alias("total_cv"),
    )


def distinct_members(ledger: DataFrame, dimensions: Sequence[str] = ("category", "store_location")) -> DataFrame:
    """Sorted distinct non-NULL values per dimension, with their 1-based position."""
    long = ledger.select(
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])).alias("_m")
    ).select("_m.*")
    distinct = long.where(F.col("value").isNotNull()).select("dimension", "value").distinct()
    w = Window.partitionBy("dimension").orderBy("value")
    return distinct.withColumn("position", F.row_number().over(w))


def value_bounds(ledger: DataFrame, date: str = "date", amount: str = "amount") -> DataFrame:
    """One row: smallest and largest amount and date."""
    return ledger.agg(
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        F.min(date).alias("min_date"),
        F.max(date).alias("max_date"),
    )


def top_stores(ledger: DataFrame, k: int, store: str = "store_location", amount: str = "amount") -> DataFrame:
    """The k stores with the largest net sum (ties to the lower text); at most k rows."""
    totals = ledger.where(F.col(store).isNotNull()).groupBy(store).agg(F.sum(amount).alias("_net"))
    return totals.orderBy(F.col("_net").desc(), F.col(store)).limit(k).select(store)


def top_store_series(ledger: DataFrame, k: int = 5, store: str = "store_location", date: str = "date", amount: str = "amount") -> DataFrame:
    """Daily totals of the top-k stores, zero where a store had no rows on an active day."""
    top = top_stores(ledger, k, store, amount)
    # top holds at most k rows: a size bound that makes the broadcast safe.
    rows = ledger.join(F.broadcast(top), store, "left_semi")
    daily = rows.groupBy(day_of(date).alias("day"), store).agg(money_sum(amount).alias("total"))
    days = daily.select("day").distinct()
    store_list = F.broadcast(top.agg(F.collect_list(store).alias("_stores")))
    grid = attach_one_row(days, store_list).select("day", F.explode("_stores").alias(store))
    return grid.join(daily, ["day", store], "left").select(
        "day", store, F.coalesce(F.col("total"), F.lit(0).cast("decimal(38,2)")).alias("total")
    )


def pivot_sum(df: DataFrame, row: str, col: str, value: str) -> DataFrame:
    """Sum of ``value`` for every pair of a present ``row`` value and a present ``col`` value,
    0 where the pair has no rows; long form (row, col, total).

    The column values are gathered into one array by an aggregate and exploded
    per row value, so the grid is built without a cross join; it is meant for
    column keys with few values (months, weekdays, categories).
    """
    sums = df.where(F.col(row).isNotNull() & F.col(col).isNotNull()).groupBy(row, col).agg(
        F.sum(value).cast("decimal(38,2)").alias("total")
    )
    col_values = df.where(F.col(col).isNotNull()).select(col).distinct().agg(F.collect_list(col).alias("_cols"))
    row_values = df.where(F.col(row).isNotNull()).select(row).distinct()
    grid = attach_one_row(row_values, col_values).select(row, F.explode("_cols").alias(col))
    return grid.join(sums, [row, col], "left").select(
        row, col, F.coalesce(F.col("total"), F.lit(0).cast("decimal(38,2)")).alias("total")
    )


def store_month_heatmap(ledger: DataFrame, store: str = "store_location", date: str = "date", amount: str = "amount") -> DataFrame:
    """Net amount for every store and every month present in the ledger, 0 when a store has none."""
    with_month = ledger.select(store, month_label(date).alias("month"), amount)
    return pivot_sum(with_month, store, "month", amount)


def monthly_summary(ledger: DataFrame, date: str = "date", amount: str = "amount") -> DataFrame:
    """One row: mean monthly revenue, expenses and net, best and worst month by revenue (ties to the earlier)."""
    monthly = monthly_pnl(ledger, date)
    return monthly.agg(
        F.avg(F.col("total_revenue").cast("double")).alias("mean_revenue"),
        F.avg(F.col("total_expenses").cast("double")).alias("mean_expenses"),
        F.avg(F.col("net_income").cast("double")).alias("mean_net"),
        _first_by("period", -F.col("total_revenue")).alias("best_month"),
        _first_by("period", F.col("total_revenue")).alias("worst_month"),
    )


def monthly_growth(ledger: DataFrame, by: Sequence[str] = (), date: str = "date", amount: str = "amount") -> DataFrame:
    """Per group and calendar month with rows: totals, growth against the previous month present
    and running totals.  Growth keeps the previous value's sign; a zero base gives NULL.
    """
    by = list(by)
    rows = ledger
    for k in by:
        rows = rows.where(F.col(k).isNotNull() & (F.col(k) != ""))
    monthly = rows.groupBy(*by, month_label(date).alias("period")).agg(
        money_sum(amount).alias("total_amount"), F.count(F.lit(1)).alias("transaction_count")
    ).withColumn("average_amount", ratio(F.col("total_amount"), F.col("transaction_count")))
    w = Window.partitionBy(*by).orderBy("period")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from tillbook.functions.stats import pct_change

    return monthly.select(
        *by,
        "period",
        "total_amount",
        "transaction_count",
        "average_amount",
        pct_change(F.col("total_amount"), F.lag("total_amount").over(w)).alias("amount_growth_rate"),
        pct_change(F.col("transaction_count"), F.lag("transaction_count").over(w)).alias("count_growth_rate"),
        pct_change(F.col("average_amount"), F.lag("average_amount").over(w)).alias("average_growth_rate"),
        F.sum("total_amount").over(running).cast("decimal(38,2)").alias("cumulative_amount"),
        F.sum("transaction_count").over(running).alias("cumulative_count"),
    )


def growth_summary(ledger: DataFrame, date: str = "date", amount: str = "amount") -> DataFrame:
    """One row: mean monthly growth of amount and count, best and worst growth month (ties to the earlier)."""
    g = monthly_growth(ledger, (), date, amount)
    growth = F.col("amount_growth_rate")
    return g.agg(
        F.avg(growth).alias("mean_amount_growth"),
        F.avg("count_growth_rate").alias("mean_count_growth"),
        F.min_by(F.col("period"), F.when(growth.isNotNull(), F.struct(-growth, F.col("period")))).alias("best_period"),
        F.min_by(F.col("period"), F.when(growth.isNotNull(), F.struct(growth, F.col("period")))).alias("worst_period"),
    )


def seasonal_extremes(ledger: DataFrame, date: str = "date", amount: str = "amount") -> DataFrame:
    """One row: best and worst month, month spread, best quarter, best and worst weekday by pooled sum."""
    base = (
        _calendar_parts(ledger, date)
        .groupBy("_month", "_wd")
        .agg(F.sum(amount).alias("_sum"))
    )
    by_month = base.groupBy("_month").agg(F.sum("_sum").alias("_s"))
    by_quarter = base.groupBy(F.ceil(F.col("_month") / 3).cast("int").alias("_q")).agg(F.sum("_sum").alias("_s"))
    by_wd = base.groupBy("_wd").agg(F.sum("_sum").alias("_s"))
    m = by_month.agg(
        F.min_by("_month", F.struct(-F.col("_s"), F.col("_month"))).alias("best_month"),
        F.min_by("_month", F.struct(F.col("_s"), F.col("_month"))).alias("worst_month"),
        F.max("_s").alias("_best"),
        F.min("_s").alias("_worst"),
    )
    q = by_quarter.agg(F.min_by("_q", F.struct(-F.col("_s"), F.col("_q"))).alias("best_quarter"))
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    wd = by_wd.agg(
        F.element_at(names, F.min_by("_wd", F.struct(-F.col("_s"), F.col("_wd"))) + 1).alias("best_weekday"),
        F.element_at(names, F.min_by("_wd", F.struct(F.col("_s"), F.col("_wd"))) + 1).alias("worst_weekday"),
    )
    out = attach_one_row(attach_one_row(m, q), wd)
    return out.select(
        F.col("best_month").cast("int").alias("best_month"),
        F.col("worst_month").cast("int").alias("worst_month"),
        (ratio(F.col("_best") - F.col("_worst"), F.col("_worst")) * 100.0).alias("month_spread_pct"),
        F.col("best_quarter").cast("int").alias("best_quarter"),
        "best_weekday",
        "worst_weekday",
    )


def daily_totals(ledger: DataFrame, date: str = "date", amount: str = "amount") -> DataFrame:
    """Ledger-wide sum of amount for each calendar day with rows."""
    return ledger.groupBy(day_of(date).alias("day")).agg(F.sum(amount).alias("total"))


def weekend_effect(ledger: DataFrame, date: str = "date", amount: str = "amount") -> DataFrame:
    """One row: mean daily total on weekends and on weekdays, their ratio and whether it is notable."""
    daily = daily_totals(ledger, date, amount)
    weekend = weekday_number(F.col("day")) >= 5
    t = F.col("total").cast("double")
    means = daily.agg(
        F.avg(F.when(weekend, t)).alias("weekend_mean"),
        F.avg(F.when(~weekend, t)).alias("weekday_mean"),
    )
    r = F.try_divide(F.col("weekend_mean"), F.col("weekday_mean"))
    return means.select(
        "weekend_mean",
        "weekday_mean",
        r.alias("ratio"),
        (r - 1.0).alias("rel_diff"),
        (F.abs(r - 1.0) > 0.1).alias("notable"),
    )


def month_effect(ledger: DataFrame, date: str = "date", amount: str = "amount") -> DataFrame:
    """One row: best and worst month of year by mean daily total and the spread of those means."""
    daily = daily_totals(ledger, date, amount)
    means = daily.groupBy(F.month("day").alias("_m")).agg(F.avg(F.col("total").cast("double")).alias("_mean"))
    mean_of_means = F.avg("_mean")
    cv = F.when(mean_of_means == 0, F.lit(None).cast("double")).otherwise(F.try_divide(F.stddev_samp("_mean"), mean_of_means))
    out = means.agg(
        F.min_by("_m", F.struct(-F.col("_mean"), F.col("_m"))).alias("best_month"),
        F.min_by("_m", F.struct(F.col("_mean"), F.col("_m"))).alias("worst_month"),
        cv.alias("cv"),
    )
    return out.withColumn("strong", F.col("cv") > 0.2)


def top_groups(
    ledger: DataFrame, dimensions: Sequence[str] = ("category", "store_location"), k: int = 10, amount: str = "amount"
) -> DataFrame:
    """Top k values per dimension by total, by count and by mean amount (ties by value)."""
    dims = list(dimensions)
    grouped = ledger.groupingSets([[d] for d in dims], *dims).agg(
        F.sum(amount).alias("_total"), F.count(F.lit(1)).alias("_count"), F.grouping_id().alias("_gid")
    )
    n = len(dims)
    dim_name = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        dim_name = F.when(F.col("_gid") == gid, F.lit(d)).otherwise(dim_name)
        value = F.when(F.col("_gid") == gid, F.col(d)).otherwise(value)
    per_value = grouped.select(
        dim_name.alias("dimension"),
        value.alias("value"),
        F.col("_total").cast("double").alias("total"),
        F.col("_count").cast("double").alias("count"),
        ratio(F.col("_total"), F.col("_count")).alias("mean"),
    ).where(F.col("value").isNotNull())
    long = per_value.unpivot(["dimension", "value"], ["total", "count", "mean"], "measure", "score")
    w = Window.partitionBy("dimension", "measure").orderBy(F.col("score").desc(), F.col("value"))
    return (
        long.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("dimension", "measure", "rank", "value", "score")
    )


def top_concentration(ledger: DataFrame, k: int = 5, category: str = "category", amount: str = "amount") -> DataFrame:
    """Share of the k largest categories in the total of categorised rows."""
    sums = ledger.where(F.col(category).isNotNull()).groupBy(category).agg(F.sum(amount).alias("_s"))
    top = sums.orderBy(F.col("_s").desc(), F.col(category)).limit(k).agg(F.sum("_s").alias("_top"))
    total = sums.agg(F.sum("_s").alias("_total"))
    both = attach_one_row(total, top)
    return both.select(
        F.when(F.col("_total") == 0, F.lit(None).cast("double"))
        .otherwise(ratio(F.col("_top"), F.col("_total")) * 100.0)
        .alias("top5_share")
    )


def executive_summary(ledger: DataFrame, date: str = "date", amount: str = "amount") -> DataFrame:
    """One row joining profit and loss, growth, store and category counts, concentration
    and revenue per day."""
    pnl = ledger.agg(
        *pnl_aggregates(amount),
        F.count_distinct("store_location").alias("store_count"),
        F.count_distinct("category").alias("category_count"),
        F.timestamp_diff("DAY", F.min(date), F.max(date)).alias("_days"),
    )
    growth = growth_summary(ledger, date, amount).select("mean_amount_growth")
    cat_sums = ledger.where(F.col("category").isNotNull()).groupBy("category").agg(F.sum(amount).alias("_s"))
    top_cat = cat_sums.agg(F.min_by("category", F.struct(-F.col("_s"), F.col("category"))).alias("top_category"))
    conc = top_concentration(ledger, 5, "category", amount)
    out = attach_one_row(attach_one_row(attach_one_row(pnl, growth), top_cat), conc)
    return out.select(
        "total_revenue",
        "total_expenses",
        "net_income",
        "gross_margin",
        "transaction_count",
        "mean_amount_growth",
        "store_count",
        "category_count",
        "top_category",
        "top5_share",
        F.when(F.col("_days") == 0, F.lit(None).cast("double"))
        .otherwise(ratio(F.col("total_revenue"), F.col("_days")))
        .alias("revenue_per_day"),
    )
