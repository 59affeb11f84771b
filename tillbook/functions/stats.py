"""Statistics that stay distributed: ratios, correlations and exact quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of one value bucket of the rank helper, in units of sign(v)*ln(1+|v|).
# 16 buckets per e-fold keep each bucket's value range within about 6%.
_BUCKETS_PER_EFOLD = 16


def ratio(num: Column, den: Column) -> Column:
    """num/den as DOUBLE, NULL when den is 0 or NULL (never infinite)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct_change(current: Column, previous: Column) -> Column:
    """100*(current/previous - 1), keeping the previous value's sign; NULL on a zero base."""
    return (ratio(current, previous) - F.lit(1.0)) * F.lit(100.0)


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation as an aggregate; NULL when either side is constant."""
    x = x.cast("double")
    y = y.cast("double")
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def money_sum(c: Column | str) -> Column:
    """Exact decimal sum widened to DECIMAL(38,2); 0 for an empty group is left to callers."""
    return F.sum(c).cast("decimal(38,2)")


def value_bucket(value: Column) -> Column:
    """A monotone, skew-resistant bucket of a number: log-scale ranges on each side of 0."""
    v = value.cast("double")
    t = F.signum(v) * F.log1p(F.abs(v))
    # Never NULL: a join on it then adds no filter to one side, and Spark sees that both sides read the same counts.
    return F.coalesce(F.floor(t * F.lit(float(_BUCKETS_PER_EFOLD))).cast("long"), F.lit(0).cast("long"))


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``cnt`` rows per key and distinct value; NULL values are left out, and keys must be non-NULL.

    Everything that is derived from the same counts in one query shares one scan and one shuffle of the rows.
    """
    base = df if keys else df.withColumn("_all", F.lit(0))
    counts = base.where(F.col(value).isNotNull()).groupBy(*(keys or ["_all"]), value).agg(F.count(F.lit(1)).alias("cnt"))
    return counts if keys else counts.drop("_all")


def counted_stats(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """count, sum, mean, std, min and max per key, from :func:`value_counts`."""
    v, x, n = F.col(value), F.col(value).cast("double"), F.col("cnt")
    sums = counts.groupBy(*keys).agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).alias("count"),
        F.sum(v * n).alias("sum"),
        F.sum(v * v * n).cast("double").alias("_squares"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    )
    total = F.col("sum").cast("double")
    spread = F.greatest(F.lit(0.0), F.col("_squares") - total * total / F.col("count"))
    std = F.when(F.col("count") > 1, F.when(F.col("min") == F.col("max"), 0.0).otherwise(F.sqrt(spread / (F.col("count") - 1))))
    return sums.select(*keys, "count", "sum", F.try_divide(total, F.col("count")).alias("mean"), std.alias("std"), "min", "max")


def ranked_value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per key and distinct value: ``cnt`` rows, ``cum`` rows at or below it, ``n`` rows of the key.

    Rows are first reduced to distinct (key, value) counts with a partial
    aggregate.  The running count is then computed inside value buckets, each
    a separate window partition, and shifted by the totals of the lower
    buckets.  A key holding a third of all rows is therefore spread over many
    tasks instead of being sorted in one.  NULL values are left out; keys must
    be non-NULL.
    """
    keys = list(keys)
    work_keys = keys or ["_all"]
    counts = value_counts(df, keys, value).withColumn("_bucket", value_bucket(F.col(value)))
    if not keys:
        counts = counts.withColumn("_all", F.lit(0))
    bucket_totals = counts.groupBy(*work_keys, "_bucket").agg(F.sum("cnt").alias("_bcnt"))
    by_bucket = Window.partitionBy(*work_keys).orderBy("_bucket")
    offsets = bucket_totals.select(
        *work_keys,
        "_bucket",
        F.coalesce(
            F.sum("_bcnt").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_bcnt").over(Window.partitionBy(*work_keys)).alias("n"),
    )
    in_bucket = Window.partitionBy(*work_keys, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = counts.join(offsets, [*work_keys, "_bucket"]).select(
        *work_keys,
        value,
        "cnt",
        (F.col("_offset") + F.sum("cnt").over(in_bucket)).alias("cum"),
        "n",
    )
    return ranked.drop("_all") if not keys else ranked


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float]
) -> DataFrame:
    """Exact quantiles with linear interpolation, one column per entry of ``probs``.

    The q-quantile of n sorted values v1..vn sits at position 1 + q(n-1), as in
    Spark's ``percentile`` and DuckDB's ``quantile_cont``.  Built on
    :func:`ranked_value_counts`, so memory per task does not grow with the
    largest group.  Returns the keys, ``n`` and the quantile columns (DOUBLE).
    """
    keys = list(keys)
    ranked = ranked_value_counts(df, keys, value)
    v = F.col(value).cast("double")
    aggs = [F.max("n").alias("n")]
    for name, q in probs.items():
        pos = F.lit(1.0) + F.lit(float(q)) * (F.col("n") - F.lit(1))
        aggs.append(F.min(F.when(F.col("cum") >= F.floor(pos), v)).alias(f"_{name}_lo"))
        aggs.append(F.min(F.when(F.col("cum") >= F.ceil(pos), v)).alias(f"_{name}_hi"))
    grouped = ranked.groupBy(*keys).agg(*aggs) if keys else ranked.agg(*aggs)
    outs = []
    for name, q in probs.items():
        pos = F.lit(1.0) + F.lit(float(q)) * (F.col("n") - F.lit(1))
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        outs.append((lo + frac * (hi - lo)).alias(name))
    return grouped.select(*keys, "n", *outs)
