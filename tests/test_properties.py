"""Properties: exact quantiles against NumPy on generated data, results that do not depend on
partitioning, per-store results equal to running each store alone, and parts adding up."""

from __future__ import annotations

import decimal
import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillbook.functions.stats import exact_quantiles, ranked_value_counts
from tillbook.operators import metrics, series
from tillbook.sources.tables import ledger

PROBS = {"q05": 0.05, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}

# Made-up (key, value) rows: one hot key, repeated values, zeros, negatives and a long tail.
values = st.one_of(
    st.integers(-200, 200).map(lambda c: c / 4),
    st.sampled_from([0.0, 0.0, 1e6, -1e6, 0.01, -0.01]),
    st.floats(-1e7, 1e7, allow_nan=False, allow_infinity=False).map(lambda v: round(v, 2)),
)
rows = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), values), min_size=1, max_size=120)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_exact_quantiles_match_numpy(spark, data):
    df = spark.createDataFrame(data, "k string, v double")
    got = {r["k"]: r for r in exact_quantiles(df, ["k"], "v", PROBS).collect()}
    for key in {k for k, _ in data}:
        vals = np.array([v for k, v in data if k == key])
        assert got[key]["n"] == len(vals)
        for name, q in PROBS.items():
            assert math.isclose(got[key][name], float(np.percentile(vals, q * 100)), rel_tol=1e-9, abs_tol=1e-9)
    ranked = ranked_value_counts(df, [], "v").collect()
    total = len(data)
    for r in ranked:
        assert r["cum"] == sum(1 for _, v in data if v <= r["v"])
        assert r["n"] == total


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    base = ledger(spark, sf_dir)
    shuffled = base.repartition(13, "amount")
    for op in (metrics.monthly_pnl, metrics.store_scorecard, lambda d: series.trend_linear(series.daily_points(d))):
        a = sorted((tuple(r) for r in op(base).collect()), key=repr)
        b = sorted((tuple(r) for r in op(shuffled).collect()), key=repr)
        assert len(a) == len(b)
        for x, y in zip(a, b):
            for u, w in zip(x, y):
                if isinstance(u, float):
                    assert math.isclose(u, w, rel_tol=1e-9, abs_tol=1e-9)
                else:
                    assert u == w


def test_by_store_equals_each_store_alone(spark, sf_dir):
    base = ledger(spark, sf_dir)
    together = {r["store_location"]: r for r in metrics.pnl_summary(base, by=["store_location"]).collect()}
    stores = [r[0] for r in base.where("store_location IS NOT NULL").select("store_location").distinct().limit(5).collect()]
    for store in stores:
        alone = metrics.pnl_summary(base.where(F.col("store_location") == store), by=[]).collect()[0]
        row = together[store]
        for c in ("total_revenue", "total_expenses", "net_income", "transaction_count", "period_start", "period_end"):
            assert row[c] == alone[c]


def test_months_add_up_to_the_whole(spark, sf_dir):
    base = ledger(spark, sf_dir)
    months = metrics.monthly_pnl(base).collect()
    whole = metrics.pnl_summary(base, by=[]).collect()[0]
    assert sum((r["net_income"] for r in months), decimal.Decimal(0)) == whole["net_income"]
    assert sum(r["transaction_count"] for r in months) == whole["transaction_count"]
    assert sum((r["total_revenue"] for r in months), decimal.Decimal(0)) == whole["total_revenue"]
