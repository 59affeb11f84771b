"""Ledger report jobs: each reads the stored ledger of a data folder and returns a DataFrame.

The ``*_SQL`` constants state the same results in DuckDB's dialect over views
named after the stored tables; the test suite runs them as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import filters, metrics, profiling
from tillbook.sources.tables import LEDGER_COLUMNS, ledger


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger(spark, data_dir)


# --- profit and loss -------------------------------------------------------

def pnl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and loss per store."""
    return metrics.pnl_summary(_ledger(spark, data_dir), by=["store_location"])


PNL_SUMMARY_SQL = """
SELECT store_location,
       CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(38,2)) AS total_revenue,
       CAST(abs(coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0)) AS DECIMAL(38,2)) AS total_expenses,
       CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) + coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0) AS DECIMAL(38,2)) AS net_income,
       CASE WHEN coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) = 0 THEN 0.0
            ELSE 100.0 * CAST(sum(amount) AS DOUBLE) / CAST(sum(CASE WHEN amount > 0 THEN amount END) AS DOUBLE) END AS gross_margin,
       avg(CAST(amount AS DOUBLE)) AS average_transaction,
       count(*) AS transaction_count,
       min(date) AS period_start, max(date) AS period_end
FROM ledger_entries WHERE store_location IS NOT NULL GROUP BY store_location
"""


def monthly_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, expenses, net income, margin, mean and count per calendar month."""
    return metrics.monthly_pnl(_ledger(spark, data_dir))


MONTHLY_PNL_SQL = """
SELECT strftime(date, '%Y-%m') AS period, CAST(min(year(date)) AS INTEGER) AS year, CAST(min(month(date)) AS INTEGER) AS month,
       CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(38,2)) AS total_revenue,
       CAST(abs(coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0)) AS DECIMAL(38,2)) AS total_expenses,
       CAST(sum(amount) AS DECIMAL(38,2)) AS net_income,
       CASE WHEN coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) = 0 THEN 0.0
            ELSE 100.0 * CAST(sum(amount) AS DOUBLE) / CAST(sum(CASE WHEN amount > 0 THEN amount END) AS DOUBLE) END AS gross_margin,
       avg(CAST(amount AS DOUBLE)) AS average_transaction,
       count(*) AS transaction_count
FROM ledger_entries GROUP BY 1
"""


def category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: signed total, count, mean, extremes and share of the grand total (uncategorised rows included in it)."""
    return metrics.category_metrics(_ledger(spark, data_dir))


CATEGORY_METRICS_SQL = """
WITH g AS (SELECT category, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount, count(*) AS transaction_count,
                  avg(CAST(amount AS DOUBLE)) AS average_amount, min(amount) AS min_amount, max(amount) AS max_amount
           FROM ledger_entries GROUP BY category),
     t AS (SELECT sum(total_amount) AS grand FROM g)
SELECT category, total_amount, transaction_count, average_amount,
       CASE WHEN grand = 0 THEN 0.0 ELSE 100.0 * CAST(total_amount AS DOUBLE) / CAST(grand AS DOUBLE) END AS percentage_of_total,
       min_amount, max_amount
FROM g, t WHERE category IS NOT NULL
"""


def ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger-wide revenue-to-expense ratio, mean inflow and outflow, variance, deviation and coefficient of variation."""
    return metrics.ratios(_ledger(spark, data_dir))


RATIOS_SQL = """
SELECT CASE WHEN sum(CASE WHEN amount < 0 THEN amount END) IS NULL THEN NULL
            ELSE CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS DOUBLE) / abs(CAST(sum(CASE WHEN amount < 0 THEN amount END) AS DOUBLE)) END AS revenue_to_expense_ratio,
       coalesce(avg(CASE WHEN amount > 0 THEN CAST(amount AS DOUBLE) END), 0) AS average_positive_transaction,
       coalesce(avg(CASE WHEN amount < 0 THEN CAST(amount AS DOUBLE) END), 0) AS average_negative_transaction,
       var_samp(CAST(amount AS DOUBLE)) AS transaction_value_variance,
       stddev_samp(CAST(amount AS DOUBLE)) AS transaction_value_std,
       CASE WHEN avg(CAST(amount AS DOUBLE)) = 0 THEN 0.0 ELSE stddev_samp(CAST(amount AS DOUBLE)) / avg(CAST(amount AS DOUBLE)) END AS coefficient_of_variation
FROM ledger_entries
"""


def seasonal_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, count and mean of amount by month of year, quarter and weekday, pooled over years."""
    return metrics.seasonal_metrics(_ledger(spark, data_dir))


SEASONAL_METRICS_SQL = """
SELECT 'monthly' AS season_type, CAST(month(date) AS VARCHAR) AS season_value, CAST(sum(amount) AS DECIMAL(38,2)) AS sum, count(*) AS count, CAST(sum(amount) AS DOUBLE) / count(*) AS mean FROM ledger_entries GROUP BY 2
UNION ALL
SELECT 'quarterly', CAST(quarter(date) AS VARCHAR), CAST(sum(amount) AS DECIMAL(38,2)), count(*), CAST(sum(amount) AS DOUBLE) / count(*) FROM ledger_entries GROUP BY 2
UNION ALL
SELECT 'day_of_week', dayname(date), CAST(sum(amount) AS DECIMAL(38,2)), count(*), CAST(sum(amount) AS DOUBLE) / count(*) FROM ledger_entries GROUP BY 2
"""


def target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly revenue, mean monthly count and mean transaction against the default targets."""
    return metrics.target_attainment(_ledger(spark, data_dir))


TARGET_ATTAINMENT_SQL = """
WITH m AS (SELECT strftime(date, '%Y-%m') AS p, coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS rev, sum(amount) AS s, count(*) AS c
           FROM ledger_entries GROUP BY 1),
     a AS (SELECT avg(CAST(rev AS DOUBLE)) AS monthly_revenue, avg(CAST(c AS DOUBLE)) AS transaction_count,
                  CAST(sum(s) AS DOUBLE) / sum(c) AS average_transaction FROM m),
     l AS (SELECT 'monthly_revenue' AS metric, monthly_revenue AS actual, 10000.0 AS target FROM a
           UNION ALL SELECT 'transaction_count', transaction_count, 100.0 FROM a
           UNION ALL SELECT 'average_transaction', average_transaction, 100.0 FROM a)
SELECT metric, actual, target, actual - target AS variance, 100.0 * actual / target AS achievement_rate FROM l
"""


def cycle_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, deviation and count of amounts by hour (when the ledger has times), weekday, month and quarter."""
    return metrics.cycle_profile(_ledger(spark, data_dir))


CYCLE_PROFILE_SQL = """
SELECT 'hour' AS cycle, CAST(hour(date) AS VARCHAR) AS value, avg(CAST(amount AS DOUBLE)) AS mean, stddev_samp(CAST(amount AS DOUBLE)) AS std, count(*) AS count
FROM ledger_entries WHERE (SELECT count(DISTINCT hour(date)) FROM ledger_entries) > 1 GROUP BY 2
UNION ALL SELECT 'day_of_week', dayname(date), avg(CAST(amount AS DOUBLE)), stddev_samp(CAST(amount AS DOUBLE)), count(*) FROM ledger_entries GROUP BY 2
UNION ALL SELECT 'month', CAST(month(date) AS VARCHAR), avg(CAST(amount AS DOUBLE)), stddev_samp(CAST(amount AS DOUBLE)), count(*) FROM ledger_entries GROUP BY 2
UNION ALL SELECT 'quarter', CAST(quarter(date) AS VARCHAR), avg(CAST(amount AS DOUBLE)), stddev_samp(CAST(amount AS DOUBLE)), count(*) FROM ledger_entries GROUP BY 2
"""

PERIOD_1 = ("2023-01-01", "2023-06-30")
PERIOD_2 = ("2024-01-01", "2024-06-30")


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """First half of 2023 against the first half of 2024."""
    return metrics.period_comparison(_ledger(spark, data_dir), PERIOD_1, PERIOD_2)


PERIOD_COMPARISON_SQL = """
WITH p AS (
  SELECT 1 AS p, CAST(amount AS DOUBLE) AS v FROM ledger_entries WHERE date >= DATE '2023-01-01' AND date < DATE '2023-07-01'
  UNION ALL
  SELECT 2, CAST(amount AS DOUBLE) FROM ledger_entries WHERE date >= DATE '2024-01-01' AND date < DATE '2024-07-01'),
s AS (SELECT p, sum(v) AS total, avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_samp(v) AS std,
             CAST(count(*) AS DOUBLE) AS count, min(v) AS min, max(v) AS max FROM p GROUP BY p),
l AS (UNPIVOT s ON total, mean, median, std, count, min, max INTO NAME measure VALUE val),
w AS (SELECT measure, max(CASE WHEN p = 1 THEN val END) AS period1, max(CASE WHEN p = 2 THEN val END) AS period2 FROM l GROUP BY measure)
SELECT measure, period1, period2,
       CASE WHEN measure IN ('total','mean','median','count') THEN period2 - period1 END AS change,
       CASE WHEN measure IN ('total','mean','median','count') THEN
            CASE WHEN period1 = 0 THEN CASE WHEN period2 > 0 THEN NULL ELSE 0.0 END ELSE 100.0 * (period2 - period1) / period1 END END AS change_pct
FROM w
"""


def resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, count and mean per day, week, month and quarter, labelled by period start."""
    return metrics.resample(_ledger(spark, data_dir))


RESAMPLE_SQL = """
WITH d AS (SELECT CAST(date AS DATE) AS day, amount FROM ledger_entries),
u AS (SELECT 'D' AS unit, day AS period_start, amount FROM d
      UNION ALL SELECT 'W', CAST(date_trunc('week', day) AS DATE), amount FROM d
      UNION ALL SELECT 'M', CAST(date_trunc('month', day) AS DATE), amount FROM d
      UNION ALL SELECT 'Q', CAST(date_trunc('quarter', day) AS DATE), amount FROM d)
SELECT unit, period_start, CAST(sum(amount) AS DECIMAL(38,2)) AS total, count(*) AS count, CAST(sum(amount) AS DOUBLE) / count(*) AS average
FROM u GROUP BY unit, period_start
"""


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed total, count and mean for each known store and calendar day with rows."""
    return metrics.daily_series(_ledger(spark, data_dir))


DAILY_SERIES_SQL = """
SELECT store_location, CAST(date AS DATE) AS day, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount, count(*) AS transaction_count,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount
FROM ledger_entries WHERE store_location IS NOT NULL AND store_location <> '' GROUP BY 1, 2
"""


def dimension_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net total, count, mean and share of the ledger total by category, store and payment method."""
    return metrics.dimension_totals(_ledger(spark, data_dir))


DIMENSION_TOTALS_SQL = """
WITH g AS (
  SELECT 'category' AS dimension, category AS value, sum(amount) AS total, count(*) AS count FROM ledger_entries WHERE category IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'store_location', store_location, sum(amount), count(*) FROM ledger_entries WHERE store_location IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'payment_method', payment_method, sum(amount), count(*) FROM ledger_entries WHERE payment_method IS NOT NULL GROUP BY 2),
t AS (SELECT sum(amount) AS grand FROM ledger_entries)
SELECT dimension, value, CAST(total AS DECIMAL(38,2)) AS total, count, CAST(total AS DOUBLE) / count AS mean,
       CASE WHEN grand = 0 THEN NULL ELSE 100.0 * CAST(total AS DOUBLE) / CAST(grand AS DOUBLE) END AS share
FROM g, t
"""


def store_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: total, count, mean and deviation of amounts with the first and last transaction."""
    return metrics.store_details(_ledger(spark, data_dir))


STORE_DETAILS_SQL = """
SELECT store_location, CAST(sum(amount) AS DECIMAL(38,2)) AS total, count(*) AS count, avg(CAST(amount AS DOUBLE)) AS mean,
       stddev_samp(CAST(amount AS DOUBLE)) AS std, min(date) AS first_date, max(date) AS last_date
FROM ledger_entries WHERE store_location IS NOT NULL GROUP BY 1
"""


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row comparison of stores: leader, count, mean total, efficiency, most active, highest mean and spread."""
    return metrics.store_scorecard(_ledger(spark, data_dir))


STORE_SCORECARD_SQL = """
WITH s AS (SELECT store_location, sum(amount) AS total, count(*) AS cnt, CAST(sum(amount) AS DOUBLE) / count(*) AS mean
           FROM ledger_entries WHERE store_location IS NOT NULL GROUP BY 1)
SELECT (SELECT store_location FROM s ORDER BY total DESC, store_location LIMIT 1) AS top_store,
       CAST(max(total) AS DECIMAL(38,2)) AS top_total, count(*) AS store_count, avg(CAST(total AS DOUBLE)) AS mean_store_total,
       avg(mean) AS efficiency,
       (SELECT store_location FROM s ORDER BY cnt DESC, store_location LIMIT 1) AS most_active_store,
       (SELECT store_location FROM s ORDER BY mean DESC, store_location LIMIT 1) AS highest_mean_store,
       CASE WHEN avg(CAST(total AS DOUBLE)) = 0 THEN NULL ELSE stddev_samp(CAST(total AS DOUBLE)) / avg(CAST(total AS DOUBLE)) END AS total_cv
FROM s
"""


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct categories and stores, as offered to filter choices."""
    return metrics.distinct_members(_ledger(spark, data_dir))


DISTINCT_MEMBERS_SQL = """
WITH v AS (SELECT DISTINCT 'category' AS dimension, category AS value FROM ledger_entries WHERE category IS NOT NULL
           UNION ALL SELECT DISTINCT 'store_location', store_location FROM ledger_entries WHERE store_location IS NOT NULL)
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value COLLATE "binary") AS INTEGER) AS position FROM v
"""


def value_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest amount and date of the ledger."""
    return metrics.value_bounds(_ledger(spark, data_dir))


VALUE_BOUNDS_SQL = """
SELECT min(amount) AS min_amount, max(amount) AS max_amount, min(date) AS min_date, max(date) AS max_date FROM ledger_entries
"""


def top_store_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of the five stores with the largest net sum, zero on their inactive days."""
    return metrics.top_store_series(_ledger(spark, data_dir))


TOP_STORE_SERIES_SQL = """
WITH top AS (SELECT store_location FROM ledger_entries WHERE store_location IS NOT NULL GROUP BY 1 ORDER BY sum(amount) DESC, store_location LIMIT 5),
d AS (SELECT CAST(date AS DATE) AS day, store_location, sum(amount) AS total FROM ledger_entries WHERE store_location IN (SELECT store_location FROM top) GROUP BY 1, 2),
days AS (SELECT DISTINCT day FROM d)
SELECT days.day, top.store_location, CAST(coalesce(d.total, 0) AS DECIMAL(38,2)) AS total
FROM days CROSS JOIN top LEFT JOIN d ON d.day = days.day AND d.store_location = top.store_location
"""


def store_month_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net amount for every store and month of the ledger, zero where a store had no rows."""
    return metrics.store_month_heatmap(_ledger(spark, data_dir))


STORE_MONTH_HEATMAP_SQL = """
WITH s AS (SELECT DISTINCT store_location FROM ledger_entries WHERE store_location IS NOT NULL),
m AS (SELECT DISTINCT strftime(date, '%Y-%m') AS month FROM ledger_entries),
t AS (SELECT store_location, strftime(date, '%Y-%m') AS month, sum(amount) AS total FROM ledger_entries WHERE store_location IS NOT NULL GROUP BY 1, 2)
SELECT s.store_location, m.month, CAST(coalesce(t.total, 0) AS DECIMAL(38,2)) AS total
FROM s CROSS JOIN m LEFT JOIN t ON t.store_location = s.store_location AND t.month = m.month
"""


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly revenue, expenses and net income with the best and worst month by revenue."""
    return metrics.monthly_summary(_ledger(spark, data_dir))


MONTHLY_SUMMARY_SQL = """
WITH m AS (SELECT strftime(date, '%Y-%m') AS period, coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS rev,
                  abs(coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0)) AS exp FROM ledger_entries GROUP BY 1)
SELECT avg(CAST(rev AS DOUBLE)) AS mean_revenue, avg(CAST(exp AS DOUBLE)) AS mean_expenses, avg(CAST(rev - exp AS DOUBLE)) AS mean_net,
       (SELECT period FROM m ORDER BY rev DESC, period LIMIT 1) AS best_month,
       (SELECT period FROM m ORDER BY rev ASC, period LIMIT 1) AS worst_month
FROM m
"""


def growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean month-over-month growth of amount and count with the best and worst growth months."""
    return metrics.growth_summary(_ledger(spark, data_dir))


GROWTH_SUMMARY_SQL = """
WITH m AS (SELECT strftime(date, '%Y-%m') AS period, sum(amount) AS total, count(*) AS cnt FROM ledger_entries GROUP BY 1),
g AS (SELECT period,
             CASE WHEN lag(total) OVER w = 0 THEN NULL ELSE 100.0 * (CAST(total AS DOUBLE) / CAST(lag(total) OVER w AS DOUBLE) - 1) END AS ag,
             CASE WHEN lag(cnt) OVER w = 0 THEN NULL ELSE 100.0 * (CAST(cnt AS DOUBLE) / lag(cnt) OVER w - 1) END AS cg
      FROM m WINDOW w AS (ORDER BY period))
SELECT avg(ag) AS mean_amount_growth, avg(cg) AS mean_count_growth,
       (SELECT period FROM g WHERE ag IS NOT NULL ORDER BY ag DESC, period LIMIT 1) AS best_period,
       (SELECT period FROM g WHERE ag IS NOT NULL ORDER BY ag ASC, period LIMIT 1) AS worst_period
FROM g
"""


def seasonal_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and worst month, best quarter and best and worst weekday by pooled total."""
    return metrics.seasonal_extremes(_ledger(spark, data_dir))


SEASONAL_EXTREMES_SQL = """
WITH m AS (SELECT month(date) AS k, sum(amount) AS s FROM ledger_entries GROUP BY 1),
q AS (SELECT quarter(date) AS k, sum(amount) AS s FROM ledger_entries GROUP BY 1),
w AS (SELECT isodow(date) - 1 AS k, dayname(date) AS name, sum(amount) AS s FROM ledger_entries GROUP BY 1, 2)
SELECT CAST((SELECT k FROM m ORDER BY s DESC, k LIMIT 1) AS INTEGER) AS best_month,
       CAST((SELECT k FROM m ORDER BY s ASC, k LIMIT 1) AS INTEGER) AS worst_month,
       CASE WHEN (SELECT min(s) FROM m) = 0 THEN NULL
            ELSE 100.0 * CAST((SELECT max(s) FROM m) - (SELECT min(s) FROM m) AS DOUBLE) / CAST((SELECT min(s) FROM m) AS DOUBLE) END AS month_spread_pct,
       CAST((SELECT k FROM q ORDER BY s DESC, k LIMIT 1) AS INTEGER) AS best_quarter,
       (SELECT name FROM w ORDER BY s DESC, k LIMIT 1) AS best_weekday,
       (SELECT name FROM w ORDER BY s ASC, k LIMIT 1) AS worst_weekday
"""


def weekend_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily total on weekends against weekdays, with their ratio."""
    return metrics.weekend_effect(_ledger(spark, data_dir))


WEEKEND_EFFECT_SQL = """
WITH d AS (SELECT CAST(date AS DATE) AS day, CAST(sum(amount) AS DOUBLE) AS total FROM ledger_entries GROUP BY 1),
m AS (SELECT avg(CASE WHEN isodow(day) >= 6 THEN total END) AS weekend_mean, avg(CASE WHEN isodow(day) < 6 THEN total END) AS weekday_mean FROM d)
SELECT weekend_mean, weekday_mean,
       CASE WHEN weekday_mean = 0 THEN NULL ELSE weekend_mean / weekday_mean END AS ratio,
       CASE WHEN weekday_mean = 0 THEN NULL ELSE weekend_mean / weekday_mean - 1 END AS rel_diff,
       CASE WHEN weekday_mean = 0 THEN NULL ELSE abs(weekend_mean / weekday_mean - 1) > 0.1 END AS notable
FROM m
"""


def month_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily total per month of year, its best and worst month, and whether seasonality is strong."""
    return metrics.month_effect(_ledger(spark, data_dir))


MONTH_EFFECT_SQL = """
WITH d AS (SELECT CAST(date AS DATE) AS day, CAST(sum(amount) AS DOUBLE) AS total FROM ledger_entries GROUP BY 1),
m AS (SELECT month(day) AS k, avg(total) AS mean FROM d GROUP BY 1),
c AS (SELECT CASE WHEN avg(mean) = 0 THEN NULL ELSE stddev_samp(mean) / avg(mean) END AS cv FROM m)
SELECT CAST((SELECT k FROM m ORDER BY mean DESC, k LIMIT 1) AS INTEGER) AS best_month,
       CAST((SELECT k FROM m ORDER BY mean ASC, k LIMIT 1) AS INTEGER) AS worst_month,
       cv, cv > 0.2 AS strong
FROM c
"""


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of profit and loss, growth, store and category counts, concentration and revenue per day."""
    return metrics.executive_summary(_ledger(spark, data_dir))


def top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten categories and stores by total, by count and by mean amount."""
    return metrics.top_groups(_ledger(spark, data_dir))


TOP_GROUPS_SQL = """
WITH g AS (
  SELECT 'category' AS dimension, category AS value, CAST(sum(amount) AS DOUBLE) AS total, CAST(count(*) AS DOUBLE) AS count, CAST(sum(amount) AS DOUBLE) / count(*) AS mean
  FROM ledger_entries WHERE category IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'store_location', store_location, CAST(sum(amount) AS DOUBLE), CAST(count(*) AS DOUBLE), CAST(sum(amount) AS DOUBLE) / count(*)
  FROM ledger_entries WHERE store_location IS NOT NULL GROUP BY 2),
l AS (UNPIVOT g ON total, count, mean INTO NAME measure VALUE score),
r AS (SELECT dimension, measure, CAST(row_number() OVER (PARTITION BY dimension, measure ORDER BY score DESC, value) AS INTEGER) AS rank, value, score FROM l)
SELECT * FROM r WHERE rank <= 10
"""


def top_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the five largest categories in the total of categorised rows."""
    return metrics.top_concentration(_ledger(spark, data_dir))


TOP_CONCENTRATION_SQL = """
WITH s AS (SELECT category, sum(amount) AS s FROM ledger_entries WHERE category IS NOT NULL GROUP BY 1),
t AS (SELECT sum(s) AS top FROM (SELECT s FROM s ORDER BY s DESC, category LIMIT 5))
SELECT CASE WHEN (SELECT sum(s) FROM s) = 0 THEN NULL ELSE 100.0 * CAST(top AS DOUBLE) / CAST((SELECT sum(s) FROM s) AS DOUBLE) END AS top5_share FROM t
"""


# --- filters ----------------------------------------------------------------

DATE_RANGE = ("2023-03-01", "2023-05-31")
MEMBER_STORES = ["Harbor Point", "Ash Hollow"]
MEMBER_CATEGORIES = ["Fuel", "Merchandise"]
AMOUNT_CATEGORIES = ["Fuel", "Payroll"]
AMOUNT_RANGE = (-500.00, 500.00)
KNOWN_STORE_RANGE = ("2024-01-01", "2024-03-31")


def ledger_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows from 2023-03-01 through the whole of 2023-05-31."""
    return filters.date_range(_ledger(spark, data_dir), *DATE_RANGE).select(*LEDGER_COLUMNS)


LEDGER_DATE_RANGE_SQL = """
SELECT id, date, amount, category, subcategory, description, store_location, payment_method FROM ledger_entries
WHERE date >= TIMESTAMP '2023-03-01' AND date < TIMESTAMP '2023-06-01'
"""


def ledger_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows of Harbor Point and Ash Hollow in the Fuel and Merchandise categories."""
    return filters.members(_ledger(spark, data_dir), stores=MEMBER_STORES, categories=MEMBER_CATEGORIES).select(*LEDGER_COLUMNS)


LEDGER_MEMBERS_SQL = """
SELECT id, date, amount, category, subcategory, description, store_location, payment_method FROM ledger_entries
WHERE store_location IN ('Harbor Point', 'Ash Hollow') AND category IN ('Fuel', 'Merchandise')
"""


def ledger_amount_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel and Payroll rows with a signed amount between -500 and 500."""
    return filters.amount_range(_ledger(spark, data_dir), AMOUNT_CATEGORIES, AMOUNT_RANGE).select(*LEDGER_COLUMNS)


LEDGER_AMOUNT_RANGE_SQL = """
SELECT id, date, amount, category, subcategory, description, store_location, payment_method FROM ledger_entries
WHERE category IN ('Fuel', 'Payroll') AND amount BETWEEN -500.00 AND 500.00
"""


def known_store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-quarter 2024 rows whose store is known (neither NULL nor empty)."""
    return filters.known_store_rows(_ledger(spark, data_dir), *KNOWN_STORE_RANGE).select(*LEDGER_COLUMNS)


KNOWN_STORE_ROWS_SQL = """
SELECT id, date, amount, category, subcategory, description, store_location, payment_method FROM ledger_entries
WHERE date >= TIMESTAMP '2024-01-01' AND date < TIMESTAMP '2024-04-01' AND store_location IS NOT NULL AND store_location <> ''
"""


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1000 newest transactions, ranked newest first."""
    return filters.latest_transactions(_ledger(spark, data_dir), 1000)


LATEST_TRANSACTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY date DESC, id DESC) AS INTEGER) AS rank, id, date, amount, category, subcategory, description, store_location, payment_method
FROM ledger_entries ORDER BY date DESC, id DESC LIMIT 1000
"""


# --- profiles ---------------------------------------------------------------

def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and share for each ledger column that has any."""
    return profiling.missing_profile(_ledger(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum, mean, deviation, extremes and exact quartiles of amounts."""
    return profiling.numeric_profile(_ledger(spark, data_dir))


NUMERIC_PROFILE_SQL = """
SELECT count(amount) AS count, CAST(sum(amount) AS DECIMAL(38,2)) AS sum, avg(CAST(amount AS DOUBLE)) AS mean, stddev_samp(CAST(amount AS DOUBLE)) AS std,
       CAST(min(amount) AS DOUBLE) AS min, quantile_cont(CAST(amount AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(amount AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(amount AS DOUBLE), 0.75) AS q75, CAST(max(amount) AS DOUBLE) AS max,
       CASE WHEN avg(CAST(amount AS DOUBLE)) = 0 THEN NULL ELSE stddev_samp(CAST(amount AS DOUBLE)) / avg(CAST(amount AS DOUBLE)) END AS cv
FROM ledger_entries
"""


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent values and the exact distinct count of each ledger dimension."""
    return profiling.categorical_profile(_ledger(spark, data_dir))


CATEGORICAL_PROFILE_SQL = """
WITH l AS (SELECT 'category' AS dimension, category AS value FROM ledger_entries
           UNION ALL SELECT 'subcategory', subcategory FROM ledger_entries
           UNION ALL SELECT 'store_location', store_location FROM ledger_entries
           UNION ALL SELECT 'payment_method', payment_method FROM ledger_entries),
c AS (SELECT dimension, value, count(*) AS count FROM l WHERE value IS NOT NULL GROUP BY 1, 2),
d AS (SELECT dimension, count(*) AS distinct_count FROM c GROUP BY 1),
r AS (SELECT dimension, CAST(row_number() OVER (PARTITION BY dimension ORDER BY count DESC, value) AS INTEGER) AS rank, value, count FROM c)
SELECT r.dimension, rank, value, count, distinct_count FROM r JOIN d USING (dimension) WHERE rank <= 10
"""


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of amount and of log10 of positive amounts."""
    return profiling.amount_histogram(_ledger(spark, data_dir))


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of amount per store: quartiles, whiskers and outlier count."""
    return profiling.box_summary(_ledger(spark, data_dir))


BOX_SUMMARY_SQL = """
WITH q AS (SELECT store_location, quantile_cont(CAST(amount AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(amount AS DOUBLE), 0.5) AS median,
                  quantile_cont(CAST(amount AS DOUBLE), 0.75) AS q3 FROM ledger_entries WHERE store_location IS NOT NULL GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.store_location, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(CASE WHEN CAST(amount AS DOUBLE) >= lo THEN CAST(amount AS DOUBLE) END) AS lower_whisker,
       max(CASE WHEN CAST(amount AS DOUBLE) <= hi THEN CAST(amount AS DOUBLE) END) AS upper_whisker,
       count(CASE WHEN CAST(amount AS DOUBLE) < lo OR CAST(amount AS DOUBLE) > hi THEN 1 END) AS outlier_count
FROM ledger_entries e JOIN f ON e.store_location = f.store_location GROUP BY f.store_location
"""


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger-wide IQR fences and the count, share and range of amounts outside them."""
    return profiling.outlier_summary(_ledger(spark, data_dir))


OUTLIER_SUMMARY_SQL = """
WITH q AS (SELECT quantile_cont(CAST(amount AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(amount AS DOUBLE), 0.75) AS q3 FROM ledger_entries),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q),
o AS (SELECT CAST(amount AS DOUBLE) AS v, lower_fence, upper_fence FROM ledger_entries, f)
SELECT any_value(lower_fence) AS lower_fence, any_value(upper_fence) AS upper_fence,
       count(CASE WHEN v < lower_fence OR v > upper_fence THEN 1 END) AS outlier_count,
       100.0 * count(CASE WHEN v < lower_fence OR v > upper_fence THEN 1 END) / count(*) AS outlier_pct,
       min(CASE WHEN v < lower_fence OR v > upper_fence THEN v END) AS outlier_min,
       max(CASE WHEN v < lower_fence OR v > upper_fence THEN v END) AS outlier_max,
       avg(CASE WHEN v < lower_fence OR v > upper_fence THEN v END) AS outlier_mean
FROM o
"""


def top_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten IQR outliers with the largest signed amount."""
    out = profiling.top_outliers(_ledger(spark, data_dir), 10)
    return out.select("rank", "id", "date", "amount", "category", "store_location")


TOP_OUTLIERS_SQL = """
WITH q AS (SELECT quantile_cont(CAST(amount AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(amount AS DOUBLE), 0.75) AS q3 FROM ledger_entries),
o AS (SELECT e.* FROM ledger_entries e, q WHERE CAST(amount AS DOUBLE) < q1 - 1.5 * (q3 - q1) OR CAST(amount AS DOUBLE) > q3 + 1.5 * (q3 - q1))
SELECT CAST(row_number() OVER (ORDER BY amount DESC, id) AS INTEGER) AS rank, id, date, amount, category, store_location
FROM o ORDER BY amount DESC, id LIMIT 10
"""


def calendar_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among amount and calendar parts of the date, ranked against amount."""
    return profiling.calendar_correlation(_ledger(spark, data_dir))


def ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical cumulative distribution of amounts, one row per distinct amount."""
    return profiling.ecdf(_ledger(spark, data_dir))


ECDF_SQL = """
WITH c AS (SELECT amount, count(*) AS count FROM ledger_entries GROUP BY 1)
SELECT amount, count, CAST(sum(count) OVER (ORDER BY amount) AS DOUBLE) / (SELECT count(*) FROM ledger_entries) AS cum_fraction FROM c
"""


def approx_store_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based amount quantiles per store, for stores too large for exact ones."""
    return profiling.approx_quantiles(_ledger(spark, data_dir))


def approx_categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct counts of the ledger's text columns."""
    return profiling.approx_distinct_profile(_ledger(spark, data_dir))

