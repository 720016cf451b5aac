"""Feature queries over the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import anomalies
from ledgerspark.operators import features as op
from ledgerspark.plans.common import facts
from ledgerspark.plans.sqltext import DOW, EXP, mean2, money, ratio


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact with calendar, amount, rolling, share, balance and gap features."""
    return op.enrich_transactions(facts(spark, data_dir))


def calendar_features(spark, data_dir):
    return op.calendar_features(facts(spark, data_dir))


def amount_buckets(spark, data_dir):
    return op.amount_buckets(facts(spark, data_dir))


def daily_spend(spark, data_dir):
    return op.daily_spend(facts(spark, data_dir))


def rolling_spend(spark, data_dir):
    return op.rolling_spend(facts(spark, data_dir))


def spending_velocity(spark, data_dir):
    return op.spending_velocity(facts(spark, data_dir))


def monthly_share(spark, data_dir):
    return op.monthly_share(facts(spark, data_dir))


def balance_changes(spark, data_dir):
    return op.balance_changes(facts(spark, data_dir))


def balance_normalized(spark, data_dir):
    return op.balance_normalized(facts(spark, data_dir))


def transaction_gaps(spark, data_dir):
    return op.transaction_gaps(facts(spark, data_dir))


def unusual_expenses(spark, data_dir):
    """Every expense with a score of how easily random cuts tell it from the others."""
    return anomalies.unusual_expenses(facts(spark, data_dir))


def cumulative_monthly_spend(spark, data_dir):
    return op.cumulative_monthly_spend(facts(spark, data_dir))


def velocity_series(spark, data_dir):
    return op.velocity_series(facts(spark, data_dir))


def monthly_category_stats(spark, data_dir):
    return op.monthly_category_stats(facts(spark, data_dir))


def monthly_lags(spark, data_dir):
    return op.monthly_lags(op.monthly_category_stats(facts(spark, data_dir)))


def monthly_ml_features(spark, data_dir):
    return op.monthly_ml_features(op.monthly_category_stats(facts(spark, data_dir)))


# ---------------------------------------------------------------- reference SQL

CALENDAR_FEATURES_SQL = f"""
SELECT raw_id, year(transaction_date) AS year, month(transaction_date) AS month, day(transaction_date) AS day,
       {DOW} AS day_of_week, weekofyear(transaction_date) AS week_of_year, quarter(transaction_date) AS quarter,
       strftime(transaction_date, '%A') AS day_name,
       CASE WHEN isodow(transaction_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN day(transaction_date) <= 3 THEN 1 ELSE 0 END AS is_month_start,
       CASE WHEN day(transaction_date) >= 28 THEN 1 ELSE 0 END AS is_month_end,
       day(transaction_date - INTERVAL 2 DAY) - 1 AS days_since_payday
FROM mart_facts
"""

AMOUNT_BUCKETS_SQL = """
SELECT raw_id, CAST(abs(amount) AS DECIMAL(12,2)) AS abs_amount,
       CASE WHEN abs(amount) < 10 THEN 'micro' WHEN abs(amount) <= 50 THEN 'small'
            WHEN abs(amount) <= 200 THEN 'medium' WHEN abs(amount) <= 500 THEN 'large' ELSE 'major' END AS amount_bucket
FROM mart_facts
"""

_DAILY = f"""
WITH b AS (SELECT account_id, min(transaction_date) lo, max(transaction_date) hi FROM mart_facts GROUP BY 1),
s AS (SELECT account_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b),
x AS (SELECT account_id, transaction_date AS d, sum({EXP}) AS v FROM mart_facts GROUP BY 1, 2),
daily AS (SELECT s.account_id, s.d, coalesce(x.v, 0) AS v FROM s LEFT JOIN x ON s.account_id = x.account_id AND s.d = x.d),
roll AS (SELECT account_id, d, v,
                sum(v) OVER (PARTITION BY account_id ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
                sum(v) OVER (PARTITION BY account_id ORDER BY d ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
                coalesce(sum(v) OVER (PARTITION BY account_id ORDER BY d ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING), 0) AS p7
         FROM daily)
"""

DAILY_SPEND_SQL = _DAILY + f"SELECT account_id, d AS spend_date, {money('v')} AS spend FROM daily"

ROLLING_SPEND_SQL = _DAILY + f"""
SELECT f.raw_id, {money('r.s7')} AS rolling_7d_spend, {money('r.s30')} AS rolling_30d_spend
FROM mart_facts f JOIN roll r ON f.account_id = r.account_id AND f.transaction_date = r.d
"""

SPENDING_VELOCITY_SQL = _DAILY + f"""
SELECT f.raw_id, {money('r.s7 - r.p7')} AS spending_velocity
FROM mart_facts f JOIN roll r ON f.account_id = r.account_id AND f.transaction_date = r.d
"""

VELOCITY_SERIES_SQL = _DAILY + f"SELECT account_id, d AS spend_date, {money('s7')} AS spend_7d, {money('s7 - p7')} AS velocity FROM roll"

MONTHLY_SHARE_SQL = f"""
WITH m AS (SELECT account_id, year(transaction_date) y, month(transaction_date) m, sum({EXP}) AS t
           FROM mart_facts GROUP BY 1, 2, 3)
SELECT f.raw_id, CASE WHEN f.is_expense = 1 THEN
         {ratio("abs(f.amount)", "CASE WHEN coalesce(m.t, 0) > 0 THEN m.t ELSE 1 END", 4)}
       ELSE CAST(0 AS DECIMAL(18,4)) END AS monthly_category_share
FROM mart_facts f JOIN m ON f.account_id = m.account_id AND year(f.transaction_date) = m.y AND month(f.transaction_date) = m.m
"""

BALANCE_CHANGES_SQL = f"""
WITH l AS (SELECT raw_id, balance, lag(balance) OVER (PARTITION BY account_id ORDER BY transaction_date, raw_id) AS pb
           FROM mart_facts)
SELECT raw_id, CAST(balance - pb AS DECIMAL(13,2)) AS balance_change,
       CASE WHEN pb IS NULL OR pb = 0 THEN NULL ELSE {ratio("balance - pb", "pb", 4, 100)} END AS balance_pct_change
FROM l
"""

BALANCE_NORMALIZED_SQL = f"""
WITH r AS (SELECT account_id, min(balance) lo, max(balance) hi FROM mart_facts GROUP BY 1)
SELECT f.raw_id, CASE WHEN r.hi = r.lo THEN CAST(0.5 AS DECIMAL(8,4))
                      ELSE {ratio("f.balance - r.lo", "r.hi - r.lo", 4, 1, 8)} END AS balance_normalized
FROM mart_facts f JOIN r ON f.account_id = r.account_id
"""

TRANSACTION_GAPS_SQL = """
SELECT raw_id, CAST(coalesce(transaction_date - lag(transaction_date) OVER (PARTITION BY account_id ORDER BY transaction_date, raw_id), 0) AS INTEGER) AS days_since_prev_tx
FROM mart_facts
"""

CUMULATIVE_MONTHLY_SPEND_SQL = f"""
SELECT raw_id, {money("sum(abs(amount)) OVER (PARTITION BY account_id, year(transaction_date), month(transaction_date), category_code ORDER BY transaction_date, raw_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")} AS cumulative_spend
FROM mart_facts WHERE is_expense = 1
"""

MONTHLY_CATEGORY_STATS_SQL = f"""
SELECT account_id, year(transaction_date) AS year, month(transaction_date) AS month, category_code,
       year(transaction_date) * 12 + month(transaction_date) AS period,
       {money("sum(abs(amount))")} AS total_spend, count(*) AS tx_count, {mean2("sum(abs(amount))", "count(*)")} AS avg_spend,
       CAST(max(abs(amount)) AS DECIMAL(12,2)) AS max_spend
FROM mart_facts WHERE is_expense = 1 GROUP BY 1, 2, 3, 4, 5
"""

_STATS = f"""
SELECT account_id, category_code, year(transaction_date) * 12 + month(transaction_date) AS period,
       {money("sum(abs(amount))")} AS total_spend
FROM mart_facts WHERE is_expense = 1 GROUP BY 1, 2, 3
"""

MONTHLY_LAGS_SQL = f"""
SELECT account_id, category_code, period, total_spend,
       lag(total_spend, 1) OVER w AS lag_1m_spend, lag(total_spend, 2) OVER w AS lag_2m_spend,
       lag(total_spend, 3) OVER w AS lag_3m_spend
FROM ({_STATS}) WINDOW w AS (PARTITION BY account_id, category_code ORDER BY period)
"""

MONTHLY_ML_FEATURES_SQL = f"""
WITH s AS ({_STATS}),
t AS (SELECT *, {money("sum(total_spend) OVER (PARTITION BY account_id, period)")} AS month_total FROM s),
l AS (SELECT *, lag(total_spend, 1) OVER w AS lag_1m_spend, lag(total_spend, 2) OVER w AS lag_2m_spend,
             lag(total_spend, 3) OVER w AS lag_3m_spend, lag(month_total, 1) OVER w AS lag_1m_total
      FROM t WINDOW w AS (PARTITION BY account_id, category_code ORDER BY period))
SELECT account_id, category_code, period, CAST((period - 1) % 12 + 1 AS INTEGER) AS month,
       CAST(((period - 1) % 12) // 3 + 1 AS INTEGER) AS quarter, total_spend, lag_1m_spend, lag_2m_spend,
       lag_3m_spend, month_total, lag_1m_total
FROM l WHERE lag_1m_spend IS NOT NULL
"""
