"""Mart and report queries over the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import forecast_store as fs
from ledgerspark.operators import mart as op
from ledgerspark.operators import reports as rp
from ledgerspark.plans.common import dim, facts
from ledgerspark.plans.sqltext import DOW, EXP, INC, mean2, money, ratio
from ledgerspark.session import run_folder
from ledgerspark.sources.tables import read_table


def monthly_cashflow(spark: SparkSession, data_dir: str, exclude_transfers: bool = False) -> DataFrame:
    """What each account earned, spent and saved each month, transfers between accounts included by default."""
    return op.monthly_cashflow(facts(spark, data_dir, exclude_transfers))


def monthly_spending(spark, data_dir):
    return op.monthly_spending(facts(spark, data_dir))


def month_over_month(spark, data_dir):
    return op.month_over_month(op.monthly_spending(facts(spark, data_dir)))


def daily_spending(spark, data_dir, exclude_transfers: bool = False):
    return op.daily_spending(facts(spark, data_dir, exclude_transfers))


def closing_balances(spark, data_dir):
    return op.closing_balances(facts(spark, data_dir))


def category_totals(spark, data_dir):
    return op.category_totals(facts(spark, data_dir), dim(spark, data_dir))


def merchant_leaderboard(spark, data_dir):
    return op.merchant_leaderboard(facts(spark, data_dir))


def mart_health(spark, data_dir):
    return op.mart_health(facts(spark, data_dir))


def category_month_share(spark, data_dir):
    return op.category_month_share(facts(spark, data_dir))


def category_breakdown(spark, data_dir):
    return rp.category_breakdown(facts(spark, data_dir))


def calendar_heatmap(spark, data_dir):
    return rp.calendar_heatmap(facts(spark, data_dir))


def spending_trend(spark, data_dir):
    return rp.spending_trend(facts(spark, data_dir))


def top_merchants(spark, data_dir):
    return rp.top_merchants(facts(spark, data_dir))


def category_trend(spark, data_dir):
    return rp.category_trend(facts(spark, data_dir))


def weekday_patterns(spark, data_dir):
    return rp.weekday_patterns(facts(spark, data_dir))


def balance_timeline(spark, data_dir):
    return rp.balance_timeline(facts(spark, data_dir))


def savings_rate(spark, data_dir, exclude_transfers: bool = False):
    return rp.savings_rate(facts(spark, data_dir, exclude_transfers))


def summary_report(spark, data_dir, exclude_transfers: bool = False):
    return rp.summary_report(facts(spark, data_dir, exclude_transfers))


def category_deep_dive(spark, data_dir, category: str = "GROCERIES"):
    return rp.category_deep_dive(facts(spark, data_dir), category)


def bi_measures(spark, data_dir, exclude_transfers: bool = False):
    return rp.bi_measures(facts(spark, data_dir, exclude_transfers))


def measure_cube(spark, data_dir, exclude_transfers: bool = False):
    """The spending measures for every grouping by account, category and time."""
    return rp.measure_cube(facts(spark, data_dir, exclude_transfers))


def cash_flow_statement(spark, data_dir):
    """Income, spending and transfers per account and month, reconciled with the balances."""
    return rp.cash_flow_statement(facts(spark, data_dir))


def expense_matrix(spark, data_dir):
    return rp.expense_matrix(facts(spark, data_dir))


def amount_histogram(spark, data_dir):
    return rp.amount_histogram(facts(spark, data_dir))


def income_sources(spark, data_dir, exclude_transfers: bool = False):
    return rp.income_sources(facts(spark, data_dir, exclude_transfers))


def approx_large_expense_threshold(spark, data_dir):
    return rp.approx_large_expense_threshold(facts(spark, data_dir))


def approx_distinct_merchants(spark, data_dir):
    return rp.approx_distinct_merchants(facts(spark, data_dir))


def _forecasts(spark, data_dir):
    return read_table(spark, data_dir, "past_forecasts")


def actual_vs_predicted(spark, data_dir):
    return fs.actual_vs_predicted(facts(spark, data_dir), _forecasts(spark, data_dir))


def upsert_predictions(spark, data_dir, warehouse_root: str | None = None):
    """Store the newest forecasts in a table of their own and show them beside actual spending."""
    target = f"{warehouse_root or run_folder(spark, 'upsert_predictions')}/forecasts"
    fs.newest_forecasts(_forecasts(spark, data_dir)).write.mode("append").parquet(target)
    return fs.upsert_predictions(facts(spark, data_dir), spark.read.parquet(target))


def forecast_errors(spark, data_dir):
    return fs.forecast_errors(facts(spark, data_dir), _forecasts(spark, data_dir))


def next_month_summary(spark, data_dir):
    return fs.next_month_summary(facts(spark, data_dir), _forecasts(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

MONTHLY_CASHFLOW_SQL = f"""
SELECT account_id, year(transaction_date) AS year, month(transaction_date) AS month,
       strftime(make_date(year(transaction_date), month(transaction_date), 1), '%b %Y') AS month_label,
       {money(f"coalesce(sum({INC}), 0)")} AS total_income,
       {money(f"coalesce(sum({EXP}), 0)")} AS total_expenses,
       {money(f"coalesce(sum({INC}), 0) - coalesce(sum({EXP}), 0)")} AS net_savings,
       count(*) AS transaction_count,
       {mean2(f"sum({EXP})", f"count({EXP})")} AS avg_expense
FROM mart_facts GROUP BY 1, 2, 3, 4
"""

MONTHLY_SPENDING_SQL = f"""
SELECT account_id, year(transaction_date) AS year, month(transaction_date) AS month, category_code,
       {money("sum(abs(amount))")} AS total_spend, count(*) AS transaction_count,
       {mean2("sum(abs(amount))", "count(*)")} AS avg_transaction,
       CAST(max(abs(amount)) AS DECIMAL(12,2)) AS max_transaction,
       CAST(min(abs(amount)) AS DECIMAL(12,2)) AS min_transaction
FROM mart_facts WHERE is_expense = 1 GROUP BY 1, 2, 3, 4
"""

MONTH_OVER_MONTH_SQL = f"""
WITH m AS (SELECT account_id, year(transaction_date) AS year, month(transaction_date) AS month, category_code,
                  year(transaction_date) * 12 + month(transaction_date) AS p, sum(abs(amount)) AS t
           FROM mart_facts WHERE is_expense = 1 GROUP BY ALL)
SELECT a.account_id, a.year, a.month, a.category_code, {money("a.t")} AS total_spend,
       {money("a.t - b.t")} AS mom_change_abs,
       CASE WHEN b.t IS NULL THEN NULL ELSE {ratio("a.t - b.t", "b.t", 4, 100)} END AS mom_change_pct
FROM m a LEFT JOIN m b ON a.account_id = b.account_id AND a.category_code = b.category_code AND b.p = a.p - 1
"""

DAILY_SPENDING_SQL = f"""
SELECT account_id, transaction_date AS spend_date, {DOW} AS day_of_week,
       {money(f"coalesce(sum({EXP}), 0)")} AS total_expenses,
       {money(f"coalesce(sum({INC}), 0)")} AS total_income,
       {money("sum(amount)")} AS net_flow, count(*) AS transaction_count,
       CAST(arg_max(balance, raw_id) AS DECIMAL(12,2)) AS closing_balance
FROM mart_facts GROUP BY 1, 2, 3
"""

CLOSING_BALANCES_SQL = """
SELECT account_id, transaction_date AS spend_date, CAST(arg_max(balance, raw_id) AS DECIMAL(12,2)) AS closing_balance
FROM mart_facts GROUP BY 1, 2
"""

CATEGORY_TOTALS_SQL = f"""
SELECT f.account_id, f.category_code, d.category_label, d.category_color, count(*) AS tx_count,
       {money("sum(abs(f.amount))")} AS total_spend, {mean2("sum(abs(f.amount))", "count(*)")} AS avg_spend,
       CAST(max(abs(f.amount)) AS DECIMAL(12,2)) AS max_spend,
       min(f.transaction_date) AS first_date, max(f.transaction_date) AS last_date
FROM mart_facts f LEFT JOIN category_dim d ON f.category_code = d.category_code
WHERE f.is_expense = 1 GROUP BY 1, 2, 3, 4
"""

MART_HEALTH_SQL = """
SELECT account_id, count(*) AS fact_count, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       count(DISTINCT CASE WHEN is_expense = 1 THEN
             CAST(year(transaction_date) AS VARCHAR) || '-' || CAST(month(transaction_date) AS VARCHAR) || '|' || category_code END) AS monthly_rows
FROM mart_facts GROUP BY 1
"""

CATEGORY_MONTH_SHARE_SQL = f"""
WITH m AS (SELECT account_id, year(transaction_date) AS year, month(transaction_date) AS month, category_code,
                  sum(abs(amount)) AS t FROM mart_facts WHERE is_expense = 1 GROUP BY ALL)
SELECT account_id, year, month, category_code, {money("t")} AS total_spend,
       {ratio("t", "sum(t) OVER (PARTITION BY account_id, year, month)", 4, 100)} AS share_pct
FROM m
"""

MERCHANT_LEADERBOARD_SQL = f"""
WITH e AS (SELECT *, lower(strip_accents(replace(replace(merchant_name, 'ł', 'l'), 'Ł', 'L'))) AS mk
           FROM mart_facts WHERE is_expense = 1 AND merchant_name IS NOT NULL AND merchant_name <> ''),
g AS (SELECT account_id, category_code, mk, min(merchant_name COLLATE "binary") AS merchant, count(*) AS visits,
             sum(abs(amount)) AS t, min(transaction_date) AS first_visit, max(transaction_date) AS last_visit
      FROM e GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY t DESC, merchant, category_code) AS rank FROM g)
SELECT account_id, CAST(rank AS INTEGER) AS rank, merchant, category_code, visits, {money("t")} AS total_spend,
       {mean2("t", "visits")} AS avg_spend, first_visit, last_visit
FROM r WHERE rank <= 50
"""

CATEGORY_BREAKDOWN_SQL = f"""
WITH t AS (SELECT account_id, category_code, sum(abs(amount)) AS t FROM mart_facts WHERE is_expense = 1 GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY t DESC, category_code) AS rn FROM t),
g AS (SELECT account_id, CASE WHEN rn <= 10 THEN category_code ELSE 'OTHER_REST' END AS category, sum(t) AS t
      FROM r GROUP BY 1, 2),
f AS (SELECT * FROM g WHERE category <> 'OTHER_REST' OR t > 0)
SELECT account_id, category, {money("t")} AS total_spend,
       {ratio("t", "sum(t) OVER (PARTITION BY account_id)", 2, 100, 8)} AS pct,
       {money("sum(t) OVER (PARTITION BY account_id)")} AS grand_total
FROM f
"""

CALENDAR_HEATMAP_SQL = f"""
SELECT account_id, year(transaction_date) AS year, weekofyear(transaction_date) AS week_of_year,
       {DOW} AS day_of_week, {money("sum(abs(amount))")} AS spend
FROM mart_facts WHERE is_expense = 1 GROUP BY 1, 2, 3, 4
"""

SPENDING_TREND_SQL = f"""
WITH b AS (SELECT account_id, min(transaction_date) lo, max(transaction_date) hi FROM mart_facts
           WHERE is_expense = 1 GROUP BY 1),
spine AS (SELECT account_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b),
days AS (SELECT account_id, transaction_date AS d, arg_min(balance, raw_id) AS first_balance
         FROM mart_facts GROUP BY 1, 2),
rows AS (SELECT account_id, d FROM spine UNION SELECT account_id, d FROM days)
SELECT r.account_id, r.d AS spend_date,
       CASE WHEN s.d IS NULL THEN NULL ELSE {money(f"(SELECT coalesce(sum(abs(amount)), 0) FROM mart_facts f WHERE f.account_id = r.account_id AND f.is_expense = 1 AND f.transaction_date BETWEEN r.d - 29 AND r.d)")} END AS rolling_30d,
       CAST(dd.first_balance AS DECIMAL(12,2)) AS first_balance
FROM rows r LEFT JOIN spine s ON s.account_id = r.account_id AND s.d = r.d
LEFT JOIN days dd ON dd.account_id = r.account_id AND dd.d = r.d
"""

TOP_MERCHANTS_SQL = f"""
WITH g AS (SELECT account_id, merchant_name, category_code, sum(abs(amount)) AS t FROM mart_facts
           WHERE is_expense = 1 AND merchant_name IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY t DESC, merchant_name COLLATE "binary", category_code) AS rank FROM g)
SELECT account_id, CAST(rank AS INTEGER) AS rank, merchant_name, category_code, {money("t")} AS total_spend FROM r WHERE rank <= 15
"""

CATEGORY_TREND_SQL = f"""
WITH c AS (SELECT account_id, strftime(transaction_date, '%Y-%m') AS ym, category_code, sum(abs(amount)) AS t
           FROM mart_facts WHERE is_expense = 1 GROUP BY 1, 2, 3),
tot AS (SELECT account_id, category_code, sum(t) AS t FROM c GROUP BY 1, 2),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY t DESC, category_code) rn FROM tot) WHERE rn <= 8),
months AS (SELECT DISTINCT account_id, ym FROM c)
SELECT m.account_id, m.ym AS year_month, t.category_code, {money("coalesce(c.t, 0)")} AS spend
FROM months m JOIN top t ON m.account_id = t.account_id
LEFT JOIN c ON c.account_id = m.account_id AND c.ym = m.ym AND c.category_code = t.category_code
"""

WEEKDAY_PATTERNS_SQL = f"""
WITH a AS (SELECT DISTINCT account_id FROM mart_facts),
s AS (SELECT account_id, unnest(range(0, 7)) AS day_of_week FROM a),
g AS (SELECT account_id, {DOW} AS day_of_week, count(*) AS n, sum(abs(amount)) AS t FROM mart_facts
      WHERE is_expense = 1 GROUP BY 1, 2)
SELECT s.account_id, CAST(s.day_of_week AS INTEGER) AS day_of_week,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][s.day_of_week + 1] AS day_name,
       coalesce(g.n, 0) AS tx_count, {money("coalesce(g.t, 0)")} AS total_spend,
       CASE WHEN g.n IS NULL THEN NULL ELSE {mean2("g.t", "g.n")} END AS avg_spend
FROM s LEFT JOIN g ON s.account_id = g.account_id AND s.day_of_week = g.day_of_week
"""

BALANCE_TIMELINE_SQL = """
WITH t AS (SELECT account_id, quantile_cont(CAST(abs(amount) AS DOUBLE), 0.9) AS threshold
           FROM mart_facts WHERE is_expense = 1 GROUP BY 1)
SELECT f.raw_id, f.account_id, f.transaction_date, f.balance, t.threshold,
       CASE WHEN f.is_expense = 1 AND abs(f.amount) >= t.threshold THEN 'large_expense'
            WHEN f.is_expense = 0 AND f.amount > 0 THEN 'income' END AS marker
FROM mart_facts f LEFT JOIN t ON f.account_id = t.account_id
"""

MEASURE_CUBE_SQL = f"""
WITH f AS (SELECT currency, account_id, category_code, year(transaction_date) AS year, month(transaction_date) AS month, is_expense, amount
           FROM mart_facts),
g AS (SELECT currency, account_id, category_code, year, month, grouping(account_id, category_code, year, month) AS kind, grouping(month) AS whole,
             coalesce(sum({EXP}), 0) AS e, coalesce(sum({INC}), 0) AS i, count(*) AS n, count(DISTINCT account_id) AS a
      FROM f GROUP BY GROUPING SETS (
        (currency), (currency, year), (currency, year, month),
        (currency, account_id), (currency, account_id, year), (currency, account_id, year, month),
        (currency, category_code), (currency, category_code, year), (currency, category_code, year, month),
        (currency, account_id, category_code), (currency, account_id, category_code, year), (currency, account_id, category_code, year, month))),
p AS (SELECT g.*, b.e AS before FROM g LEFT JOIN g b ON g.whole = 0 AND b.kind = g.kind AND b.currency = g.currency
        AND b.account_id IS NOT DISTINCT FROM g.account_id AND b.category_code IS NOT DISTINCT FROM g.category_code
        AND b.year * 12 + b.month = g.year * 12 + g.month - 1)
SELECT currency, account_id, category_code, year, month, {money("e")} AS expenses, {money("i")} AS income, n AS transaction_count,
       a AS active_accounts, coalesce({ratio("i - e", "i", 4, 100)}, 0) AS savings_rate,
       CASE WHEN whole = 0 THEN coalesce({ratio("e - before", "before", 4, 100)}, 0) END AS mom_change_pct
FROM p
"""

CASH_FLOW_STATEMENT_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (PARTITION BY load_id, account_id, transaction_date, amount, balance, description_clean
                                        ORDER BY raw_id) AS nth FROM mart_facts),
u AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY account_id, transaction_date, amount, balance, description_clean, nth
                                                 ORDER BY raw_id) = 1),
m AS (SELECT account_id, year(transaction_date) AS year, month(transaction_date) AS month,
             coalesce(sum(amount) FILTER (amount > 0 AND category_code <> 'TRANSFER'), 0) AS income,
             coalesce(-sum(amount) FILTER (amount < 0 AND category_code <> 'TRANSFER'), 0) AS spending,
             coalesce(sum(amount) FILTER (amount > 0 AND category_code = 'TRANSFER'), 0) AS transfers_in,
             coalesce(-sum(amount) FILTER (amount < 0 AND category_code = 'TRANSFER'), 0) AS transfers_out,
             arg_max(balance, (transaction_date, raw_id)) AS closing, arg_min(balance - amount, (transaction_date, raw_id)) AS first
      FROM u GROUP BY 1, 2, 3),
o AS (SELECT *, coalesce(lag(closing) OVER (PARTITION BY account_id ORDER BY year, month), first) AS opening FROM m)
SELECT account_id, year, month, {money("opening")} AS opening_balance, {money("income")} AS income, {money("spending")} AS spending,
       {money("transfers_in")} AS transfers_in, {money("transfers_out")} AS transfers_out, {money("closing")} AS closing_balance,
       {money("closing - opening - income + spending - transfers_in + transfers_out")} AS unexplained FROM o
"""

_MONTHLY_TOTALS = f"""
SELECT account_id, year(transaction_date) AS year, month(transaction_date) AS month,
       year(transaction_date) * 12 + month(transaction_date) AS p,
       coalesce(sum({EXP}), 0) AS e, coalesce(sum({INC}), 0) AS i FROM mart_facts GROUP BY 1, 2, 3, 4
"""

SAVINGS_RATE_SQL = f"""
WITH m AS ({_MONTHLY_TOTALS}),
r AS (SELECT *, CASE WHEN i > 0 THEN {ratio("i - e", "i", 2, 100)} ELSE CAST(0 AS DECIMAL(18,2)) END AS savings_rate FROM m)
SELECT account_id, year, month, savings_rate, savings_rate >= 20 AS meets_goal FROM r
"""

BI_MEASURES_SQL = f"""
WITH m AS ({_MONTHLY_TOTALS})
SELECT a.account_id, a.year, a.month, {money("a.e")} AS expenses, {money("a.i")} AS income,
       CASE WHEN a.i <> 0 THEN {ratio("a.i - a.e", "a.i", 4)} ELSE CAST(0 AS DECIMAL(18,4)) END AS savings_rate,
       CASE WHEN b.e IS NOT NULL AND b.e <> 0 THEN {ratio("a.e - b.e", "b.e", 4)} ELSE CAST(0 AS DECIMAL(18,4)) END AS mom_pct
FROM m a LEFT JOIN m b ON a.account_id = b.account_id AND b.p = a.p - 1
"""

SUMMARY_REPORT_SQL = f"""
WITH c AS (SELECT account_id, category_code, sum(abs(amount)) AS t FROM mart_facts WHERE is_expense = 1 GROUP BY 1, 2),
top AS (SELECT account_id, arg_min(category_code, (-t, category_code)) AS top_category FROM c GROUP BY 1),
g AS (SELECT account_id, count(*) AS tx_count, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
             coalesce(sum({EXP}), 0) AS e, coalesce(sum({INC}), 0) AS i, count({EXP}) AS ne, max({EXP}) AS mx,
             arg_max(balance, (transaction_date, raw_id)) AS latest_balance,
             count(DISTINCT category_code) AS n_categories,
             count(DISTINCT date_trunc('month', transaction_date)) AS n_months
      FROM mart_facts GROUP BY 1)
SELECT g.account_id, tx_count, first_date, last_date, {money("e")} AS total_expenses, {money("i")} AS total_income,
       {money("i - e")} AS net_savings, CASE WHEN ne = 0 THEN NULL ELSE {mean2("e", "ne")} END AS avg_expense,
       CAST(mx AS DECIMAL(12,2)) AS max_expense, top.top_category, CAST(latest_balance AS DECIMAL(12,2)) AS latest_balance,
       n_categories, n_months
FROM g LEFT JOIN top ON g.account_id = top.account_id
"""

CATEGORY_DEEP_DIVE_SQL = f"""
WITH e AS (SELECT * FROM mart_facts WHERE is_expense = 1 AND category_code = 'GROCERIES'),
a AS (SELECT account_id, count(*) AS tx_count, sum(abs(amount)) AS t, max(abs(amount)) AS mx FROM e GROUP BY 1),
m AS (SELECT account_id, merchant_name, sum(abs(amount)) AS ms FROM e WHERE merchant_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ms DESC, merchant_name COLLATE "binary") AS rank FROM m)
SELECT a.account_id, tx_count, {money("t")} AS total_spend, {mean2("t", "tx_count")} AS avg_spend,
       CAST(mx AS DECIMAL(12,2)) AS max_spend, CAST(r.rank AS INTEGER) AS rank, r.merchant_name,
       {money("r.ms")} AS merchant_spend
FROM a LEFT JOIN (SELECT * FROM r WHERE rank <= 10) r ON a.account_id = r.account_id
"""

EXPENSE_MATRIX_SQL = "SELECT account_id, year(transaction_date) AS year, " + ", ".join(
    f"CAST(sum(CASE WHEN is_expense = 1 AND month(transaction_date) = {m} THEN abs(amount) END) AS DECIMAL(18,2)) AS m{m:02d}"
    for m in range(1, 13)) + " FROM mart_facts GROUP BY 1, 2"

AMOUNT_HISTOGRAM_SQL = """
WITH e AS (SELECT account_id, CAST(round(abs(amount) * 100) AS BIGINT) AS c FROM mart_facts WHERE is_expense = 1),
m AS (SELECT account_id, max(c) AS m FROM e GROUP BY 1),
b AS (SELECT e.account_id, CASE WHEN m.m = 0 THEN 20 ELSE least((e.c * 20) // m.m, 19) + 1 END AS bin
      FROM e JOIN m ON e.account_id = m.account_id),
s AS (SELECT account_id, m, unnest(range(1, 21)) AS bin FROM m),
cnt AS (SELECT account_id, bin, count(*) AS n FROM b GROUP BY 1, 2)
SELECT s.account_id, CAST(s.bin AS INTEGER) AS bin, (s.bin - 1) * s.m / 2000.0 AS bin_low, s.bin * s.m / 2000.0 AS bin_high,
       coalesce(cnt.n, 0) AS tx_count
FROM s LEFT JOIN cnt ON s.account_id = cnt.account_id AND s.bin = cnt.bin
"""

INCOME_SOURCES_SQL = f"""
WITH g AS (SELECT account_id, category_code, transaction_type, sum(amount) AS t, count(*) AS n FROM mart_facts
           WHERE is_expense = 0 AND amount > 0 GROUP BY 1, 2, 3)
SELECT account_id, category_code, transaction_type, {money("t")} AS total, n AS tx_count,
       {ratio("t", "sum(t) OVER (PARTITION BY account_id)", 2, 100, 8)} AS share_pct FROM g
"""

_NEWEST = """
SELECT account_id, category_code, forecast_month, f.p AS predicted_spend, f.l AS prediction_lower,
       f.u AS prediction_upper
FROM (SELECT account_id, category_code, forecast_month,
             arg_max({'p': predicted_spend, 'l': prediction_lower, 'u': prediction_upper}, model_version) AS f
      FROM past_forecasts GROUP BY 1, 2, 3)
"""

_ACTUALS = """
SELECT account_id, category_code, date_trunc('month', transaction_date)::DATE AS month_start, sum(abs(amount)) AS actual
FROM mart_facts WHERE is_expense = 1 GROUP BY 1, 2, 3
"""

ACTUAL_VS_PREDICTED_SQL = f"""
WITH a AS (SELECT account_id, month_start, sum(actual) AS actual FROM ({_ACTUALS}) GROUP BY 1, 2),
p AS (SELECT account_id, forecast_month AS month_start, sum(predicted_spend) AS predicted FROM ({_NEWEST}) GROUP BY 1, 2)
SELECT coalesce(a.account_id, p.account_id) AS account_id, coalesce(a.month_start, p.month_start) AS month_start,
       {money("a.actual")} AS actual, {money("p.predicted")} AS predicted
FROM a FULL OUTER JOIN p ON a.account_id = p.account_id AND a.month_start = p.month_start
"""

UPSERT_PREDICTIONS_SQL = f"""
WITH a AS ({_ACTUALS}), p AS ({_NEWEST})
SELECT coalesce(a.account_id, p.account_id) AS account_id, coalesce(a.category_code, p.category_code) AS category_code,
       coalesce(a.month_start, p.forecast_month) AS month_start, {money("coalesce(a.actual, 0)")} AS total_spend,
       p.predicted_spend, p.prediction_lower, p.prediction_upper
FROM a FULL OUTER JOIN p ON a.account_id = p.account_id AND a.category_code = p.category_code AND a.month_start = p.forecast_month
"""

FORECAST_ERRORS_SQL = f"""
WITH a AS ({_ACTUALS}), p AS ({_NEWEST})
SELECT a.account_id, a.category_code, a.month_start, {money("a.actual")} AS actual, p.predicted_spend,
       {ratio("abs(a.actual - p.predicted_spend)", "a.actual", 4, 100)} AS prediction_mape
FROM a JOIN p ON a.account_id = p.account_id AND a.category_code = p.category_code AND a.month_start = p.forecast_month
WHERE a.actual > 0
"""
