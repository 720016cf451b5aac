"""Per-transaction features and the monthly feature table.

Scale design. One account may hold a large share of all rows, so no operator
here windows over a whole account's transactions. Instead:

* facts are first reduced to one row per account and day (map-side partial
  aggregation, then a shuffle on ``(account_id, transaction_date)``);
* account-ordered windows (trailing 7/30-day sums, previous active day,
  month totals, balance range) run over that daily table, whose size per
  account is bounded by the calendar, not by traffic;
* results are joined back on ``(account_id, transaction_date)``, a key with
  thousands of values per account, so even the hottest account spreads over
  many tasks; the only per-row windows are partitioned by account and day,
  and reuse the join's partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.calendar import calendar_columns, period
from ledgerspark.functions.money import expense_abs, money_sum, ratio_half_up
from ledgerspark.schemas import MONEY, TOTAL

KEY = ["account_id", "transaction_date"]


def _ud(c: str = "transaction_date") -> Column:
    return F.unix_date(F.col(c))


def daily_profile(facts: DataFrame) -> DataFrame:
    """One row per account and active day with the day's aggregates and the
    account-ordered context every per-row feature needs."""
    day = (facts.groupBy(*KEY).agg(
        F.coalesce(money_sum(expense_abs()), F.lit(0).cast(TOTAL)).alias("day_spend"),
        F.count(F.lit(1)).alias("day_count"),
        F.min("raw_id").alias("first_raw_id"),
        F.max_by("balance", "raw_id").alias("day_close"),
        F.min("balance").alias("day_min_balance"),
        F.max("balance").alias("day_max_balance"),
    ))
    return day_context(day)


def day_context(day: DataFrame) -> DataFrame:
    """Daily totals of accounts with trailing sums, the previous active day, month totals and the range of balances."""
    w_acc = Window.partitionBy("account_id").orderBy(_ud())
    ud = _ud()
    w_month = Window.partitionBy("account_id", F.year("transaction_date"), F.month("transaction_date"))
    w_all = Window.partitionBy("account_id")
    return (day
            .withColumn("rolling_7d_spend", F.sum("day_spend").over(w_acc.rangeBetween(-6, 0)).cast(TOTAL))
            .withColumn("rolling_30d_spend", F.sum("day_spend").over(w_acc.rangeBetween(-29, 0)).cast(TOTAL))
            .withColumn("prev_7d_spend", F.coalesce(
                F.sum("day_spend").over(w_acc.rangeBetween(-13, -7)), F.lit(0)).cast(TOTAL))
            .withColumn("prev_active_date", F.lag("transaction_date").over(w_acc))
            .withColumn("prev_close", F.lag("day_close").over(w_acc))
            .withColumn("month_spend", F.sum("day_spend").over(w_month).cast(TOTAL))
            .withColumn("acct_min_balance", F.min("day_min_balance").over(w_all))
            .withColumn("acct_max_balance", F.max("day_max_balance").over(w_all))
            .withColumn("_ud", ud))


def _with_profile(facts: DataFrame) -> DataFrame:
    return facts.join(daily_profile(facts), KEY, "inner")


def calendar_features(facts: DataFrame) -> DataFrame:
    cols = calendar_columns(F.col("transaction_date"))
    return facts.select("raw_id", *[c.alias(n) for n, c in cols.items()])


def amount_bucket(abs_amount: Column) -> Column:
    """Size bucket with inclusive upper bounds."""
    return (F.when(abs_amount < 10, "micro").when(abs_amount <= 50, "small")
            .when(abs_amount <= 200, "medium").when(abs_amount <= 500, "large").otherwise("major"))


def amount_buckets(facts: DataFrame) -> DataFrame:
    a = F.abs(F.col("amount")).cast(MONEY)
    return facts.select("raw_id", a.alias("abs_amount"), amount_bucket(a).alias("amount_bucket"))


def daily_spend(facts: DataFrame) -> DataFrame:
    """Zero-filled daily expense totals from each account's first to last day."""
    day = facts.groupBy(*KEY).agg(money_sum(expense_abs()).alias("spend"))
    spine = (day.groupBy("account_id")
             .agg(F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi"))
             .select("account_id", F.explode(F.sequence("lo", "hi")).alias("transaction_date")))
    return (spine.join(day, KEY, "left")
            .select("account_id", F.col("transaction_date").alias("spend_date"),
                    F.coalesce("spend", F.lit(0)).cast(TOTAL).alias("spend")))


def rolling_spend(facts: DataFrame) -> DataFrame:
    return _with_profile(facts).select("raw_id", "rolling_7d_spend", "rolling_30d_spend")


def spending_velocity(facts: DataFrame) -> DataFrame:
    return _with_profile(facts).select(
        "raw_id", (F.col("rolling_7d_spend") - F.col("prev_7d_spend")).cast(TOTAL).alias("spending_velocity"))


def monthly_share_col() -> Column:
    t = F.col("month_spend")
    den = F.when(t > 0, t).otherwise(F.lit(1).cast(TOTAL))
    return F.when(F.col("is_expense") == 1, ratio_half_up(F.abs(F.col("amount")), den, 4)).otherwise(
        F.lit(0).cast("decimal(18,4)"))


def monthly_share(facts: DataFrame) -> DataFrame:
    return _with_profile(facts).select("raw_id", monthly_share_col().alias("monthly_category_share"))


def _prev_balance(df: DataFrame) -> Column:
    w_day = Window.partitionBy(*KEY).orderBy("raw_id")
    return F.coalesce(F.lag("balance").over(w_day), F.col("prev_close"))


def balance_change_cols(df: DataFrame) -> DataFrame:
    prev = _prev_balance(df)
    out = df.withColumn("_prev_balance", prev)
    change = (F.col("balance") - F.col("_prev_balance")).cast("decimal(13,2)")
    return (out.withColumn("balance_change", change)
            .withColumn("balance_pct_change", ratio_half_up(change, F.col("_prev_balance"), 4, times=100)))


def balance_changes(facts: DataFrame) -> DataFrame:
    return balance_change_cols(_with_profile(facts)).select("raw_id", "balance_change", "balance_pct_change")


def balance_normalized_col() -> Column:
    lo, hi = F.col("acct_min_balance"), F.col("acct_max_balance")
    return F.when(hi == lo, F.lit(0.5).cast("decimal(8,4)")).otherwise(
        ratio_half_up(F.col("balance") - lo, hi - lo, 4, precision=8))


def balance_normalized(facts: DataFrame) -> DataFrame:
    return _with_profile(facts).select("raw_id", balance_normalized_col().alias("balance_normalized"))


def gap_col() -> Column:
    first_of_day = F.col("raw_id") == F.col("first_raw_id")
    return F.when(first_of_day & F.col("prev_active_date").isNotNull(),
                  F.datediff("transaction_date", "prev_active_date")).otherwise(0).cast("int")


def transaction_gaps(facts: DataFrame) -> DataFrame:
    return _with_profile(facts).select("raw_id", gap_col().alias("days_since_prev_tx"))


def cumulative_monthly_spend(facts: DataFrame) -> DataFrame:
    """Running expense total per account, month and category in (date, raw_id) order.

    Earlier days of the month come from a per-day, per-category table; only the
    rows of one account, day and category are ordered together.
    """
    exp = facts.filter(F.col("is_expense") == 1).select(
        "raw_id", "account_id", "transaction_date", "category_code", F.abs("amount").alias("a"))
    gkey = KEY + ["category_code"]
    day = exp.groupBy(*gkey).agg(F.sum("a").alias("day_cat"))
    w_month = (Window.partitionBy("account_id", "category_code", F.trunc("transaction_date", "month"))
               .orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, -1))
    day = day.withColumn("before", F.coalesce(F.sum("day_cat").over(w_month), F.lit(0))).drop("day_cat")
    w_in = Window.partitionBy(*gkey).orderBy("raw_id").rowsBetween(Window.unboundedPreceding, 0)
    return (exp.join(day, gkey, "inner")
            .select("raw_id", (F.col("before") + F.sum("a").over(w_in)).cast(TOTAL).alias("cumulative_spend")))


def velocity_series(facts: DataFrame) -> DataFrame:
    """Trailing 7-day spend and its change for every calendar day of each account."""
    daily = daily_spend(facts)
    w = Window.partitionBy("account_id").orderBy(F.unix_date("spend_date"))
    s7 = F.sum("spend").over(w.rangeBetween(-6, 0))
    p7 = F.coalesce(F.sum("spend").over(w.rangeBetween(-13, -7)), F.lit(0))
    return daily.select("account_id", "spend_date", s7.cast(TOTAL).alias("spend_7d"),
                        (s7 - p7).cast(TOTAL).alias("velocity"))


def enrich_transactions(facts: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Every fact with the full feature set, from one daily profile and one join.

    With ``profile`` given, only facts of its days are returned.
    """
    df = balance_change_cols(_with_profile(facts) if profile is None else facts.join(profile, KEY))
    cal = calendar_columns(F.col("transaction_date"))
    a = F.abs(F.col("amount")).cast(MONEY)
    return df.select(
        *[c for c in facts.columns],
        *[c.alias(n) for n, c in cal.items()],
        a.alias("abs_amount"), amount_bucket(a).alias("amount_bucket"),
        "rolling_7d_spend", "rolling_30d_spend",
        (F.col("rolling_7d_spend") - F.col("prev_7d_spend")).cast(TOTAL).alias("spending_velocity"),
        monthly_share_col().alias("monthly_category_share"),
        "balance_change", "balance_pct_change",
        balance_normalized_col().alias("balance_normalized"),
        gap_col().alias("days_since_prev_tx"),
    )


# ---------------------------------------------------------------- monthly features

def monthly_category_stats(facts: DataFrame) -> DataFrame:
    """Expense statistics per account, calendar month and category."""
    from ledgerspark.functions.money import mean_half_up
    exp = facts.filter(F.col("is_expense") == 1)
    g = exp.groupBy("account_id", F.year("transaction_date").alias("year"),
                    F.month("transaction_date").alias("month"), "category_code").agg(
        money_sum(F.abs("amount")).alias("total_spend"),
        F.count(F.lit(1)).alias("tx_count"),
        F.max(F.abs("amount")).cast(MONEY).alias("max_spend"),
    )
    return g.select("account_id", "year", "month", "category_code",
                    (F.col("year") * 12 + F.col("month")).alias("period"),
                    "total_spend", "tx_count",
                    mean_half_up(F.col("total_spend"), F.col("tx_count")).alias("avg_spend"),
                    "max_spend")


def monthly_lags(stats: DataFrame) -> DataFrame:
    """Totals of the category's 1st-3rd previous observed months (empty months skipped)."""
    w = Window.partitionBy("account_id", "category_code").orderBy("period")
    return stats.select("account_id", "category_code", "period", "total_spend",
                        *[F.lag("total_spend", k).over(w).alias(f"lag_{k}m_spend") for k in (1, 2, 3)])


def monthly_ml_features(stats: DataFrame) -> DataFrame:
    """Lags plus the account's month total and its value at the previous observed month."""
    w_month = Window.partitionBy("account_id", "period")
    w = Window.partitionBy("account_id", "category_code").orderBy("period")
    df = (stats.withColumn("month_total", F.sum("total_spend").over(w_month).cast(TOTAL))
          .select("account_id", "category_code", "period", "total_spend", "month_total",
                  *[F.lag("total_spend", k).over(w).alias(f"lag_{k}m_spend") for k in (1, 2, 3)],
                  F.lag("month_total").over(w).alias("lag_1m_total")))
    return (df.filter(F.col("lag_1m_spend").isNotNull())
            .select("account_id", "category_code", "period",
                    ((F.col("period") - 1) % 12 + 1).cast("int").alias("month"),
                    (((F.col("period") - 1) % 12) / 3 + 1).cast("int").alias("quarter"),
                    "total_spend", "lag_1m_spend", "lag_2m_spend", "lag_3m_spend",
                    "month_total", "lag_1m_total"))




def late_rolling_refresh(facts: DataFrame, new_rows: DataFrame, horizon: int = 30) -> DataFrame:
    """Rolling spends of every fact or new row whose trailing window reaches a late row.

    For each account with new rows, ``s`` is its earliest new date; rows dated
    ``s .. s + horizon - 1`` are affected. Daily sums are read from
    ``s - horizon + 1`` on, the context their windows need; only the affected
    accounts' dates are scanned after the semi join.
    """
    cols = ["raw_id", "account_id", "transaction_date", "amount", "is_expense"]
    both = facts.select(*cols).unionByName(new_rows.select(*cols))
    start = new_rows.groupBy("account_id").agg(F.min("transaction_date").alias("_s"))
    scoped = both.join(start, "account_id", "inner").filter(
        (F.col("transaction_date") >= F.date_sub("_s", horizon - 1))
        & (F.col("transaction_date") <= F.date_add("_s", horizon - 1)))
    day = scoped.groupBy(*KEY, "_s").agg(F.coalesce(money_sum(expense_abs()), F.lit(0).cast(TOTAL)).alias("v"))
    w = Window.partitionBy("account_id").orderBy(_ud())
    day = (day.withColumn("rolling_7d_spend", F.sum("v").over(w.rangeBetween(-6, 0)).cast(TOTAL))
           .withColumn("rolling_30d_spend", F.sum("v").over(w.rangeBetween(-29, 0)).cast(TOTAL))
           .filter(F.col("transaction_date") >= F.col("_s")).drop("v", "_s"))
    affected = scoped.filter(F.col("transaction_date") >= F.col("_s"))
    return affected.join(day, KEY, "inner").select(
        "raw_id", "account_id", "transaction_date", "rolling_7d_spend", "rolling_30d_spend")
