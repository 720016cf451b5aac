"""The data mart: fact rows, monthly and daily aggregates and mart views.

Aggregates are plain ``groupBy`` plans (partial aggregation before the
shuffle). Previous-month lookups window over the monthly aggregate, which has
at most one row per account, category and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.calendar import period
from ledgerspark.functions.money import (expense_abs, income_abs, mean_half_up, money_sum,
                                         ratio_half_up)
from ledgerspark.functions.rules import CategoryDim, RuleSet, expense_flag
from ledgerspark.functions.text import empty_to_null
from ledgerspark.schemas import MONEY, TOTAL

MONTH_KEY = ["account_id", "year", "month"]


def _ym(df: DataFrame) -> DataFrame:
    return (df.withColumn("year", F.year("transaction_date"))
            .withColumn("month", F.month("transaction_date")))


def fact_rows(staged: DataFrame, rules: RuleSet, dim: CategoryDim) -> DataFrame:
    """Staged rows projected to fact columns with today's categories."""
    code = F.col("category_code")
    staged = staged.withColumn("category_code", rules.category(F.col("raw_description")))
    return staged.select(
        "raw_id", "account_id", "load_id", "transaction_date",
        F.coalesce(F.col("amount"), F.lit(0).cast(MONEY)).alias("amount"),
        F.coalesce(F.col("balance"), F.lit(0).cast(MONEY)).alias("balance"),
        F.coalesce(F.col("currency"), F.lit("PLN")).alias("currency"),
        F.coalesce(F.col("transaction_type"), F.lit("UNKNOWN")).alias("transaction_type"),
        F.substring("raw_description", 1, 512).alias("description_clean"),
        empty_to_null(F.substring("merchant_raw", 1, 200)).alias("merchant_name"),
        empty_to_null(F.substring("city_raw", 1, 100)).alias("city"),
        code,
        dim.category_id(code).alias("category_id"),
        expense_flag(code, F.col("amount")).alias("is_expense"),
    )


def new_fact_rows(staged: DataFrame, facts: DataFrame, rules: RuleSet, dim: CategoryDim) -> DataFrame:
    """Fact rows for staged rows whose raw_id is not yet a fact (anti join)."""
    pending = staged.join(facts.select("raw_id"), "raw_id", "left_anti")
    return fact_rows(pending, rules, dim)


def unstaged_ids(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """The ids of facts without a staged row; only ids are shuffled to find them."""
    return facts.select("raw_id").join(staged.select("raw_id"), "raw_id", "left_anti").distinct()


def rebuilt_facts(staged: DataFrame, facts: DataFrame, unstaged: DataFrame, rules: RuleSet, dim: CategoryDim, run_at: Column) -> DataFrame:
    """A complete fact table: every staged row under today's rules, and the facts without a staged row as they are.

    ``unstaged`` holds the ids of the latter. Best stored, since Spark then knows how few
    they are and looks them up without a shuffle of all facts. Facts known before keep the
    time they were created.
    """
    known = facts.select("raw_id", "created_at")
    fresh = fact_rows(staged, rules, dim).join(known, "raw_id", "left").withColumn("created_at", F.coalesce("created_at", run_at))
    return fresh.select(*facts.columns).unionByName(
        facts.join(unstaged, facts.raw_id.eqNullSafe(unstaged.raw_id), "left_semi"))


def moved_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Facts whose category or expense flag differs between two states of the mart."""
    old = before.select("raw_id", F.col("category_code").alias("old_category"), F.col("is_expense").alias("old_is_expense"))
    new = after.select("raw_id", "account_id", "transaction_date", "amount", F.col("category_code").alias("new_category"),
                       F.col("is_expense").alias("new_is_expense"))
    same = F.col("old_category").eqNullSafe(F.col("new_category")) & F.col("old_is_expense").eqNullSafe(F.col("new_is_expense"))
    return old.join(new, "raw_id").filter(~same).select(
        "raw_id", "account_id", "transaction_date", "amount", "old_category", "new_category", "old_is_expense", "new_is_expense")


def monthly_spending(facts: DataFrame) -> DataFrame:
    exp = _ym(facts.filter(F.col("is_expense") == 1))
    g = exp.groupBy(*MONTH_KEY, "category_code").agg(
        money_sum(F.abs("amount")).alias("total_spend"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.max(F.abs("amount")).cast(MONEY).alias("max_transaction"),
        F.min(F.abs("amount")).cast(MONEY).alias("min_transaction"))
    return g.select(*MONTH_KEY, "category_code", "total_spend", "transaction_count",
                    mean_half_up(F.col("total_spend"), F.col("transaction_count")).alias("avg_transaction"),
                    "max_transaction", "min_transaction")


def month_changes(monthly: DataFrame) -> DataFrame:
    """Monthly totals and counts with the change from the calendar month before."""
    w = (Window.partitionBy("account_id", "category_code")
         .orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-1, -1))
    return monthly.select(*MONTH_KEY, "category_code", "total_spend", "transaction_count",
                          (F.col("total_spend") - F.max("total_spend").over(w)).cast(TOTAL).alias("mom_change_abs"))


def month_over_month(monthly: DataFrame) -> DataFrame:
    """Change against the previous calendar month of the same account and category."""
    w = (Window.partitionBy("account_id", "category_code")
         .orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-1, -1))
    prev = F.max("total_spend").over(w)
    change = (F.col("total_spend") - prev).cast(TOTAL)
    return monthly.select(*MONTH_KEY, "category_code", "total_spend",
                          change.alias("mom_change_abs"),
                          ratio_half_up(change, prev, 4, times=100).alias("mom_change_pct"))


def daily_spending(facts: DataFrame) -> DataFrame:
    g = facts.groupBy("account_id", "transaction_date").agg(
        F.coalesce(money_sum(expense_abs()), F.lit(0).cast(TOTAL)).alias("total_expenses"),
        F.coalesce(money_sum(income_abs()), F.lit(0).cast(TOTAL)).alias("total_income"),
        money_sum(F.col("amount")).alias("net_flow"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.max_by("balance", "raw_id").alias("closing_balance"))
    return g.select("account_id", F.col("transaction_date").alias("spend_date"),
                    F.weekday("transaction_date").alias("day_of_week"),
                    "total_expenses", "total_income", "net_flow", "transaction_count",
                    F.col("closing_balance").cast(MONEY).alias("closing_balance"))


def closing_balances(facts: DataFrame) -> DataFrame:
    return (facts.groupBy("account_id", "transaction_date")
            .agg(F.max_by("balance", "raw_id").cast(MONEY).alias("closing_balance"))
            .withColumnRenamed("transaction_date", "spend_date"))


def monthly_cashflow(facts: DataFrame) -> DataFrame:
    """Income, expenses and savings per account and month (the flagship report)."""
    g = _ym(facts).groupBy(*MONTH_KEY).agg(
        F.coalesce(money_sum(income_abs()), F.lit(0).cast(TOTAL)).alias("total_income"),
        F.coalesce(money_sum(expense_abs()), F.lit(0).cast(TOTAL)).alias("total_expenses"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.count(expense_abs()).alias("_n_exp"))
    label = F.date_format(F.make_date("year", "month", F.lit(1)), "MMM yyyy")
    return g.select(*MONTH_KEY, label.alias("month_label"), "total_income", "total_expenses",
                    (F.col("total_income") - F.col("total_expenses")).cast(TOTAL).alias("net_savings"),
                    "transaction_count",
                    mean_half_up(F.col("total_expenses"), F.col("_n_exp")).alias("avg_expense"))


def category_totals(facts: DataFrame, dim: CategoryDim) -> DataFrame:
    exp = facts.filter(F.col("is_expense") == 1)
    g = exp.groupBy("account_id", "category_code").agg(
        F.count(F.lit(1)).alias("tx_count"),
        money_sum(F.abs("amount")).alias("total_spend"),
        F.max(F.abs("amount")).cast(MONEY).alias("max_spend"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"))
    code = F.col("category_code")
    return (g.select("account_id", "category_code",
                     dim.label(code, fallback=False).alias("category_label"),
                     dim.color(code, fallback=False).alias("category_color"),
                     "tx_count", "total_spend",
                     mean_half_up(F.col("total_spend"), F.col("tx_count")).alias("avg_spend"),
                     "max_spend", "first_date", "last_date")
            .orderBy("account_id", F.col("total_spend").desc()))


def merchant_leaderboard(facts: DataFrame, k: int = 50) -> DataFrame:
    """Top merchants per account; spellings differing only in case or accents group together."""
    exp = facts.filter((F.col("is_expense") == 1) & F.col("merchant_name").isNotNull()
                       & (F.col("merchant_name") != ""))
    g = exp.groupBy("account_id", "category_code",
                    F.collate("merchant_name", "UNICODE_CI_AI").alias("_mkey")).agg(
        F.min("merchant_name").alias("merchant"),
        F.count(F.lit(1)).alias("visits"),
        money_sum(F.abs("amount")).alias("total_spend"),
        F.min("transaction_date").alias("first_visit"),
        F.max("transaction_date").alias("last_visit"))
    w = Window.partitionBy("account_id").orderBy(F.col("total_spend").desc(), "merchant", "category_code")
    return (g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("account_id", F.col("rank").cast("int").alias("rank"), "merchant", "category_code",
                    "visits", "total_spend",
                    mean_half_up(F.col("total_spend"), F.col("visits")).alias("avg_spend"),
                    "first_visit", "last_visit"))


def mart_health(facts: DataFrame) -> DataFrame:
    exp_months = F.when(F.col("is_expense") == 1, F.struct(
        F.year("transaction_date"), F.month("transaction_date"), F.col("category_code")))
    return facts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("fact_count"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.count_distinct(exp_months).alias("monthly_rows"))


def category_month_share(facts: DataFrame) -> DataFrame:
    monthly = monthly_spending(facts)
    w = Window.partitionBy(*MONTH_KEY)
    return monthly.select(*MONTH_KEY, "category_code", "total_spend",
                          ratio_half_up(F.col("total_spend"), F.sum("total_spend").over(w), 4,
                                        times=100).alias("share_pct"))


def touched_months(facts: DataFrame, since) -> DataFrame:
    """(year, month) of transaction dates holding facts created at or after ``since``."""
    return (_ym(facts.filter(F.col("created_at") >= F.lit(since)))
            .select("year", "month").distinct())


def refresh_monthly_aggregates(facts: DataFrame, since) -> DataFrame:
    """Monthly aggregate rows of the touched months only (semi join on the month list)."""
    months = touched_months(facts, since)
    touched = _ym(facts).join(F.broadcast(months), ["year", "month"], "left_semi")
    return monthly_spending(touched.drop("year", "month"))


