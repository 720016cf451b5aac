"""Daily and monthly aggregates as partial results that can be merged.

Each batch of facts adds its own sums, counts and extremes; merging those of all batches
gives what one aggregation over all facts would. So a batch costs what it holds, and
batches may come in any order. Rows without an account count as one account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import expense_abs, income_abs, mean_half_up, money_sum
from ledgerspark.schemas import MONEY, TOTAL

MONTH_KEY = ["account_id", "year", "month", "category_code"]
DAY_KEY = ["account_id", "transaction_date"]


def monthly_partials(facts: DataFrame, *by: str) -> DataFrame:
    """Expense totals per account, month and category, and per value of the columns ``by``."""
    a = F.abs("amount")
    return (facts.filter(F.col("is_expense") == 1)
            .groupBy(*by, "account_id", F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month"), "category_code")
            .agg(money_sum(a).alias("total_spend"), F.count(F.lit(1)).alias("transaction_count"),
                 F.max(a).cast(MONEY).alias("max_transaction"), F.min(a).cast(MONEY).alias("min_transaction")))


def merge_monthly(partials: DataFrame) -> DataFrame:
    """The rows of :func:`ledgerspark.operators.mart.monthly_spending` from the partials of all batches."""
    merged = partials.groupBy(*MONTH_KEY).agg(
        money_sum(F.col("total_spend")).alias("total_spend"), F.sum("transaction_count").alias("transaction_count"),
        F.max("max_transaction").alias("max_transaction"), F.min("min_transaction").alias("min_transaction"))
    return merged.select(*MONTH_KEY, "total_spend", "transaction_count",
                         mean_half_up(F.col("total_spend"), F.col("transaction_count")).alias("avg_transaction"),
                         "max_transaction", "min_transaction")


def daily_partials(facts: DataFrame, *by: str) -> DataFrame:
    """Totals, balances and first and last row per account and day, and per value of the columns ``by``."""
    zero = F.lit(0).cast(TOTAL)
    return facts.groupBy(*by, *DAY_KEY).agg(
        F.coalesce(money_sum(expense_abs()), zero).alias("day_spend"), F.coalesce(money_sum(income_abs()), zero).alias("day_income"),
        money_sum(F.col("amount")).alias("day_net"), F.count(F.lit(1)).alias("day_count"),
        F.min("raw_id").alias("first_raw_id"), F.max("raw_id").alias("last_raw_id"), F.max_by("balance", "raw_id").alias("day_close"),
        F.min("balance").alias("day_min_balance"), F.max("balance").alias("day_max_balance"))


def merge_daily(partials: DataFrame) -> DataFrame:
    """The partials of all batches as one row per account and day."""
    return partials.groupBy(*DAY_KEY).agg(
        *(money_sum(F.col(c)).alias(c) for c in ("day_spend", "day_income", "day_net")), F.sum("day_count").alias("day_count"),
        F.min("first_raw_id").alias("first_raw_id"), F.max("last_raw_id").alias("last_raw_id"),
        F.max_by("day_close", "last_raw_id").alias("day_close"),
        F.min("day_min_balance").alias("day_min_balance"), F.max("day_max_balance").alias("day_max_balance"))


def daily_spending(days: DataFrame) -> DataFrame:
    """The rows of :func:`ledgerspark.operators.mart.daily_spending` from merged days."""
    return days.select(
        "account_id", F.col("transaction_date").alias("spend_date"), F.weekday("transaction_date").alias("day_of_week"),
        F.col("day_spend").alias("total_expenses"), F.col("day_income").alias("total_income"), F.col("day_net").alias("net_flow"),
        F.col("day_count").alias("transaction_count"), F.col("day_close").cast(MONEY).alias("closing_balance"))
