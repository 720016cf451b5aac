"""Features of transactions, stored batch by batch as statements arrive.

A transaction's features depend on its account's daily totals. After each batch the
totals of its accounts are compared with those before it: the days whose surroundings
changed are exactly those whose transactions need new features, however late a
statement comes. Only these are computed and stored, newest version last. An account's
days are compared from the month of its first new fact on, so a batch costs what it
reaches, not what the accounts have gathered over the years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.features import KEY, balance_normalized_col, day_context, enrich_transactions
from ledgerspark.operators.partials import merge_daily
from ledgerspark.plans.aggregates import Aggregates
from ledgerspark.plans.common import as_stored, known_account
from ledgerspark.plans.warehouse import Warehouse

RANGE = ["acct_min_balance", "acct_max_balance"]
# The longest trailing sum takes a day and the 29 before it.
DAYS_BACK = 29


def reached_days(aggregates: Aggregates, added: DataFrame, part: str) -> DataFrame:
    """The daily partials that can tell how ``added`` facts change features.

    These are an account's days from ``start``, the month of its first new fact, those
    in trailing sums of that month, and the last active day before them.
    """
    day = F.col("transaction_date")
    days = known_account(aggregates.stored("daily"))
    # Stored, since Spark then knows how few they are and needs no shuffle of all days to look them up.
    starts = aggregates.wh.write_part("feature_starts", added.groupBy("account_id").agg(
        F.trunc(F.min("transaction_date"), "month").alias("start")), part)
    context = F.date_sub("start", DAYS_BACK)
    since = aggregates.wh.write_part("feature_context", days.join(starts, "account_id").groupBy("account_id", "start").agg(
        F.coalesce(F.max(F.when(day < context, day)), context).alias("since")), part)
    # A day without a date comes before all others.
    return days.join(since, "account_id").filter(day.isNull() | (day >= F.col("since"))).drop("since")


def store_features(aggregates: Aggregates, part: str, batch: int) -> None:
    """Store the features of a part's facts, and of all others that they reach, as a batch's version.

    A batch that runs again replaces its version.
    """
    wh = aggregates.wh
    facts = known_account(wh.read("mart_facts"))
    added = known_account(wh.appended("mart_facts").filter(F.col("part") == part))
    days = reached_days(aggregates, added, part).checkpoint()
    starts = days.select("account_id", "start").distinct()

    def surroundings(partials: DataFrame) -> DataFrame:
        # The range of balances is that of these days only; no stored feature depends on it.
        return day_context(merge_daily(partials)).join(starts, "account_id").filter(
            F.col("transaction_date") >= F.col("start")).drop("start")

    after = surroundings(days)
    changed = after.drop(*RANGE).subtract(surroundings(days.filter(F.col("part") != part)).drop(*RANGE)).select(*KEY)
    profile = after.join(changed, KEY, "left_semi").checkpoint()
    first, last = profile.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    month = F.trunc("transaction_date", "month").alias("month")
    # Stored for the same reason: facts of other months are left out before any shuffle.
    months = wh.write_part("feature_months", profile.select("account_id", month).distinct(), part)
    # The range of dates lets the scan skip files and row groups.
    reached = facts.filter(F.col("transaction_date").between(F.lit(first), F.lit(last))).withColumn("month", month).join(
        months, ["account_id", "month"], "left_semi").select(*facts.columns)
    features = enrich_transactions(reached, profile).drop("balance_normalized").withColumn("batch", F.lit(batch).cast("long"))
    wh.write_part("fact_features", features, part)


def current_features(wh: Warehouse) -> DataFrame:
    """The newest stored features of each transaction; balances are placed in the account's range as it is now."""
    stored = wh.appended("fact_features")
    if stored is None:
        empty = known_account(wh.read("mart_facts").limit(0))
        return enrich_transactions(empty)
    columns = [c for c in stored.columns if c not in ("part", "batch", "raw_id")]
    newest = stored.groupBy("raw_id").agg(F.max_by(F.struct(*columns), "batch").alias("f")).select("raw_id", "f.*")
    ranges = known_account(Aggregates(wh).stored("daily")).groupBy("account_id").agg(
        F.min("day_min_balance").alias(RANGE[0]), F.max("day_max_balance").alias(RANGE[1]))
    return as_stored(newest.join(ranges, "account_id").withColumn("balance_normalized", balance_normalized_col()).drop(*RANGE))
