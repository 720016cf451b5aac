"""Staging-layer operators: progress, audits, de-duplication and consistency.

Staging is append-only; processing state is derived by joining to the fact
keys instead of rewriting staged rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.money import money_sum
from ledgerspark.functions.text import merchant_and_city_struct
from ledgerspark.schemas import TOTAL


def unprocessed_rows(staged: DataFrame, facts: DataFrame, load_id: str | None = None) -> DataFrame:
    rows = staged if load_id is None else staged.filter(F.col("load_id") == load_id)
    return (rows.join(facts.select("raw_id"), "raw_id", "left_anti")
            .select("raw_id", "load_id", "account_id", "transaction_date", "amount", "raw_description"))


def processed_flags(staged: DataFrame, facts: DataFrame) -> DataFrame:
    keys = facts.select("raw_id", F.lit(1).alias("is_processed"))
    return (staged.select("raw_id").join(keys, "raw_id", "left")
            .select("raw_id", F.coalesce("is_processed", F.lit(0)).cast("int").alias("is_processed")))


def staging_summary(loads: DataFrame, staged: DataFrame, facts: DataFrame) -> DataFrame:
    keys = facts.select("raw_id", F.lit(1).alias("_p"))
    per_load = (staged.select("raw_id", "load_id", "transaction_date", "amount")
                .join(keys, "raw_id", "left")
                .groupBy("load_id").agg(
                    F.count(F.lit(1)).alias("staged_count"),
                    F.count("_p").alias("processed_count"),
                    F.min("transaction_date").alias("first_date"),
                    F.max("transaction_date").alias("last_date"),
                    money_sum(F.when(F.col("amount") < 0, F.col("amount"))).alias("total_debits"),
                    money_sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("total_credits")))
    zero = F.lit(0).cast(TOTAL)
    return (loads.select("load_id", "file_name", "status", "loaded_at").join(per_load, "load_id", "left")
            .select("load_id", "file_name", "status", "loaded_at",
                    F.coalesce("staged_count", F.lit(0)).cast("long").alias("staged_count"),
                    F.coalesce("processed_count", F.lit(0)).cast("long").alias("processed_count"),
                    "first_date", "last_date",
                    F.coalesce("total_debits", zero).alias("total_debits"),
                    F.coalesce("total_credits", zero).alias("total_credits")))


IDENTITY = ["account_id", "transaction_date", "amount", "balance", "raw_description"]


def dedupe_overlapping_statements(staged: DataFrame) -> DataFrame:
    """Keep the smallest raw_id of each transaction identity.

    Identity is the row's values plus its occurrence number among equal rows of
    its own load, so genuine repeats inside one statement survive while copies
    from overlapping statements collapse. The final pick is an aggregation
    (``min_by`` with partial aggregation), not a window over the copies.
    """
    w = Window.partitionBy("load_id", *IDENTITY).orderBy("line_no", "raw_id")
    occ = staged.withColumn("_occ", F.row_number().over(w))
    best = occ.groupBy(*IDENTITY, "_occ").agg(
        F.min_by(F.struct("raw_id", "load_id"), "raw_id").alias("k"))
    return best.select(F.col("k.raw_id").alias("raw_id"), "account_id", F.col("k.load_id").alias("load_id"),
                       "transaction_date", "amount", "balance")


def balance_mismatches(staged: DataFrame) -> DataFrame:
    """Rows whose amount differs from the change against the previous row's balance.

    The previous row within a day comes from a window over (account, day); the
    first row of a day takes the previous active day's last balance from a
    per-day table, so no window spans a whole account.
    """
    key = ["account_id", "transaction_date"]
    day = staged.groupBy(*key).agg(F.max_by("balance", "raw_id").alias("_close"))
    wd = Window.partitionBy("account_id").orderBy(F.unix_date("transaction_date"))
    day = day.withColumn("_prev_close", F.lag("_close").over(wd)).withColumn(
        "_has_prev_day", F.lag("transaction_date").over(wd).isNotNull()).drop("_close")
    w = Window.partitionBy(*key).orderBy("raw_id")
    df = staged.join(day, key, "inner")
    first_in_day = F.row_number().over(w) == 1
    prev = F.when(first_in_day, F.col("_prev_close")).otherwise(F.lag("balance").over(w))
    has_prev = F.when(first_in_day, F.col("_has_prev_day")).otherwise(F.lit(True))
    df = df.withColumn("_prev", prev).withColumn("_hp", has_prev)
    change = (F.col("balance") - F.col("_prev")).cast("decimal(13,2)")
    return (df.filter(F.col("_hp") & F.col("amount").isNotNull() & F.col("balance").isNotNull()
                      & F.col("_prev").isNotNull() & (F.col("amount") != change))
            .select("raw_id", "account_id", "transaction_date", "amount", change.alias("expected_change")))


def extract_merchants(staged: DataFrame) -> DataFrame:
    # one struct per row, then its fields: the struct is computed once
    return (staged.select("raw_id", merchant_and_city_struct(F.col("raw_description")).alias("mc"))
            .select("raw_id", "mc.merchant", "mc.city"))
