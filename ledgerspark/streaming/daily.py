"""Live per-account daily totals from a stream of facts.

The aggregation keeps one state row per account and day in the checkpointed
state store. No watermark is set, so facts dated far in the past still update
their day. Each micro-batch emits only the changed days (update mode) and
stores them as its version; readers take each day's newest. So the cost of a
batch follows its size, not the table's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions.money import expense_abs, income_abs
from ledgerspark.schemas import TOTAL

KEY = ["account_id", "spend_date"]


def daily_totals(facts: DataFrame) -> DataFrame:
    """Daily totals per account; works on batch and streaming facts alike."""
    zero = F.lit(0).cast(TOTAL)
    return (facts.groupBy("account_id", F.col("transaction_date").alias("spend_date"))
            .agg(F.coalesce(F.sum(expense_abs()), zero).cast(TOTAL).alias("total_expenses"),
                 F.coalesce(F.sum(income_abs()), zero).cast(TOTAL).alias("total_income"),
                 F.sum("amount").cast(TOTAL).alias("net_flow"),
                 F.count(F.lit(1)).alias("transaction_count")))


def store_days(table: str, changed: DataFrame, batch: int) -> None:
    """Store a batch's changed days in a few files of their own; a batch that runs again replaces them."""
    changed.repartition(*KEY).write.mode("overwrite").parquet(f"{table}/batch={batch}")


def start_daily_totals(facts_stream: DataFrame, table: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the live daily totals; ``table`` belongs to this ``checkpoint`` alone.

    The state holds one row per account and day and, without a watermark, keeps
    growing with history; large deployments should run it with the RocksDB
    state store (see ``ledgerspark.session.LARGE_STATE_CONF``), which keeps
    state off the JVM heap and checkpoints it incrementally.
    """
    agg = daily_totals(facts_stream)

    def batch(df: DataFrame, batch_id: int) -> None:
        store_days(table, df, batch_id)

    w = agg.writeStream.outputMode("update").foreachBatch(batch).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def read_daily_totals(spark: SparkSession, table: str) -> DataFrame:
    """Every day as its last change left it."""
    stored = spark.read.parquet(table)
    totals = [c for c in stored.columns if c not in (*KEY, "batch")]
    return stored.groupBy(*KEY).agg(F.max_by(F.struct(*totals), "batch").alias("day")).select(*KEY, "day.*")
