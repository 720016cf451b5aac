"""Alerts on spending that passes its month's forecast, raised as facts arrive.

Each batch adds its own daily sums, then the months it touches are summed up again. So a
late fact adds an alert or moves one to an earlier day, and a batch that is tried again
replaces what its first attempt stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions.money import money_sum
from ledgerspark.operators.forecast_store import FKEY, newest_forecasts

SPENDING = ("account_id bigint, category_code string, spend_date date, spent decimal(18,2), batch bigint, "
            "forecast_month date")
ALERTS = ("account_id bigint, category_code string, forecast_month date, alert_date date, spend_to_date decimal(18,2), "
          "predicted_spend decimal(12,2), batch bigint")


def with_key_of(rows: DataFrame, others: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``others`` on account, category and month, where nulls are equal."""
    others = others.withColumnsRenamed({k: f"_{k}" for k in FKEY})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in FKEY]
    return rows.join(others, same, how).drop(*[f"_{k}" for k in FKEY])


def daily_sums(facts: DataFrame) -> DataFrame:
    """Expenses per account, category and day, with the month that a forecast would name."""
    return (facts.filter((F.col("is_expense") == 1) & F.col("transaction_date").isNotNull())
            .groupBy("account_id", "category_code", F.col("transaction_date").alias("spend_date"))
            .agg(money_sum(F.abs("amount")).alias("spent"))
            .withColumn("forecast_month", F.trunc("spend_date", "month")))


def passed_forecasts(sums: DataFrame, forecasts: DataFrame) -> DataFrame:
    """The first day on which each month's spending exceeds its forecast; a window holds at most a month's days."""
    days = sums.groupBy(*FKEY, "spend_date").agg(money_sum(F.col("spent")).alias("spent"))
    so_far = F.sum("spent").over(Window.partitionBy(*FKEY).orderBy("spend_date")).cast("decimal(18,2)")
    over = (with_key_of(days.withColumn("spend_to_date", so_far), forecasts.select(*FKEY, "predicted_spend"))
            .filter(F.col("spend_to_date") > F.col("predicted_spend")))
    return over.groupBy(*FKEY).agg(F.min(F.struct("spend_date", "spend_to_date", "predicted_spend")).alias("a")).select(
        *FKEY, F.col("a.spend_date").alias("alert_date"), "a.spend_to_date", "a.predicted_spend")


def start_spending_alerts(facts: DataFrame, forecasts: DataFrame, root: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Watch a stream of facts; ``root`` receives each batch's new and corrected alerts in a folder of their own."""

    def alert(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        # One file for each month, however many tasks summed the days.
        (daily_sums(batch).withColumn("batch", F.lit(number).cast("long")).repartition("forecast_month").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch", "forecast_month").parquet(f"{root}/spending"))
        stored = spark.read.schema(SPENDING).parquet(f"{root}/spending")
        newest = newest_forecasts(forecasts)
        # Other months can't give an alert.
        touched = with_key_of(stored.filter(F.col("batch") == number).select(*FKEY).distinct(), newest, "left_semi")
        # A few months, so that only their files are read.
        months = F.broadcast(touched.select("forecast_month").distinct())
        sums = with_key_of(stored.join(months, "forecast_month"), touched, "left_semi")
        found = passed_forecasts(sums, newest)
        earlier = stored_alerts(spark, root, before=number)
        found.exceptAll(earlier).write.mode("overwrite").parquet(f"{root}/alerts/batch={number}")

    stream = facts.writeStream.foreachBatch(alert).option("checkpointLocation", checkpoint)
    return (stream.trigger(availableNow=True) if available_now else stream).start()


def stored_alerts(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """Every alert as last corrected, or as it stood before a batch."""
    if before == 0:
        return spark.createDataFrame([], ALERTS).drop("batch")
    alerts = spark.read.schema(ALERTS).parquet(f"{root}/alerts")
    if before is not None:
        alerts = alerts.filter(F.col("batch") < before)
    newest = alerts.groupBy(*FKEY).agg(F.max(F.struct("batch", "alert_date", "spend_to_date", "predicted_spend")).alias("a"))
    return newest.select(*FKEY, "a.alert_date", "a.spend_to_date", "a.predicted_spend")
