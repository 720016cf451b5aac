"""Stored forecasts: newest version per key, merged with actual spending.

Forecast rows are kept in their own table; actuals are never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import money_sum, ratio_half_up
from ledgerspark.schemas import TOTAL

FKEY = ["account_id", "category_code", "forecast_month"]


def newest_forecasts(forecasts: DataFrame) -> DataFrame:
    """The row of the largest model_version, then of the latest run, per account, category
    and month (exact duplicate rows collapse)."""
    g = forecasts.groupBy(*FKEY).agg(F.max_by(F.struct(
        "predicted_spend", "prediction_lower", "prediction_upper", "model_version", "created_at"),
        F.struct("model_version", "created_at")).alias("f"))
    return g.select(*FKEY, "f.predicted_spend", "f.prediction_lower", "f.prediction_upper", "f.model_version",
                    "f.created_at")


def monthly_actuals(facts: DataFrame) -> DataFrame:
    return (facts.filter(F.col("is_expense") == 1)
            .groupBy("account_id", "category_code", F.trunc("transaction_date", "month").alias("month_start"))
            .agg(money_sum(F.abs("amount")).alias("actual")))


def upsert_predictions(facts: DataFrame, forecasts: DataFrame) -> DataFrame:
    act = monthly_actuals(facts)
    fc = newest_forecasts(forecasts).withColumnRenamed("forecast_month", "month_start")
    key = ["account_id", "category_code", "month_start"]
    return (act.join(fc, key, "full_outer")
            .select(*key, F.coalesce("actual", F.lit(0).cast(TOTAL)).alias("total_spend"),
                    "predicted_spend", "prediction_lower", "prediction_upper"))


def actual_vs_predicted(facts: DataFrame, forecasts: DataFrame) -> DataFrame:
    act = (facts.filter(F.col("is_expense") == 1)
           .groupBy("account_id", F.trunc("transaction_date", "month").alias("month_start"))
           .agg(money_sum(F.abs("amount")).alias("actual")))
    pred = (newest_forecasts(forecasts).groupBy("account_id", F.col("forecast_month").alias("month_start"))
            .agg(money_sum(F.col("predicted_spend")).alias("predicted")))
    return act.join(pred, ["account_id", "month_start"], "full_outer").select(
        "account_id", "month_start", "actual", "predicted")


def forecast_errors(facts: DataFrame, forecasts: DataFrame) -> DataFrame:
    act = monthly_actuals(facts).filter(F.col("actual") > 0)
    fc = newest_forecasts(forecasts).withColumnRenamed("forecast_month", "month_start")
    key = ["account_id", "category_code", "month_start"]
    j = act.join(fc, key, "inner")
    return j.select(*key, "actual", "predicted_spend",
                    ratio_half_up(F.abs(F.col("actual") - F.col("predicted_spend")), F.col("actual"), 4,
                                  times=100).alias("prediction_mape"))


def next_month_summary(facts: DataFrame, forecasts: DataFrame) -> DataFrame:
    last = (facts.filter(F.col("is_expense") == 1).groupBy("account_id")
            .agg(F.trunc(F.max("transaction_date"), "month").alias("last_month")))
    fc = newest_forecasts(forecasts).join(last, "account_id", "inner").filter(
        F.col("forecast_month") > F.col("last_month"))
    nxt = fc.groupBy("account_id").agg(F.min("forecast_month").alias("forecast_month"))
    rows = fc.join(nxt, ["account_id", "forecast_month"], "left_semi")
    entries = F.array_sort(F.collect_list(F.struct("category_code", "predicted_spend")))
    return (rows.groupBy("account_id", "forecast_month")
            .agg(money_sum(F.col("predicted_spend")).alias("predicted_total"),
                 F.map_from_entries(entries).alias("by_category"))
            .select("account_id", F.date_format("forecast_month", "yyyy-MM").alias("year_month"),
                    "predicted_total", "by_category"))
