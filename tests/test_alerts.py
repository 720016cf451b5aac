"""Spending alerts on made-up facts: late facts, equal amounts, restarts and any batching."""

import datetime as dt
from decimal import Decimal as D

from ledgerspark.schemas import PAST_FORECASTS
from ledgerspark.streaming import alerts
from ledgerspark.streaming.statements import run_until_done

FACTS = "account_id long, category_code string, transaction_date date, amount decimal(12,2), is_expense int"
MAY = dt.date(2026, 5, 1)


def fact(day, amount, account=1, category="FOOD", expense=1):
    return (account, category, dt.date(2026, 5, day), D(amount), expense)


def run(spark, folder):
    made = dt.datetime(2026, 4, 1)
    forecasts = spark.createDataFrame(
        [(1, "FOOD", MAY, D(500), None, None, "20260301_0000", made), (1, "FOOD", MAY, D(100), None, None, "20260401_0000", made),
         (1, "FOOD", MAY, D(100), None, None, "20260401_0000", made), (None, "FOOD", MAY, D(10), None, None, "20260401_0000", made),
         (2, "FOOD", MAY, D(50), None, None, "20260401_0000", made)], PAST_FORECASTS)
    stream = spark.readStream.schema(FACTS).option("maxFilesPerTrigger", 1).parquet(f"{folder}/facts")
    run_until_done(alerts.start_spending_alerts(stream, forecasts, f"{folder}/out", f"{folder}/checkpoint"))
    found = alerts.stored_alerts(spark, f"{folder}/out").collect()
    return {r.account_id: (r.alert_date.day, r.spend_to_date, r.predicted_spend) for r in found}


def test_alerts_follow_the_facts(spark, scratch):
    def arrive(*rows):
        spark.createDataFrame(list(rows), FACTS).coalesce(1).write.mode("append").parquet(f"{scratch}/facts")

    arrive(fact(10, -60), fact(12, -40), fact(12, 900, expense=0), fact(3, -50, account=2), fact(4, -500, category="food"))
    assert run(spark, scratch) == {}  # reaching the forecast is not passing it
    arrive(fact(20, -1), fact(9, -11, account=None))
    assert run(spark, scratch) == {1: (20, D(101), D(100)), None: (9, D(11), D(10))}
    arrive(fact(11, -45))  # a late fact
    arrive(fact(30, -5), fact(28, -1, account=2))
    expected = {1: (11, D(105), D(100)), 2: (28, D(51), D(50)), None: (9, D(11), D(10))}
    assert run(spark, scratch) == expected
    assert run(spark, scratch) == expected
    assert spark.read.parquet(f"{scratch}/out/alerts").count() == 4  # none is raised twice


def test_a_batch_stores_one_file_a_month(spark, scratch):
    rows = [(a, "FOOD", dt.date(2026, m, 1 + a % 28), D(-1), 1) for a in range(200) for m in range(1, 13)]
    spark.createDataFrame(rows, FACTS).repartition(8).write.parquet(f"{scratch}/facts")
    forecasts = spark.createDataFrame([], PAST_FORECASTS)
    stream = spark.readStream.schema(FACTS).parquet(f"{scratch}/facts")
    run_until_done(alerts.start_spending_alerts(stream, forecasts, f"{scratch}/out", f"{scratch}/checkpoint"))
    assert len(spark.read.parquet(f"{scratch}/out/spending").inputFiles()) == 12
