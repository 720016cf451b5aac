"""Aggregates and features that follow single batches equal those computed from all facts."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import features, mart
from ledgerspark.plans.aggregates import Aggregates
from ledgerspark.plans.common import as_stored, known_account
from ledgerspark.plans.warehouse import Warehouse
from ledgerspark.schemas import MART_FACTS
from ledgerspark.streaming.features import current_features, reached_days, store_features


def made_up_facts(n, seed=0):
    """Rows of the fact table with small amounts, shared days and a few rows without an account."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        amount = D(rng.randrange(-5000, 3000)) / 100
        rows.append((i, rng.choice([1, 1, 2, None]), f"load{i % 7}", dt.date(2025, 11, 1) + dt.timedelta(days=rng.randrange(100)), amount,
                     D(rng.randrange(-9000, 90000)) / 100, "PLN", "BLIK", "text", None, None, rng.choice(["FOOD", "RENT"]), 1,
                     int(amount < 0), dt.datetime(2026, 3, 1)))
    return rows


@pytest.fixture()
def warehouse(spark, scratch):
    """A warehouse with 150 facts from the start, and 12 batches of 10 more to come in random order."""
    rows = made_up_facts(270)
    random.Random(1).shuffle(rows)
    spark.createDataFrame(rows[:150], MART_FACTS).write.parquet(f"{scratch}/seed/mart_facts.parquet")
    batches = [spark.createDataFrame(rows[i:i + 10], MART_FACTS) for i in range(150, 270, 10)]
    return Warehouse(spark, f"{scratch}/seed", f"{scratch}/wh"), batches


def rows_of(df):
    return sorted(map(str, df.collect()))


def check_aggregates(wh):
    facts, stored = wh.read("mart_facts"), Aggregates(wh)
    monthly = mart.monthly_spending(facts)
    assert rows_of(stored.monthly().select(*monthly.columns)) == rows_of(monthly)
    from ledgerspark.operators.partials import daily_spending
    assert rows_of(daily_spending(stored.days())) == rows_of(mart.daily_spending(facts))


def test_aggregates_follow_the_batches(warehouse):
    wh, batches = warehouse
    Aggregates(wh).refresh()
    for i, batch in enumerate(batches[:6]):
        wh.write_part("mart_facts", batch, f"b{i}")
        if i != 2:  # a stop before the refresh: the next one makes up for it
            Aggregates(wh).refresh(rewritten=f"b{i}")
    check_aggregates(wh)
    wh.write_part("mart_facts", batches[5], "b5")  # a batch that runs again
    Aggregates(wh).refresh(rewritten="b5")
    check_aggregates(wh)
    Aggregates(wh).compact("b5")
    check_aggregates(wh)
    wh.write_part("mart_facts", batches[6], "b5")  # other rows this time, since the rules changed
    Aggregates(wh).refresh(rewritten="b5")
    check_aggregates(wh)
    wh.rebuild("mart_facts", wh.read("mart_facts").withColumn("amount", (F.col("amount") * 2).cast("decimal(12,2)")), "1")
    wh.write_part("mart_facts", batches[7], "b6")
    Aggregates(wh).refresh()
    check_aggregates(wh)


def test_features_follow_the_batches(warehouse):
    wh, batches = warehouse
    stored = Aggregates(wh)
    stored.refresh()
    for i, batch in enumerate(batches[:5]):
        for _ in range(1 + (i == 3)):  # one batch runs twice
            wh.write_part("mart_facts", batch, f"b{i}")
            stored.refresh(rewritten=f"b{i}")
            store_features(stored, f"b{i}", i)
    arrived = wh.appended("mart_facts").select("raw_id")
    expected = as_stored(features.enrich_transactions(known_account(wh.read("mart_facts"))))
    got = current_features(wh).join(arrived, "raw_id", "left_semi").select(*expected.columns)
    assert got.count() == 50
    assert rows_of(got) == rows_of(expected.join(arrived, "raw_id", "left_semi").select(*expected.columns))


def test_features_look_only_at_days_that_new_facts_reach(warehouse):
    wh, batches = warehouse
    row = batches[0].limit(1).withColumn("account_id", F.lit(77).cast("long"))

    def on(*days: str):
        return row.withColumn("transaction_date", F.explode(F.array(*[F.lit(d).cast("date") for d in days])))

    wh.write_part("mart_facts", on("2020-01-05", "2021-03-01", "2023-05-01", "2023-06-03"), "old")
    stored = Aggregates(wh)
    stored.refresh()
    wh.write_part("mart_facts", on("2023-07-20"), "new")
    stored.refresh(rewritten="new")
    days = {str(r.transaction_date) for r in reached_days(stored, on("2023-07-20"), "new").collect()}
    assert days == {"2023-05-01", "2023-06-03", "2023-07-20"}
    days = {str(r.transaction_date) for r in reached_days(stored, on("2023-05-20"), "new").collect()}
    assert days == {"2021-03-01", "2023-05-01", "2023-06-03", "2023-07-20"}
