"""Jobs that write: idempotent fact building, CSV export round trip."""

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerspark.functions.rules import CategoryDim, RuleSet
from ledgerspark.operators import forecast
from ledgerspark.operators import forecast_store as fs
from ledgerspark.operators import mart as mart_op
from ledgerspark.operators import reports
from ledgerspark.operators.export import read_csv, write_csv
from ledgerspark.operators.mart import month_changes, monthly_spending
from ledgerspark.plans import forecasting, jobs, streams
from ledgerspark.plans.warehouse import Warehouse
from ledgerspark.schemas import PAST_FORECASTS, TABLES
from ledgerspark.sources.tables import read_table


def test_build_fact_table_is_idempotent(spark, sf0001, scratch):
    first = jobs.build_fact_table(spark, sf0001, warehouse_root=scratch)
    n = first.count()
    assert n > 0
    again = jobs.build_fact_table(spark, sf0001, warehouse_root=scratch)
    assert again.count() == 0


def test_export_csv_round_trip(spark, sf0001, scratch):
    out = jobs.export_csv(spark, sf0001, folder=f"{scratch}/csv")
    facts = spark.read.parquet(f"{sf0001}/mart_facts.parquet")
    assert out.columns == facts.columns
    assert out.count() == facts.count()
    part = sorted(f for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv"))[0]
    with open(f"{scratch}/csv/{part}", "rb") as fh:
        assert fh.read(3) == "﻿".encode("utf-8")
    assert out.join(facts.selectExpr("CAST(raw_id AS STRING) AS raw_id"), "raw_id", "left_anti").count() == 0


def test_run_reports_survives_a_failing_report(spark, sf0001, scratch):
    out = jobs.run_reports(spark, sf0001, warehouse_root=scratch, reports=["monthly_cashflow", "no_such_report"])
    got = {r.report: r.status for r in out.collect()}
    assert got == {"monthly_cashflow": "OK", "no_such_report": "FAILED"}


def test_ledger_refresh_reports_every_stage(spark, sf0001, scratch):
    out = {r.stage: r for r in jobs.ledger_refresh(spark, sf0001, warehouse_root=scratch).collect()}
    for name in ("staged_rows", "load_audit", "quarantined_lines", "new_facts", "monthly_rows_refreshed",
                 "report_monthly_cashflow", "report_category_totals", "report_merchant_leaderboard", "report_summary"):
        assert out[name].status == "OK", name
    assert out["new_facts"].rows >= out["staged_rows"].rows
    assert "forecast_rows" in out  # may fail on tiny history, but is always reported


def test_rebuilt_mart_moves_nothing_twice(spark, sf0001, scratch):
    moved = jobs.reprocess_mart(spark, sf0001, scratch)
    assert moved.filter("old_category = new_category and old_is_expense = new_is_expense").count() == 0
    wh = Warehouse(spark, sf0001, scratch)
    rebuilt, staged = wh.read("mart_facts"), wh.read("staged_rows")
    assert rebuilt.count() == rebuilt.select("raw_id").distinct().count()
    assert staged.join(rebuilt, "raw_id", "left_anti").count() == 0
    assert wh.table("daily_spending").agg({"transaction_count": "sum"}).first()[0] == rebuilt.count()
    assert jobs.reprocess_mart(spark, sf0001, scratch).count() == 0
    assert jobs.build_fact_table(spark, sf0001, scratch).count() == 0


def test_rebuild_finds_unstaged_facts_without_shuffling_all(spark, scratch):
    def stored(name, rows, **columns):
        # Made-up rows that fill only the named columns.
        rows.select(*[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TABLES[name].fields]).write.parquet(
            f"{scratch}/{name}.parquet")
        return read_table(spark, scratch, name)

    staged = stored("staged_rows", spark.range(20_000), raw_id=F.col("id"), raw_description=F.lit("x"), amount=F.lit(-1))
    facts = stored("mart_facts", spark.range(10_000, 20_002), raw_id=F.nullif("id", F.lit(20_001)), category_code=F.lit("OLD"))
    mart_op.unstaged_ids(staged, facts).coalesce(1).write.parquet(f"{scratch}/unstaged")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    try:
        rebuilt = mart_op.rebuilt_facts(staged, facts, spark.read.parquet(f"{scratch}/unstaged"), RuleSet([]), CategoryDim([]),
                                        F.current_timestamp())
        kept = [line for line in rebuilt._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftSemi" in line]
        assert len(kept) == 1 and "BroadcastHashJoin" in kept[0]
        assert rebuilt.count() == 20_002
        assert {r.raw_id for r in rebuilt.filter("category_code = 'OLD'").collect()} == {20_000, None}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_streamed_aggregates_equal_a_full_rebuild(spark, sf0001, scratch):
    first = streams.stream_mart_refresh(spark, sf0001, scratch).collect()
    facts = Warehouse(spark, sf0001, scratch).read("mart_facts")
    assert facts.count() > spark.read.parquet(f"{sf0001}/mart_facts.parquet").count()
    assert sorted(first, key=str) == sorted(month_changes(monthly_spending(facts)).collect(), key=str)
    assert sorted(streams.stream_mart_refresh(spark, sf0001, scratch).collect(), key=str) == sorted(first, key=str)


def test_forecasts_are_stored_apart_from_actuals(spark, scratch):
    # Made-up spending and forecasts: two versions of March, and one for a category never paid for.
    facts = spark.createDataFrame([(1, "FOOD", dt.date(2025, 2, 3), D("-30.00"), 1), (1, "FOOD", dt.date(2025, 3, 9), D("-12.50"), 1)],
                                  "account_id long, category_code string, transaction_date date, amount decimal(12,2), is_expense int")
    rows = [(1, "FOOD", dt.date(2025, 3, 1), D("10"), D("8"), D("12"), "v1"), (1, "FOOD", dt.date(2025, 3, 1), D("20"), None, D("25"), "v2"),
            (1, "RENT", dt.date(2025, 4, 1), D("7"), D("6"), D("9"), "v1"), (1, "FOOD", dt.date(2025, 4, 1), D("5"), D("1"), D("9"), "v2"),
            (1, "FOOD", dt.date(2025, 5, 1), D("6"), D("1"), D("9"), "v2")]
    forecasts = spark.createDataFrame([(*r, dt.datetime(2025, 1, 1)) for r in rows], PAST_FORECASTS)
    got = {(r.category_code, r.month_start.month): (r.total_spend, r.predicted_spend, r.prediction_lower)
           for r in fs.upsert_predictions(facts, forecasts).collect()}
    assert got == {("FOOD", 2): (D("30"), None, None), ("FOOD", 3): (D("12.5"), D("20"), None), ("RENT", 4): (D("0"), D("7"), D("6")),
                   ("FOOD", 4): (D("0"), D("5"), D("1")), ("FOOD", 5): (D("0"), D("6"), D("1"))}
    (summary,) = fs.next_month_summary(facts, forecasts).collect()
    assert (summary.year_month, summary.predicted_total) == ("2025-04", D("12"))
    assert summary.by_category == {"FOOD": D("5"), "RENT": D("7")}


def test_training_key_follows_the_rows(spark):
    train = spark.createDataFrame([(1, 2.0), (2, 3.0)], "period int, label double")
    assert forecasting.training_key(train) == forecasting.training_key(train.orderBy("label", ascending=False))
    assert forecasting.training_key(train) != forecasting.training_key(train.withColumn("label", train.label + 1))


def test_approximate_reports_on_hand_counted_rows(spark):
    # Made-up facts: 100 expenses of 1 to 100 at four merchants, and one income.
    facts = spark.createDataFrame([(1, dt.date(2025, 9, 1 + i % 28), D(-i), 1, f"shop {i % 4}") for i in range(1, 101)]
                                  + [(1, dt.date(2025, 9, 2), D(900), 0, None)],
                                  "account_id long, transaction_date date, amount decimal(12,2), is_expense int, merchant_name string")
    (row,) = reports.approx_large_expense_threshold(facts).collect()
    assert row.n == 100 and 89 <= row.p90 <= 91
    (row,) = reports.approx_distinct_merchants(facts).collect()
    assert row.distinct_merchants == 4


def test_full_run_gives_each_account_its_digest(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setitem(forecast.GBT_PARAMS, "maxIter", 3)
    before = spark.read.parquet(f"{sf0001}/mart_facts.parquet").count()
    first = jobs.full_run_digest(spark, sf0001, scratch).collect()
    wh = Warehouse(spark, sf0001, scratch)
    facts = wh.read("mart_facts")
    assert sum(r.new_facts for r in first) == facts.count() - before > 0
    expected = {r.account_id: r for r in reports.summary_report(facts).collect()}
    for r in first:
        if r.account_id is not None:
            e = expected[r.account_id]
            assert (r.last_date, r.total_expenses, r.total_income, r.top_category) == (e.last_date, e.total_expenses, e.total_income, e.top_category)
        if r.predicted_total is not None:
            assert r.predicted_total == sum(r.predicted_by_category.values())
    assert any(r.predicted_total is not None for r in first)
    stages = wh.appended("run_stages").collect()
    assert {r.status for r in stages} == {"OK"} and {r.stage: r.rows for r in stages}["new_facts"] == facts.count() - before
    again = jobs.full_run_digest(spark, sf0001, scratch).collect()
    assert all(r.new_facts == 0 for r in again)
    assert sorted((str(r.account_id), r.total_expenses) for r in again) == sorted((str(r.account_id), r.total_expenses) for r in first)


def test_export_splits_long_tables_into_files_that_a_spreadsheet_holds(spark, scratch):
    write_csv(spark.range(100).coalesce(1), f"{scratch}/csv", rows_a_file=30)
    found = read_csv(spark, f"{scratch}/csv")
    assert sorted(int(r.id) for r in found.collect()) == list(range(100))
    assert len(found.inputFiles()) == 4
