"""Streams equal their batch counterparts, across restarts and any batching."""

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerspark.functions.rules import CategoryDim, RuleSet
from ledgerspark.plans.ingest import ingest_files
from ledgerspark.plans.streams import table_stream
from ledgerspark.plans.warehouse import Warehouse
from ledgerspark.sources.landing import read_landing, stream_landing
from ledgerspark.streaming import daily
from ledgerspark.streaming.statements import run_until_done, start_statement_ingest

from pyspark.sql import Row


def _statement(account: str, day: int, amounts: list[str]) -> bytes:
    # made-up statement for the test
    lines = ["Transaction list", f"Account: {account}", "Transaction date Description Amount Balance"]
    bal = 1000.0
    for i, a in enumerate(amounts):
        bal += float(a.replace(",", ".").replace(" ", ""))
        b = f"{bal:,.2f}".replace(",", " ").replace(".", ",")
        lines.append(f"{day} Mar 2026 Zakup BLIK SHOP{i} ref:{i} {a} PLN {b} PLN")
    return ("\n".join(lines) + "\n").encode()


def _landing(folder):
    files = {
        "acc1/s1.pdf": _statement("11 1111", 1, ["-1,00", "-2,00"]),
        "acc1/s2.PDF": _statement("11 1111", 2, ["-3,00"]),
        "acc1/copy.pdf": _statement("11 1111", 1, ["-1,00", "-2,00"]),  # same bytes as s1.pdf
        "acc2/s3.pdf": _statement("22 2222", 3, ["-4,00", "5,00"]),
        "acc2/notes.txt": b"not a statement",
        "acc2/broken.pdf": b"\xff\xfe",  # made-up unreadable file
    }
    for i, (name, content) in enumerate(sorted(files.items())):
        p = os.path.join(folder, name)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "wb") as fh:
            fh.write(content)
        t = dt.datetime(2026, 4, 1, 12, i).timestamp()
        os.utime(p, (t, t))


def _config(spark):
    rules = RuleSet.from_rows([Row(category_code="TRANSFER", priority=1, rule_no=1, pattern="blik")])
    dim = CategoryDim([{"category_id": 1, "category_code": "TRANSFER", "category_label": "T", "category_color": "#000",
                        "is_expense": 0, "priority": 1}])
    accounts = spark.createDataFrame([(1, "111111"), (2, "222222")], "account_id long, account_number string")
    return rules, dim, accounts


def _empty_warehouse(spark, root):
    from ledgerspark.schemas import TABLES
    for name in ("load_log", "staged_rows", "mart_facts"):
        spark.createDataFrame([], TABLES[name]).write.parquet(f"{root}/seed/{name}.parquet")
    return Warehouse(spark, f"{root}/seed", f"{root}/wh")


KEY = ["load_id", "line_no", "account_id", "transaction_date", "raw_description", "amount", "balance", "currency"]


def test_stream_equals_batch_across_restart(spark, scratch):
    _landing(f"{scratch}/landing")
    rules, dim, accounts = _config(spark)
    batch_wh = _empty_warehouse(spark, f"{scratch}/b")
    ingest_files(batch_wh, read_landing(spark, f"{scratch}/landing/*"), "batch-0", rules, dim, accounts)
    batch_rows = sorted(tuple(r) for r in batch_wh.read("staged_rows").select(*KEY).collect())
    assert len(batch_rows) == 5

    wh = _empty_warehouse(spark, f"{scratch}/s")
    for _ in range(2):  # second start resumes from the checkpoint and adds nothing
        q = start_statement_ingest(stream_landing(spark, f"{scratch}/landing/*", max_files_per_trigger=1),
                                   wh, f"{scratch}/ckpt", rules, dim, accounts)
        run_until_done(q)
    stream_rows = sorted(tuple(r) for r in wh.read("staged_rows").select(*KEY).collect())
    assert stream_rows == batch_rows
    audit = wh.read("load_log").collect()
    assert sorted(r.status for r in audit) == ["FAILED", "SUCCESS", "SUCCESS", "SUCCESS"]
    assert wh.read("mart_facts").count() == 5


def test_daily_totals_stream_equals_batch(spark, scratch):
    rows = [(1, 1, dt.date(2026, 1, 1), D("-5.00"), 1), (2, 1, dt.date(2026, 1, 1), D("7.00"), 0),
            (3, 1, dt.date(2025, 6, 1), D("-1.00"), 1), (4, 2, dt.date(2026, 1, 2), D("-2.50"), 1)]
    schema = "raw_id long, account_id long, transaction_date date, amount decimal(12,2), is_expense int"
    src = f"{scratch}/facts"
    for i, r in enumerate(rows):  # one file per fact: late facts arrive in later batches
        spark.createDataFrame([r], schema).write.mode("append").parquet(src)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    q = daily.start_daily_totals(stream, f"{scratch}/daily", f"{scratch}/ckpt")
    run_until_done(q)
    got = sorted(tuple(r) for r in daily.read_daily_totals(spark, f"{scratch}/daily").select(
        "account_id", "spend_date", "total_expenses", "total_income", "net_flow", "transaction_count").collect())
    want = sorted(tuple(r) for r in daily.daily_totals(spark.read.parquet(src)).collect())
    assert got == want


def test_daily_totals_keep_a_batch_in_few_files(spark, scratch):
    days = [(a, dt.date(2020 + m // 12, m % 12 + 1, 1), D("-5.00"), 1) for a in range(20) for m in range(36)]
    schema = "account_id long, transaction_date date, amount decimal(12,2), is_expense int"
    spark.createDataFrame(days, schema).write.parquet(f"{scratch}/facts")
    run_until_done(daily.start_daily_totals(spark.readStream.schema(schema).parquet(f"{scratch}/facts"),
                                            f"{scratch}/daily", f"{scratch}/ckpt"))
    assert daily.read_daily_totals(spark, f"{scratch}/daily").count() == 720
    assert len(spark.read.parquet(f"{scratch}/daily").inputFiles()) <= 8


def test_table_stream_batches_follow_size_not_files(spark, scratch):
    spark.range(600).repartition(6).write.parquet(f"{scratch}/numbers.parquet")

    def batches(**options):
        stream = table_stream(spark, scratch, "numbers", "id long", **options)
        q = stream.writeStream.format("noop").trigger(availableNow=True).start()
        run_until_done(q)
        return len([p for p in q.recentProgress if p["numInputRows"]])

    assert batches() == 1
    assert batches(batch_bytes=1) == 6
