"""Statement parsing on statements written here (all text made up for the test)."""

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.functions.text import merchant_and_city, reference_number, transaction_type
from ledgerspark.plans.ingest import parse_batch

# Made-up statement following the documented layout: a continuation across a
# page break, a credit with its own continuation, an overdraft and an
# impossible date.
STATEMENT = """Transaction list
Account: 00 1111 2222 3333
Transaction date Description Amount Balance
1 Apr 2026 Zakup BLIK UNICARD ref:1001 -6,00 PLN 994,00 PLN
Page 1 of 2
Booking date SMART CITY
3 Apr 2026 Wynagrodzenie 2 500,00 PLN 3 494,00 PLN
Booking date za marzec
3 Apr 2026 Przelew czynsz -3 600,00 PLN -106,00 PLN
31 Apr 2026 QQQ -1,00 PLN -107,00 PLN
2 Mai 2026 QQQ -1,00 PLN -108,00 PLN
Document on: 1 May 2026
"""

# Made-up statement where a description ends in a number: only the balance
# chain tells '27 378,20' apart from '27' + '378,20'.
AMBIGUOUS = """Transaction list
Account: 00 1111 2222 4444
1 Dec 2026 Zakup BLIK TAXIGO ref:1 -10,00 PLN 1 000,00 PLN
2 Dec 2026 Przelew przychodzacy rozliczenie 27 378,20 PLN 1 378,20 PLN
3 Dec 2026 Przelew przychodzacy rozliczenie 5 27 378,20 PLN 28 756,40 PLN
"""

SCHEMA = "path string, modification_time timestamp, length long, content binary"
TS = dt.datetime(2026, 5, 2)


def _docs(spark, files):
    return spark.createDataFrame([(p, TS, len(b), bytearray(b)) for p, b in files], SCHEMA)


def test_parse_reference_statement(spark):
    raw = STATEMENT.encode()
    docs = _docs(spark, [("/in/a.pdf", raw), ("/in/b.PDF", raw), ("/in/c.txt", raw), ("/in/bad.pdf", b"\xff\xfe\x00")])
    log = spark.createDataFrame([], "load_id string, status string")
    accounts = spark.createDataFrame([(7, "00 1111 2222 3333")], "account_id long, account_number string")
    chosen, parsed, rejects, audit = parse_batch(docs, log, accounts)
    rows = sorted(parsed.collect(), key=lambda r: r.line_no)
    h = hashlib.sha256(raw).hexdigest()
    assert [r.raw_description for r in rows] == ["Zakup BLIK UNICARD ref:1001 SMART CITY",
                                                 "Wynagrodzenie za marzec", "Przelew czynsz"]
    assert [r.amount for r in rows] == [Decimal("-6.00"), Decimal("2500.00"), Decimal("-3600.00")]
    assert [r.balance for r in rows] == [Decimal("994.00"), Decimal("3494.00"), Decimal("-106.00")]
    assert {r.load_id for r in rows} == {h} and {r.account_id for r in rows} == {7}
    assert [r.line_no for r in rows] == [1, 2, 3]
    assert sorted((r.line_no, r.reason) for r in rejects.collect()) == [(10, "bad_date"), (11, "bad_month")]
    a = {r.load_id: r for r in audit.collect()}
    assert a[h].status == "PARTIAL" and a[h].transactions_parsed == 3 and a[h].rejected == 2
    assert a[h].account_number == "00111122223333" and a[h].file_name == "a.pdf"
    bad = [r for k, r in a.items() if k != h]
    assert len(bad) == 1 and bad[0].status == "FAILED"


def test_already_loaded_and_failed_loads(spark):
    raw = STATEMENT.encode()
    h = hashlib.sha256(raw).hexdigest()
    docs = _docs(spark, [("/in/a.pdf", raw)])
    accounts = spark.createDataFrame([], "account_id long, account_number string")
    done = spark.createDataFrame([(h, "SUCCESS")], "load_id string, status string")
    assert parse_batch(docs, done, accounts)[1].count() == 0
    failed = spark.createDataFrame([(h, "FAILED")], "load_id string, status string")
    assert parse_batch(docs, failed, accounts)[1].count() == 3


def test_string_functions(spark):
    rows = [("Zakup BLIK KSIEGARNIA POD LIPA ref:7450",), ("DOP. VISA 5200******0007 PŁATNOŚĆ KARTĄ 14.20 PLN "
            "PIEKARNIA 3 Gdynia",), ("Wynagrodz. za 04/2026",), ("Opłata za prowadzenie konta",),
            ("Transfer to the phone",), ("DOP. VISA 1 PŁATNOŚĆ KARTĄ 1.00 PLN SOLO",), ("",), (None,)]
    df = spark.createDataFrame(rows, "d string")
    m, c = merchant_and_city(F.col("d"))
    got = df.select(transaction_type(F.col("d")).alias("t"), reference_number(F.col("d")).alias("r"),
                    m.alias("m"), c.alias("c")).collect()
    assert [g.t for g in got] == ["BLIK", "CARD_PAYMENT", "TRANSFER_IN", "BANK_FEE", "TRANSFER_OUT", "CARD_PAYMENT",
                                  "UNKNOWN", "UNKNOWN"]
    assert got[0].r == "7450" and got[0].m == "KSIEGARNIA POD LIPA" and got[0].c is None
    assert (got[1].m, got[1].c) == ("PIEKARNIA 3", "Gdynia")
    assert (got[5].m, got[5].c) == ("SOLO", None)
    assert (got[6].m, got[6].c) == (None, None) and (got[7].m, got[7].c) == (None, None)


def statement(account: str | None, lines: list[str]) -> bytes:
    """Text of a made-up statement."""
    head = ["Transaction list", *([f"Account: {account}"] if account else [])]
    return "\n".join([*head, *lines, "Document on: 9 Sep 2025", ""]).encode()


def test_ingestion_keeps_files_without_account_long_texts_and_unique_ids(spark, sf0001, scratch):
    from ledgerspark.plans.common import dim, rules
    from ledgerspark.plans.ingest import ingest_files
    from ledgerspark.plans.warehouse import Warehouse
    from ledgerspark.sources.tables import read_table

    long_text = "sklep " + "x" * 70_000
    files = [("/l/a.pdf", statement(None, ["1 Sep 2025 kawa -5,00 PLN 95,00 PLN", "2 Sep 2025 bilet -4,00 PLN 91,00 PLN"])),
             ("/l/b.pdf", statement("1" * 26, [f"3 Sep 2025 {long_text} -1,00 PLN 90,00 PLN"]))]
    docs = spark.createDataFrame([(p, dt.datetime(2025, 9, 9), len(c), bytearray(c)) for p, c in files],
                                 "path string, modification_time timestamp, length bigint, content binary")
    wh = Warehouse(spark, sf0001, scratch)
    last = read_table(spark, sf0001, "staged_rows").agg(F.max("raw_id")).first()[0]
    for _ in range(2):  # a retry of the same part gives the same rows
        staged = ingest_files(wh, docs, "one", rules(spark, sf0001), dim(spark, sf0001), read_table(spark, sf0001, "accounts"))
        rows = staged.collect()
        assert len({r.raw_id for r in rows}) == len(rows) == 3 and min(r.raw_id for r in rows) > last
        assert long_text in {r.raw_description for r in rows}
        assert wh.appended_rows("mart_facts").count() >= 3
    log = {r.file_name: r for r in wh.appended_rows("load_log").collect()}
    assert log["a.pdf"].account_number is None and log["a.pdf"].transactions_parsed == 2
