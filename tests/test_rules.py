"""Categorization semantics on a small rule table built here."""

import re

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from ledgerspark.functions.rules import CategoryDim, RuleSet, literal_of
from ledgerspark.operators.categorize import categorize, categorize_transactions, explain_categories

RULES = [("INCOME", 1, 1, "wynagrodz"), ("INCOME", 1, 2, "zwrot z podatku"),
         ("RENT", 2, 1, "^rent$"), ("RENT", 2, 2, " rent "),
         ("GROCERIES", 5, 1, "żabolek"), ("GROCERIES", 5, 2, "groszek"), ("GROCERIES", 5, 3, "groszek"),
         ("DINING", 6, 1, "bar"), ("BEAUTY", 8, 1, "barber"),
         ("ELECTRONICS", 10, 1, "elektro.?net"), ("HOTEL_TRAVEL", 13, 1, "noclegowo\\.example"),
         ("TRANSFER", 14, 1, "blik")]
DIM = [(1, "GROCERIES", "Groceries", "#111111", 1, 5), (2, "DINING", "Eating out", "#222222", 1, 6),
       (5, "BEAUTY", "Care", "#333333", 1, 8), (9, "RENT", "Housing", "#444444", 1, 2),
       (10, "ELECTRONICS", "Devices", "#555555", 1, 10), (11, "HOTEL_TRAVEL", "Trips", "#666666", 1, 13),
       (13, "TRANSFER", "Transfers", "#777777", 0, 14), (14, "INCOME", "Income", "#888888", 0, 1),
       (15, "OTHER", "Other", "#999999", 1, 15)]


@pytest.fixture(scope="module")
def rules():
    return RuleSet.from_rows([Row(category_code=c, priority=p, rule_no=n, pattern=t) for c, p, n, t in RULES])


@pytest.fixture(scope="module")
def dim(spark):
    return CategoryDim.from_table(spark.createDataFrame(DIM, "category_id int, category_code string, "
                                  "category_label string, category_color string, is_expense int, priority int"))


CASES = [
    ("Wynagrodz. za 03/2026", "INCOME"), ("ZWROT Z PODATKU PIT", "INCOME"),
    ("rent", "RENT"), ("Rent", "RENT"), ("rental car", "OTHER"), ("monthly rent payment", "RENT"),
    ("ŻABOLEK Z12 KRAKOW", "GROCERIES"), ("Żabolek z12", "GROCERIES"),
    ("BARBER STUDIO", "DINING"),  # 'bar' has the higher priority and matches inside 'barber'
    ("ELEKTRO-NET LUBLIN", "ELECTRONICS"), ("ELEKTRONET", "ELECTRONICS"),
    ("NOCLEGOWO.EXAMPLE", "HOTEL_TRAVEL"), ("NOCLEGOWOXEXAMPLE", "OTHER"),
    ("Zakup BLIK AUKCJE24", "TRANSFER"), ("QQQ 9999", "OTHER"), ("", "OTHER"), ("   ", "OTHER"), (None, "OTHER"),
]


def test_categorize(spark, rules):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "raw_id long, raw_description string")
    got = {r.raw_id: r.category_code for r in categorize(df, rules).collect()}
    assert [got[i] for i in range(len(CASES))] == [c for _, c in CASES]


def test_case_of_description_does_not_matter(spark, rules):
    texts = [t for t, _ in CASES if t]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(100 + i, t.swapcase()) for i, t in
                               enumerate(texts)], "raw_id long, raw_description string")
    got = {r.raw_id: r.category_code for r in categorize(df, rules).collect()}
    assert all(got[i] == got[100 + i] for i in range(len(texts)))


def test_literals():
    assert literal_of("groszek") == "groszek"
    assert literal_of("noclegowo\\.example") == "noclegowo.example"
    assert literal_of("^rent$") is None and literal_of("elektro.?net") is None and literal_of("a\\sb") is None


def test_expense_flag_label_and_fallback(spark, rules, dim):
    df = spark.createDataFrame([(1, "groszek", -5.0), (2, "wynagrodz", 100.0), (3, "blik", -3.0), (4, "xyz", None),
                                (5, "groszek", 0.0)], "raw_id long, raw_description string, amount double")
    got = {r.raw_id: r for r in categorize_transactions(df, rules, dim).collect()}
    assert (got[1].is_expense, got[1].category_label) == (1, "Groceries")
    assert got[2].is_expense == 0 and got[3].is_expense == 0  # outgoing transfers are not expenses
    assert got[4].is_expense == 0 and got[4].category_label == "Other"
    assert got[5].is_expense == 0


def test_explain(spark, rules, dim):
    df = spark.createDataFrame([("BARBER",), ("BARBER",), ("nothing",), ("groszek groszek",)], "raw_description string")
    got = {r.raw_description: r for r in explain_categories(df, rules, dim).collect()}
    assert len(got) == 3
    assert got["BARBER"].category_code == "DINING" and got["BARBER"].matched_pattern == "bar"
    assert got["BARBER"].tried == ["INCOME", "RENT", "GROCERIES"]
    assert got["nothing"].matched_pattern is None and got["nothing"].tried[-1] == "OTHER"
    assert len(got["nothing"].tried) == len(DIM)
    assert got["groszek groszek"].matched_pattern == "groszek"


def test_case_is_ignored_letter_by_letter(spark):
    rules = RuleSet.from_rows([Row(category_code=c, priority=i, rule_no=1, pattern=p) for i, (c, p) in enumerate(
        [("GREEK", "οδος"), ("TURKISH", "istanbul"), ("LONG_S", "Haus"), ("SPACE", r"\s"), ("REGEX", "ΣΑ.?Σ$")])])
    texts = {"ΟΔΟΣ": "GREEK", "ΟΔΟΣΑ": "GREEK", "οδοσ 5": "GREEK", "İSTANBUL": "TURKISH", "ıstanbul": "TURKISH",
             "hauſ": "LONG_S", " \t": "OTHER", "\u2003": "OTHER", "a b": "SPACE", "σας": "REGEX"}
    df = spark.createDataFrame(list(enumerate(texts)), "raw_id long, raw_description string")
    got = {r.raw_id: r.category_code for r in categorize(df, rules).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_twenty_thousand_rules(spark, monkeypatch):
    """Rules and texts are made up; the index must agree with one test for each rule."""
    import random
    from ledgerspark.functions import rules as rules_module
    rng = random.Random(5)

    def word(n):
        return "".join(rng.choices("abcdeżóI .", k=n)).strip() or "a"

    rows = [Row(category_code=f"C{i % 40}", priority=i % 40, rule_no=i, pattern=re.escape(word(rng.randint(4, 9)))) for i in range(20_000 - 2)]
    rows += [Row(category_code="C7", priority=7, rule_no=-1, pattern="^a+b"), Row(category_code="C3", priority=3, rule_no=9, pattern="[xy]\\d")]
    texts = [None, "", "  ", "AAB", "X1", *(word(rng.randint(3, 60)) for _ in range(300))]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    many = RuleSet.from_rows(rows)
    got = frame.select("text", many.category(F.col("text")).alias("c"), many.matched_pattern(F.col("text"), F.lit("")).alias("p")).collect()
    lowered = [(c.code, p, rules_module.literal_of(p)) for c in many.categories for p in c.patterns]
    for r in got:
        plain = (r.text or "").lower()
        first = next(((c, p) for c, p, w in lowered if plain.strip() and (w in plain if w else re.search(p, plain))), ("OTHER", None))
        assert (r.c, r.p) == first
    few = RuleSet.from_rows(rows[:300] + rows[-2:])
    expected = frame.select(few.category(F.col("text"))).collect()
    monkeypatch.setattr(rules_module, "MANY_WORDS", 1)
    assert frame.select(few.category(F.col("text"))).collect() == expected
