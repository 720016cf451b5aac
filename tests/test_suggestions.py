"""Category suggestions learned from what the rules recognise, on made-up descriptions and stored rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import suggestions
from ledgerspark.plans import categorization
from ledgerspark.session import ensure_checkpoint_dir


def suggested(spark, rows):
    ensure_checkpoint_dir(spark)
    df = suggestions.with_held_out(spark.createDataFrame(rows, "raw_description string, rule_category string, transaction_date date"))
    df = df.withColumn("words", suggestions.description_words(F.col("raw_description")))
    model, categories = suggestions.fit_suggestions(df)
    found = suggestions.suggest(df.filter("rule_category = 'OTHER'"), model, categories).collect()
    return {r.raw_description: (r.suggested_category, r.confidence) for r in found}


def test_words_speak_for_categories(spark):
    old, new = dt.date(2026, 1, 1), dt.date(2026, 6, 1)
    rows = [("Fresh bread 12", "FOOD", old), ("BREAD and milk", "FOOD", old), ("Tram ticket", "TRAVEL", old), ("night tram 7", "TRAVEL", None),
            ("tram bread", "HELD", new)]
    asked = ["Brown BREAD", "brown bread", "TRAM stop", "12 345", "  ", "", None]
    found = suggested(spark, rows + [(text, "OTHER", new) for text in asked])
    assert [found[t][0] for t in asked] == ["FOOD", "FOOD", "TRAVEL", found["12 345"][0], None, None, None]
    assert found["12 345"][0] in ("FOOD", "TRAVEL") and found["Brown BREAD"] == found["brown bread"]
    assert all(0 <= c <= 1 for s, c in found.values() if s)


def test_one_category_or_none(spark):
    day = dt.date(2026, 1, 1)
    later = ("x", "OTHER", dt.date(2026, 6, 1))
    assert suggested(spark, [("bread", "FOOD", day), later]) == {"x": ("FOOD", 1.0)}
    assert suggested(spark, [later]) == {"x": (None, None)}


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_held_out_rows_are_told_right(spark, data_root, scratch, folder):
    found = categorization.suggest_categories(spark, f"{data_root}/{folder}", f"{scratch}/out")
    (quality,) = spark.read.parquet(f"{scratch}/out/accuracy").collect()
    assert quality.accuracy >= 0.95 and quality.held_out_rows > 0
    rules = categorization.categorize(spark, f"{data_root}/{folder}")
    assert found.filter("rule_category = 'OTHER'").count() == rules.filter("category_code = 'OTHER'").count()
