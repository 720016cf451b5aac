"""Categorization of transactions by prioritized pattern rules.

All operators here are narrow (no shuffle) except the distribution counts and
the per-description explanation, which aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.rules import FALLBACK, CategoryDim, RuleSet, expense_flag


def categorize(staged: DataFrame, rules: RuleSet, text_col: str = "raw_description") -> DataFrame:
    """Add ``category_code``: the first category in priority order with a pattern
    found anywhere in the text (case ignored); OTHER when none matches."""
    return staged.withColumn("category_code", rules.category(F.col(text_col)))


def categorize_transactions(staged: DataFrame, rules: RuleSet, dim: CategoryDim) -> DataFrame:
    """Category code, expense flag, label and colour per staged row.

    Label and colour are looked up in the (configuration-sized) dimension as
    literal maps, so no join is planned; codes it lacks take OTHER's values.
    """
    code = F.col("category_code")
    return (categorize(staged, rules)
            .withColumn("is_expense", expense_flag(code, F.col("amount")))
            .withColumn("category_label", dim.label(code))
            .withColumn("category_color", dim.color(code)))


def category_distribution(categorized: DataFrame) -> DataFrame:
    """Rows per account and category, with the account's number of categories
    and of uncategorized rows repeated on each of its rows."""
    counts = categorized.groupBy("account_id", "category_code").agg(F.count(F.lit(1)).alias("tx_count"))
    w = Window.partitionBy("account_id")
    return (counts
            .withColumn("n_categories", F.count(F.lit(1)).over(w))
            .withColumn("n_uncategorized", F.coalesce(F.sum(
                F.when(F.col("category_code") == FALLBACK, F.col("tx_count"))).over(w), F.lit(0)).cast("long")))


def unknown_merchants(categorized: DataFrame) -> DataFrame:
    """Rows the rules left as OTHER, most negative amount first."""
    return (categorized.filter(F.col("category_code") == FALLBACK)
            .select("raw_id", "account_id", "transaction_date", "raw_description", "amount", "merchant_raw")
            .orderBy(F.col("amount").asc_nulls_last(), "raw_id"))


def explain_categories(descriptions: DataFrame, rules: RuleSet, dim: CategoryDim,
                       text_col: str = "raw_description") -> DataFrame:
    """Per distinct description: winning category, its first matching pattern and
    the dimension's codes of higher priority that were tried before it.

    Distinct descriptions are found with one shuffle (partial aggregation first);
    the rule tests then run once per distinct text.
    """
    ordered = F.array(*[F.struct(F.lit(c).alias("code"), F.lit(p).alias("priority"))
                        for c, p in dim.codes_by_priority()])
    text = F.col(text_col)
    out = (descriptions.select(text_col).distinct()
           .withColumn("category_code", rules.category(text))
           .withColumn("matched_pattern", rules.matched_pattern(text, F.col("category_code")))
           .withColumn("_prio", rules.priority_of(F.col("category_code"))))
    tried = F.transform(
        F.filter(ordered, lambda s: F.col("matched_pattern").isNull() | (s["priority"] < F.col("_prio"))),
        lambda s: s["code"])
    return out.select(text.alias("raw_description"), "category_code", "matched_pattern",
                      tried.alias("tried"))
