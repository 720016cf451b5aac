"""Categorization queries over staged transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.rules import FALLBACK
from ledgerspark.operators import categorize as op
from ledgerspark.operators import suggestions
from ledgerspark.plans.common import dim, rules, staged
from ledgerspark.session import ensure_checkpoint_dir, run_folder


def categorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category code of every staged row."""
    return op.categorize(staged(spark, data_dir), rules(spark, data_dir)).select("raw_id", "category_code")


def categorize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, expense flag, label and colour of every staged row."""
    return op.categorize_transactions(staged(spark, data_dir), rules(spark, data_dir), dim(spark, data_dir)).select(
        "raw_id", "category_code", "is_expense", "category_label", "category_color")


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How categorization came out per account."""
    return op.category_distribution(op.categorize(staged(spark, data_dir), rules(spark, data_dir)))


def unknown_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows no rule matched, for writing new rules."""
    return op.unknown_merchants(op.categorize(staged(spark, data_dir), rules(spark, data_dir)))


def explain_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each distinct description got its category."""
    return op.explain_categories(staged(spark, data_dir), rules(spark, data_dir), dim(spark, data_dir))


def suggest_categories(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Suggest a category for every row that the rules leave as OTHER, learned from the rows that they recognise.

    The last three months are held out and get a suggestion too. Below ``root`` the ``model``
    is saved with its ``accuracy`` on them and the ``suggestions``; staged rows and facts stay as they are.
    """
    ensure_checkpoint_dir(spark)
    root = root or run_folder(spark, "suggest_categories")
    found = op.categorize(staged(spark, data_dir), rules(spark, data_dir)).withColumnRenamed("category_code", "rule_category")
    rows = suggestions.with_held_out(found).select(
        "raw_id", "raw_description", "rule_category", "held_out", suggestions.description_words(found["raw_description"]).alias("words"))
    model, categories = suggestions.fit_suggestions(rows)
    asked = rows.filter(F.col("held_out") | (F.col("rule_category") == FALLBACK))
    (suggestions.suggest(asked, model, categories)
     .select("raw_id", "rule_category", "suggested_category", "confidence", "held_out").write.parquet(f"{root}/suggestions"))
    stored = spark.read.parquet(f"{root}/suggestions")
    if model is not None:
        model.write().save(f"{root}/model")
        suggestions.held_out_accuracy(stored, categories).withColumn("categories", F.lit(categories)).write.parquet(f"{root}/accuracy")
    return stored.drop("held_out")


# ---------------------------------------------------------------- reference SQL

# Winning rule per staged row: the smallest priority among matching patterns.
_WINNER = """
SELECT s.raw_id, coalesce(min_by(r.category_code, (r.priority, r.category_code)), 'OTHER') AS category_code
FROM staged_rows s LEFT JOIN category_rules r ON regexp_matches(s.raw_description, '(?i)' || r.pattern)
GROUP BY s.raw_id
"""

CATEGORIZE_SQL = _WINNER

CATEGORIZE_TRANSACTIONS_SQL = f"""
WITH w AS ({_WINNER}), o AS (SELECT category_label, category_color FROM category_dim WHERE category_code = 'OTHER')
SELECT w.raw_id, w.category_code,
       CASE WHEN w.category_code NOT IN ('INCOME', 'TRANSFER') AND s.amount < 0 THEN 1 ELSE 0 END AS is_expense,
       coalesce(d.category_label, o.category_label) AS category_label,
       coalesce(d.category_color, o.category_color) AS category_color
FROM w JOIN staged_rows s ON s.raw_id = w.raw_id LEFT JOIN category_dim d ON d.category_code = w.category_code, o
"""

CATEGORY_DISTRIBUTION_SQL = f"""
WITH w AS ({_WINNER}),
c AS (SELECT s.account_id, w.category_code, count(*) AS tx_count FROM w JOIN staged_rows s ON s.raw_id = w.raw_id GROUP BY 1, 2)
SELECT account_id, category_code, tx_count, count(*) OVER (PARTITION BY account_id) AS n_categories,
       CAST(coalesce(sum(CASE WHEN category_code = 'OTHER' THEN tx_count END) OVER (PARTITION BY account_id), 0) AS BIGINT) AS n_uncategorized
FROM c
"""

UNKNOWN_MERCHANTS_SQL = f"""
WITH w AS ({_WINNER})
SELECT s.raw_id, s.account_id, s.transaction_date, s.raw_description, s.amount, s.merchant_raw
FROM w JOIN staged_rows s ON s.raw_id = w.raw_id WHERE w.category_code = 'OTHER'
"""

EXPLAIN_CATEGORIES_SQL = """
WITH d AS (SELECT DISTINCT raw_description FROM staged_rows),
m AS (SELECT d.raw_description, r.category_code, r.priority, r.rule_no, r.pattern
      FROM d JOIN category_rules r ON regexp_matches(d.raw_description, '(?i)' || r.pattern)),
w AS (SELECT raw_description, min_by(category_code, (priority, category_code)) AS code, min(priority) AS prio FROM m GROUP BY 1),
p AS (SELECT m.raw_description, min_by(m.pattern, m.rule_no) AS pattern
      FROM m JOIN w ON m.raw_description = w.raw_description AND m.category_code = w.code GROUP BY 1),
codes AS (SELECT category_code, priority, category_code = 'OTHER' AS last FROM category_dim)
SELECT d.raw_description, coalesce(w.code, 'OTHER') AS category_code, p.pattern AS matched_pattern,
       coalesce((SELECT list(c.category_code ORDER BY c.last, c.priority, c.category_code) FROM codes c
                 WHERE w.code IS NULL OR c.priority < w.prio), []) AS tried
FROM d LEFT JOIN w ON d.raw_description = w.raw_description LEFT JOIN p ON d.raw_description = p.raw_description
"""
