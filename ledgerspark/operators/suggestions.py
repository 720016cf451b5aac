"""Suggested categories for transactions that no rule recognises.

The rules label the transactions they do recognise; a naive Bayes model learns from the words
of these descriptions which category each word speaks for. It only counts, so one pass will do.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.rules import FALLBACK, fold

# Numbers that words are hashed to; ordinary ledgers use a few thousand words.
WORD_NUMBERS = 2**15
# Times that every word counts as seen in every category; with more, rare categories lose their own words.
SMOOTHING = 0.01
HELD_OUT_MONTHS = 3


def description_words(text: Column) -> Column:
    """The distinct words of a description without case; digits, such as those of references, are left out."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(fold(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), F.lit(0))))


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with the vector ``features`` that marks the words of each."""
    return HashingTF(numFeatures=WORD_NUMBERS, binary=True, inputCol="words", outputCol="features").transform(rows)


def with_held_out(rows: DataFrame) -> DataFrame:
    """Add ``held_out``: dated in the last three calendar months that the table reaches."""
    first = rows.select(F.add_months(F.trunc(F.max("transaction_date"), "month"), 1 - HELD_OUT_MONTHS)).scalar()
    return rows.withColumn("held_out", F.coalesce(F.col("transaction_date") >= first, F.lit(False)))


def fit_suggestions(rows: DataFrame) -> tuple[NaiveBayesModel | None, list[str]]:
    """The model and the categories it tells apart; without a recognised row to learn from, None and no category.

    ``rows`` has ``words``, ``rule_category`` and ``held_out``. Equal sets of words are
    counted first, so a merchant with a third of all rows is a few weighted rows.
    """
    known = (rows.filter(~F.col("held_out") & (F.col("rule_category") != FALLBACK)).groupBy("words", "rule_category")
             .agg(F.count(F.lit(1)).cast("double").alias("weight"))).checkpoint()
    categories = sorted(r[0] for r in known.select("rule_category").distinct().collect())
    if not categories:
        return None, []
    label = F.array_position(F.array(*map(F.lit, categories)), F.col("rule_category")) - 1
    learner = NaiveBayes(smoothing=SMOOTHING, weightCol="weight")
    return learner.fit(numbered(known.withColumn("label", label.cast("double")))), categories


def suggest(rows: DataFrame, model: NaiveBayesModel | None, categories: list[str]) -> DataFrame:
    """Add ``suggested_category`` and its probability ``confidence``; both null for blank descriptions or without a model."""
    if model is None:
        return rows.withColumns({"suggested_category": F.lit(None).cast("string"), "confidence": F.lit(None).cast("double")})
    told = F.coalesce(F.col("raw_description").rlike(r"\S"), F.lit(False))
    best = F.element_at(F.array(*map(F.lit, categories)), F.col("prediction").cast("int") + 1)
    scored = model.transform(numbered(rows))
    return (scored.withColumns({"suggested_category": F.when(told, best),
                                "confidence": F.when(told, F.array_max(vector_to_array("probability")))})
            .drop("features", "rawPrediction", "probability", "prediction"))


def held_out_accuracy(suggested: DataFrame, categories: list[str]) -> DataFrame:
    """One row: held-out rows of learned categories, and the share whose suggestion is what the rules say."""
    right = F.coalesce(F.col("suggested_category") == F.col("rule_category"), F.lit(False))
    return (suggested.filter(F.col("held_out") & F.col("rule_category").isin(categories))
            .agg(F.count(F.lit(1)).alias("held_out_rows"), F.avg(right.cast("double")).alias("accuracy")))
