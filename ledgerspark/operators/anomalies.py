"""Unusual expenses by an Isolation Forest.

The trees are grown on small random draws, so growing them takes the same time at any
data size; every expense is then scored where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREES, TREE_FACTS, DEPTH = 100, 256, 8
FEATURES = ["size", "ratio", "weekday"]


def expected_path(n: np.ndarray) -> np.ndarray:
    """Mean depth at which a search among ``n`` unsplit facts ends."""
    n = np.asarray(n, np.float64)
    harmonic = np.log(np.maximum(n - 1, 1)) + np.euler_gamma
    return np.where(n > 2, 2 * harmonic - 2 * (n - 1) / np.maximum(n, 1), np.where(n == 2, 1.0, 0.0))


def grow(facts: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One tree as a heap (children of ``i`` at ``2i+1`` and ``2i+2``): split feature (-1 for a leaf), cut, path length."""
    nodes = 2 ** (DEPTH + 1) - 1
    feature, cut, path = np.full(nodes, -1), np.zeros(nodes), np.zeros(nodes)
    waiting = [(0, 0, facts)]
    while waiting:
        i, depth, own = waiting.pop()
        low, high = own.min(axis=0), own.max(axis=0)
        varied = np.flatnonzero(low < high)
        if depth == DEPTH or not len(varied):
            path[i] = depth + expected_path(len(own))
            continue
        feature[i] = f = rng.choice(varied)
        cut[i] = rng.uniform(low[f], high[f])
        left = own[:, f] <= cut[i]
        waiting += [(2 * i + 1, depth + 1, own[left]), (2 * i + 2, depth + 1, own[~left])]
    return feature, cut, path


def expense_features(facts: DataFrame) -> DataFrame:
    """Expense facts with their size, its ratio to the account's mean in the category, and the weekday."""
    size = F.abs("amount").cast("double")
    expenses = facts.filter("is_expense = 1").select("raw_id", "account_id", "transaction_date", "category_code", "amount",
                                                     size.alias("size"), F.weekday("transaction_date").alias("weekday"))
    means = expenses.groupBy(F.col("account_id").alias("_account"), F.col("category_code").alias("_code")).agg(
        F.avg("size").alias("_mean"))
    return (expenses.join(means, F.col("account_id").eqNullSafe(F.col("_account"))
                          & F.col("category_code").eqNullSafe(F.col("_code")))
            .withColumn("ratio", F.when(F.col("_mean") == 0, 1.0).otherwise(F.col("size") / F.col("_mean")))
            .drop("_account", "_code", "_mean"))


def unusual_expenses(facts: DataFrame, seed: int = 42) -> DataFrame:
    """Every expense with ``anomaly_score``: near 1 if few random cuts isolate it, 0.5 or less if it is ordinary.

    The draws of all trees come from the ``TREES * TREE_FACTS`` expenses with the
    smallest seeded hash, a uniform sample. No expenses give no rows; a lone one scores 0.5.
    """
    found = expense_features(facts)
    drawn = found.orderBy(F.xxhash64(F.lit(seed), "raw_id"), "raw_id").select(*FEATURES).limit(TREES * TREE_FACTS)
    pool = np.array(drawn.collect(), np.float64).reshape(-1, len(FEATURES))
    size = min(TREE_FACTS, len(pool))
    rng = np.random.default_rng(seed)
    forest = [grow(pool[rng.choice(len(pool), size, replace=False)], rng) for _ in range(TREES)] if size > 1 else []

    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            x = np.column_stack(columns).astype(np.float64)
            rows, total = np.arange(len(x)), np.zeros(len(x))
            for feature, cut, path in forest:
                at = np.zeros(len(x), np.int64)
                for _ in range(DEPTH):
                    f = feature[at]
                    at = np.where(f < 0, at, 2 * at + 1 + (x[rows, f] > cut[at]))
                total += path[at]
            yield pd.Series(2 ** (-total / TREES / expected_path(size)) if forest else np.full(len(x), 0.5))

    return found.select("raw_id", "account_id", "transaction_date", "category_code", "amount",
                        F.pandas_udf(score, "double")(*FEATURES).alias("anomaly_score"))
