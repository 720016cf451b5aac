"""Shared loading helpers for the query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.rules import CategoryDim, RuleSet
from ledgerspark.sources.tables import read_table


def facts(spark: SparkSession, data_dir: str, exclude_transfers: bool = False) -> DataFrame:
    """All facts; transfers between accounts are neither income nor expense and can be left out."""
    found = read_table(spark, data_dir, "mart_facts")
    return found.filter(~F.col("category_code").eqNullSafe("TRANSFER")) if exclude_transfers else found


# Stands for a missing account where rows are joined or grouped in pandas, which would lose a null.
NO_ACCOUNT = -2**63


def known_account(rows: DataFrame) -> DataFrame:
    """``rows`` with all those without an account as one account; :func:`as_stored` undoes it."""
    return rows.withColumn("account_id", F.coalesce("account_id", F.lit(NO_ACCOUNT)))


def as_stored(rows: DataFrame) -> DataFrame:
    return rows.withColumn("account_id", F.nullif("account_id", F.lit(NO_ACCOUNT)))


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_rows")


def rules(spark: SparkSession, data_dir: str) -> RuleSet:
    return RuleSet.from_table(read_table(spark, data_dir, "category_rules"))


def dim(spark: SparkSession, data_dir: str) -> CategoryDim:
    return CategoryDim.from_table(read_table(spark, data_dir, "category_dim"))
