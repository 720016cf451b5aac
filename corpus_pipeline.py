"""Turn raw documents into packed training sequences.

Each stage reads what the stage before it kept, written as Parquet in the shared folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm import boilerplate, fertility, mixing, near_duplicates, packing
from ledgerspark.llm.queries import PROSE_VOCABULARY, TRAINING_VOCABULARY
from ledgerspark.llm.tokens import vocabulary_path
from ledgerspark.session import run_folder
from ledgerspark.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose words or tokens are unlike their language's prose."""
    return fertility.keep_good(docs, vocabulary_path(PROSE_VOCABULARY))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten or more sources share, but for one copy."""
    return boilerplate.clean_documents(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8 or more."""
    return near_duplicates.keep_first(docs, percent=80)


def weighted_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources until all sources have their target weights.

    ``mix_slot`` and ``mix_pass`` give the order in which to read the mixture.
    """
    return mixing.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every span of every document in a training sequence, in the order of the mixture."""
    return packing.packed_documents(docs, vocabulary_path(TRAINING_VOCABULARY), ["mix_slot", "mix_pass"])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_quality),
    ("line deduplication", without_boilerplate),
    ("near-duplicate removal", one_of_each_group),
    ("source mixture", weighted_mixture),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed spans."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
