"""The corpus operators applied to the stored tables, one function per query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import (boilerplate, fertility, fill_in_middle, language, licenses, mixing, near_duplicates,
                             neighbours, packing, pseudonyms, token_trees, warc)
from ledgerspark.llm.tokens import vocabulary_path
from ledgerspark.session import run_folder
from ledgerspark.sources.tables import read_table

PROSE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TRAINING_VOCABULARY = "byte_bpe_50k.tiktoken"
# Session setting with the secret behind the pseudonyms; set your own before sharing results.
KEY_SETTING = "spark.ledgerspark.pseudonym.key"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal numbers, addresses and dates replaced by linked pseudonyms."""
    return pseudonyms.pseudonymize(documents(spark, data_dir), spark.conf.get(KEY_SETTING, "ledgerspark"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    return boilerplate.remove_boilerplate(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from machines trained on four fifths of the labelled ones."""
    docs = documents(spark, data_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    model = language.train(docs.filter(~F.col("held_out")).select("text", "lang", F.col("doc_id").alias("key")))
    return language.identify(docs, model, ["doc_id", "held_out"])


def token_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document before and after its repeated lines are deleted."""
    return token_trees.count_edited(documents(spark, data_dir), token_trees.repeated_lines, vocabulary_path(TRAINING_VOCABULARY))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives in the shared folder, then read every record back."""
    path = run_folder(spark, "page-archives")
    warc.write_pages(read_table(spark, data_dir, "pages"), path)
    return warc.page_records(spark, path)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every span of every document in training sequences of 2,048 tokens."""
    packed = packing.packed_documents(documents(spark, data_dir), vocabulary_path(TRAINING_VOCABULARY))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents interleaved by source, with small sources lifted."""
    return mixing.mix(documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding by inner product."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document and whether it is the one to keep."""
    return near_duplicates.near_duplicates(documents(spark, data_dir), percent=85)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts, token measures and the verdict for every document."""
    return fertility.verdicts(documents(spark, data_dir), vocabulary_path(PROSE_VOCABULARY)).drop("text_hash")


def middles_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document's fill-in-the-middle text was made, with digests of it and of the text restored from it."""
    out = fill_in_middle.transform(documents(spark, data_dir))

    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                      digest(fill_in_middle.restore(F.col("output"), F.col("form"))).alias("restored_sha256"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return licenses.scan(documents(spark, data_dir))
