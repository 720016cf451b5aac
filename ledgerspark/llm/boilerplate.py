"""Remove lines that many sites share.

How many distinct sites hold a line is estimated by HyperLogLog sketches, one for each
line hash, that merge as the rows are aggregated. Only lines whose estimate lies near
the threshold get an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE = ["line_a", "line_b"]
# log2 of a sketch's registers, and the relative error that the estimate stays within (over 4 standard errors).
SKETCH_BITS = 10
MARGIN = 0.15


def lines_of(docs: DataFrame, site: str) -> DataFrame:
    """Each line that isn't blank: document, text hash, position, site and a 128-bit hash of the trimmed line."""
    split = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col(site).alias("site"),
                        F.posexplode(F.split("text", "\n")).alias("position", "line"))
    line = F.btrim("line", F.lit(" \t\r"))
    return (split.filter(line != "")
            .select("doc_id", "text_hash", "site", "position", F.xxhash64(line).alias("line_a"),
                    F.xxhash64(F.lit("second"), line).alias("line_b")))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines on at least ``min_sites`` distinct sites, with the place of one copy to keep.

    Rows without a site count as one more site.
    """
    site = F.coalesce(F.col("site").cast("string"), F.lit(""))
    spread = lines.groupBy(*LINE).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(site, F.lit(SKETCH_BITS))).alias("sites"),
        F.min(F.struct("doc_id", "text_hash", "position")).alias("first"))
    likely = spread.filter(F.col("sites") >= min_sites * (1 - MARGIN))
    sure = likely.filter(F.col("sites") > min_sites * (1 + MARGIN))
    near = likely.filter(F.col("sites") <= min_sites * (1 + MARGIN))
    exact = (lines.join(near.select(*LINE), LINE, "left_semi").select(*LINE, site.alias("site")).distinct()
             .groupBy(*LINE).count().filter(F.col("count") >= min_sites))
    return sure.select(*LINE, "first").unionByName(near.join(exact, LINE, "left_semi").select(*LINE, "first"))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """``docs`` without the lines that at least ``min_sites`` sites share, plus ``lines_removed``.

    One copy of each such line stays: the one in the smallest ``doc_id``, highest up, so
    no text is lost from the corpus. Lines are compared without outer white space; blank
    lines are never removed. A document may end up without text; null texts stay null
    and equal rows are treated alike.
    """
    lines = lines_of(docs, site)
    shared = widespread_lines(lines, min_sites)
    copies = (lines.join(shared, LINE)
              .filter(~F.col("first").eqNullSafe(F.struct("doc_id", "text_hash", "position")))
              .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
              .agg(F.collect_list("position").alias("_drop")))
    joined = docs.join(copies, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash")), "left")
    rest = F.filter(F.split(docs["text"], "\n"), lambda _, i: ~F.array_contains("_drop", i))
    own = [docs[c] for c in docs.columns if c not in ("text", "lines_removed")]
    return joined.select(
        *own, F.when(F.col("_drop").isNull(), docs["text"]).otherwise(F.array_join(rest, "\n")).alias("text"),
        F.coalesce(F.array_size("_drop"), F.lit(0)).alias("lines_removed"))


def clean_documents(docs: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """``docs`` without boilerplate lines and without the documents that held nothing else.

    ``n_chars``, if there is one, follows the text.
    """
    cleaned = remove_boilerplate(docs, site, min_sites)
    rest = cleaned.filter((F.col("lines_removed") == 0) | (F.btrim("text", F.lit(" \t\r\n")) != ""))
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.when(F.col("lines_removed") == 0, F.col("n_chars")).otherwise(
            F.length("text")).cast(docs.schema["n_chars"].dataType))
    return rest.select(*docs.columns)
