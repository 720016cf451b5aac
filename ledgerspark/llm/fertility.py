"""Quality rules from tokenizer fertility.

A public vocabulary splits ordinary prose of a language into tokens of a typical
length, with a typical share of tokens that are mere parts of a character (byte
fall-back) and a typical entropy. Each language's bands around its medians come from
the corpus itself; texts outside a band are rejected, as are texts that fail the base
rules on length and repetition.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.text import map_texts, window_hashes, word_hashes
from ledgerspark.llm.tokens import Encoder
from ledgerspark.session import ensure_checkpoint_dir

SYMBOLS = re.compile(r"[#*$%&|<>]+")
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WIDTH = 8
# Half the width of a band in interquartile ranges, and the least range that counts for each measure.
BAND = 3.0
LEAST_RANGE = {"chars_per_token": 0.05, "fallback_share": 0.01, "token_entropy": 0.15}


def repeated_words(words: list[bytes], width: int = REPEAT_WIDTH) -> int:
    """Words inside ``width``-word windows that the text holds more than once, first ones included."""
    if len(words) <= width:
        return 0
    _, which, times = np.unique(window_hashes(word_hashes(words), width), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    steps = np.zeros(len(words) + 1, np.int64)
    steps[starts] += 1
    steps[starts + width] -= 1
    return int(np.count_nonzero(np.cumsum(steps)))


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.encode().split()]
    return len(lines) - len(set(lines))


def partial_characters(encoder: Encoder) -> np.ndarray:
    """For each token id whether its bytes are only part of a character."""
    out = np.zeros(max(encoder.ranks.values()) + 1, bool)
    for piece, k in encoder.ranks.items():
        try:
            piece.decode()
        except UnicodeDecodeError:
            out[k] = True
    return out


def measures(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Counts and token measures of every whole text; ``text_hash`` tells rows of one ``doc_id`` apart."""

    def start():
        encoder = Encoder.cached(vocabulary)
        partial = partial_characters(encoder)

        def of(texts: list) -> dict:
            rows = []
            for text in texts:
                text = text or ""
                words = text.encode().split()
                ids = encoder.encode(text)
                times = np.bincount(ids)
                share = times[times > 0] / max(1, len(ids))
                separators = sum(map(text.count, " \t\n\v\f\r"))
                rows.append((len(words), len(text) - separators, sum(map(len, SYMBOLS.findall(text))), repeated_lines(text),
                             repeated_words(words), len(ids), len(text) / max(1, len(ids)),
                             float(partial[ids].mean()) if len(ids) else 0.0, float(-(share * np.log2(share)).sum())))
            return dict(zip(NEW, zip(*rows))) if rows else {k: [] for k in NEW}

        return of

    keyed = docs.select("doc_id", "lang", "text", F.xxhash64("text").alias("text_hash"))
    return map_texts(keyed, ["doc_id", "lang", "text_hash"], start, NEW)


NEW = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
       "n_repeat_words": "bigint", "n_tokens": "bigint", "chars_per_token": "double", "fallback_share": "double",
       "token_entropy": "double"}


def verdicts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document: counts, token measures, ``base_failed`` and ``kept``.

    Bands are fitted per language over all documents that pass the base rules. Entropy
    grows with length, so its bands are per language and power of two of the token
    count. Characters per token of short texts vary more, so their band is wider.
    Null and empty texts have no words and fail. Documents without a language form a
    group of their own. Repeated rows are judged alike; an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = measures(docs, vocabulary).withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        "language": F.coalesce("lang", F.lit("")),
        "length_class": F.least(F.greatest(F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))), F.lit(6)), F.lit(10)),
    }).checkpoint()
    sound = found.filter(~F.col("base_failed"))

    def quartiles(column: str):
        return F.percentile_approx(column, [0.25, 0.5, 0.75], 10_000).alias(f"{column}_quartiles")

    by_language = sound.groupBy("language").agg(quartiles("chars_per_token"), quartiles("fallback_share"))
    by_length = sound.groupBy("language", "length_class").agg(quartiles("token_entropy"))
    joined = found.join(by_language, "language", "left").join(by_length, ["language", "length_class"], "left")

    def distance(column: str):
        """Signed distance from the median in half band widths."""
        low, middle, high = (F.get(f"{column}_quartiles", F.lit(i)) for i in range(3))
        return (F.col(column) - middle) / (BAND * F.greatest(high - low, F.lit(LEAST_RANGE[column])))

    widened = F.sqrt(1 + 100 / F.greatest("n_tokens", F.lit(1)))
    inside = ((F.abs(distance("chars_per_token")) <= widened) & (distance("fallback_share") <= 1)
              & (distance("token_entropy") >= -1))
    return joined.select(
        "doc_id", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens",
        "chars_per_token", "fallback_share", "token_entropy", "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"))


def keep_good(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The documents that pass, with their own columns."""
    good = verdicts(docs, vocabulary).filter("kept").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    return docs.join(good, docs["doc_id"].eqNullSafe(good["_id"]) & (F.xxhash64(docs["text"]) == good["_hash"]), "left_semi")
