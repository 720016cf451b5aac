"""Near-duplicate documents by circulant MinHash.

Two fixed permutations give every signature coordinate: the first scatters the shingles
over a circle, the second, turned by one place for each coordinate, ranks them. Bands
of coordinates propose groups of documents; the full shingle sets decide.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerspark.llm.graph import components
from ledgerspark.llm.text import map_texts, shingles
from ledgerspark.session import ensure_checkpoint_dir

WIDTH = 5
MIN_SIMILARITY_PERCENT = 85
# Probability that all bands miss a pair that just reaches the similarity.
MISSED = 2e-5
# Bands get as many rows as this allows: more rows propose fewer pairs that aren't similar.
MAX_COORDINATES = 256
# A group beyond either size is compared in pairs of blocks, each block in as many tasks as there are blocks.
BLOCK_DOCS, BLOCK_CHARS = 2_000, 32_000_000


def bands_and_rows(percent: int) -> tuple[int, int]:
    """How many bands of how many coordinates find pairs of this similarity."""
    similarity = min(percent, 99) / 100
    shape, rows = (0, 0), 1
    while (bands := ceil(log(MISSED) / log(1 - similarity ** rows))) * rows <= MAX_COORDINATES or rows == 1:
        shape, rows = (bands, rows), rows + 1
    return shape


def signature(found: np.ndarray, coordinates: int) -> np.ndarray:
    """Smallest rank of a shingle under each turn of the second permutation."""
    circle = found * np.uint64(0xD6E8FEB86659FD93)
    circle ^= circle >> np.uint64(32)
    circle = (circle * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32)
    turns = np.arange(coordinates, dtype=np.uint32)[:, None]
    out = np.full(coordinates, 0xFFFFFFFF, np.uint32)
    shifted = np.empty((coordinates, min(512, len(circle))), np.uint32)
    for i in range(0, len(circle), 512):
        part = circle[i:i + 512]
        x, y = turns + part, shifted[:, :len(part)]
        for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
            np.right_shift(x, np.uint32(shift), out=y)
            x ^= y
            x *= np.uint32(factor)
        np.minimum(out, x.min(axis=1), out=out)
    return out


def band_keys(found: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band, distinct between bands."""
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for column in signature(found, bands * rows).reshape(bands, rows).T.astype(np.uint64):
        key = (key ^ (key >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + column
    return key.view(np.int64)


def sketches(docs: DataFrame, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, set_hash, bands`` of every row; texts without words have no bands."""
    shape = bands_and_rows(percent)

    def start():
        def of(texts: list) -> dict:
            sets = [shingles(t, WIDTH) for t in texts]
            return {"n_shingles": [len(s) for s in sets],
                    "set_hash": [np.uint64(xxh3_64_intdigest(s.tobytes())).astype(np.int64) for s in sets],
                    "n_chars": [len(t or "") for t in texts],
                    "bands": [band_keys(s, *shape) if len(s) else [] for s in sets]}

        return of

    return map_texts(docs, ["doc_id"], start, {"n_shingles": "bigint", "set_hash": "bigint", "n_chars": "bigint",
                                               "bands": "array<bigint>"})


def linked_groups(sets: list[np.ndarray], percent: int = MIN_SIMILARITY_PERCENT) -> np.ndarray:
    """For each set the first member found of its group, linking all pairs that reach the similarity.

    Grows one group at a time: each new member is held against the sets not yet placed.
    A shingle that only one set has is in no intersection, so a set whose other shingles
    are too few has no partner and needs no comparison.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    root = np.arange(len(sets))
    if len(sets) < 2:
        return root
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    ends = np.cumsum(sizes)
    common = np.add.reduceat((times[code] > 1).astype(np.int64), ends - sizes)
    rest = np.flatnonzero(100 * common >= percent * sizes)
    rest = rest[np.argsort(-common[rest] / sizes[rest], kind="stable")]
    marked = np.zeros(len(times), bool)

    def shingles_of(members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(members):
            return code[:0], members
        return (np.concatenate([code[ends[m] - sizes[m]:ends[m]] for m in members]),
                np.cumsum(sizes[members]) - sizes[members])

    while len(rest) > 1:
        seed, rest = rest[0], rest[1:]
        flat, starts = shingles_of(rest)
        waiting = [seed]
        while waiting and len(rest):
            i = waiting.pop()
            own = code[ends[i] - sizes[i]:ends[i]]
            marked[own] = True
            both = np.add.reduceat(marked[flat].astype(np.int64), starts)
            marked[own] = False
            linked = 100 * both >= percent * (sizes[i] + sizes[rest] - both)
            if linked.any():
                root[rest[linked]] = seed
                waiting.extend(rest[linked])
                rest = rest[~linked]
                flat, starts = shingles_of(rest)
    return root


def confirmed_links(docs: DataFrame, groups: DataFrame, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """Links ``a, b`` within candidate ``groups`` (``node, component, n_chars``), confirmed on full shingle sets.

    A group goes to one task, or, if large, to one task for each pair of its blocks.
    """
    sizes = groups.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_chars") / BLOCK_CHARS)).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    placed = (groups.join(sizes, "component").withColumn("block", block)
              .select("node", "component", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .select("node", "component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")))
    texts = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("node"), "text")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        nodes = group["node"].to_numpy()
        root = linked_groups([shingles(t, WIDTH) for t in group["text"]], percent)
        return pd.DataFrame({"a": nodes, "b": nodes[root]})

    return (placed.join(texts, "node").groupBy("component", "one", "two")
            .applyInPandas(lambda g: link(g[g["text"].notna()]), "a bigint, b bigint").filter("a <> b"))


def near_duplicates(docs: DataFrame, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``docs`` (``doc_id`` an integer, ``text``).

    Documents are linked if their sets of distinct five-word shingles reach a Jaccard
    similarity of ``percent`` / 100; a component is everything reachable and is named by its smallest
    ``doc_id``, the one that is kept. Texts without words are linked with nothing. Rows
    that share a ``doc_id`` count as one document. A row without ``doc_id`` can't name a
    component: it is kept and its component is null. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = sketches(docs, percent).checkpoint()
    usable = found.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    # Equal sets are one node, named by its smallest document.
    nodes = usable.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("node"))
    member = usable.join(nodes, ["set_hash", "n_shingles"])
    first = member.filter("doc_id = node").select("node", "n_chars", F.explode("bands").alias("band"))
    shared = first.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("last")).filter("b <> last")
    proposed = first.join(shared, "band").select(F.col("node").alias("a"), "b")
    candidates = components(proposed)
    chars = member.filter("doc_id = node").groupBy("node").agg(F.max("n_chars").alias("n_chars"))
    links = confirmed_links(docs, candidates.join(chars, "node"), percent)
    copies = member.filter("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    grouped = components(links.unionByName(copies))
    joined = found.select("doc_id", "n_shingles").join(grouped, found["doc_id"] == grouped["node"], "left")
    component = F.coalesce("component", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def keep_first(docs: DataFrame, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` without the documents that repeat or resemble one with a smaller ``doc_id``.

    Rows of one ``doc_id`` all stay or all go.
    """
    dropped = near_duplicates(docs, percent).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
