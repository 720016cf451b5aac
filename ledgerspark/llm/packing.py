"""Pack token sequences: vector bin packing by the dot-product heuristic.

A training sequence has several limits at once: tokens, segments and loss-bearing
tokens. Each open sequence takes the piece whose demands align best with the room it
has left, until nothing fits.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.llm.text import map_texts
from ledgerspark.llm.tokens import Encoder

# So many segments that documents of a few tokens still fill a sequence.
MAX_TOKENS, MAX_SEGMENTS = 2048, 512
END_ID = 1
# Pieces that are packed together; more give slightly fuller sequences for quadratically more work.
WINDOW = 4096


def dot_product_packing(demands: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Bin of each row of ``demands``; no bin exceeds a limit in any column.

    Ties go to the earlier row. A row that alone exceeds a limit gets a bin of its own.
    """
    share = demands / limits
    bins = np.full(len(demands), -1, np.int64)
    left = np.argsort(-share.sum(axis=1), kind="stable")
    opened = 0
    while len(left):
        sizes = share[left]
        taken = np.zeros(len(left), bool)
        taken[0] = True
        room = 1.0 - sizes[0]
        while True:
            fits = ~taken & (sizes <= room + 1e-9).all(axis=1)
            if not fits.any():
                break
            best = int(np.argmax(np.where(fits, sizes @ room, -1.0)))
            taken[best] = True
            room = room - sizes[best]
        bins[left[taken]] = opened
        left = left[~taken]
        opened += 1
    return bins


def pack(pieces: DataFrame, order: list[str] | None = None, tokens: str = "length", loss_tokens: str = "loss_tokens",
         max_tokens: int = MAX_TOKENS, max_segments: int = MAX_SEGMENTS, max_loss_tokens: int = MAX_TOKENS) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``, the place of each piece in its sequence.

    Pieces are packed in windows of the order in which they come, and sequence ids follow
    that order. With ``order``, columns that tell them apart, they are first dealt out
    evenly by a hash of these, which also fixes the result when a task runs again. Full
    pieces need no search.
    """
    schema = StructType([*pieces.schema]).add("sequence_id", "long", False).add("offset", "long", False)
    limits = np.array([max_tokens, max_segments, max_loss_tokens], np.float64)

    def placed(rows: pa.Table, first: int) -> tuple[list[pa.RecordBatch], int]:
        length = rows[tokens].to_numpy().astype(np.int64)
        demands = np.column_stack([length, np.ones(len(length)), rows[loss_tokens].to_numpy()])
        full = length >= max_tokens
        bins = np.empty(len(length), np.int64)
        bins[full] = np.arange(full.sum())
        bins[~full] = full.sum() + dot_product_packing(demands[~full], limits)
        _, earliest, bins = np.unique(bins, return_index=True, return_inverse=True)
        bins = np.argsort(np.argsort(earliest))[bins]
        by_bin = np.argsort(bins, kind="stable")
        ends = np.cumsum(length[by_bin])
        starts = ends - length[by_bin]
        new = np.r_[True, np.diff(bins[by_bin]) != 0]
        offset = np.empty_like(length)
        offset[by_bin] = starts - np.maximum.accumulate(np.where(new, starts, 0))
        out = rows.append_column("sequence_id", pa.array(first + bins)).append_column("offset", pa.array(offset))
        # In small batches, as they came: the pieces' tokens are never copied.
        return out.to_batches(), first + int(bins.max()) + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        following, held = TaskContext.get().partitionId() << 33, []
        for batch in batches:
            held.append(batch)
            while sum(map(len, held)) >= WINDOW:
                rows = pa.Table.from_batches(held)
                out, following = placed(rows[:WINDOW], following)
                held = rows[WINDOW:].to_batches()
                yield from out
        if sum(map(len, held)):
            yield from placed(pa.Table.from_batches(held), following)[0]

    if order:
        pieces = pieces.repartition(F.xxhash64(*order)).sortWithinPartitions(F.xxhash64(*order), *order)
    return pieces.mapInArrow(run, schema)


def token_pieces(docs: DataFrame, vocabulary: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Each document's token ids, closed by the end id, cut into spans of at most ``max_tokens``.

    Columns ``doc_id, start, length, ids, doc_tokens``; ``ids`` holds the span's tokens as
    little-endian 32-bit numbers. A null or empty text is a span of just the end id.
    """

    def start():
        encoder = Encoder.cached(vocabulary, marks=True)

        def of(texts: list) -> dict:
            counts, spans = [], []
            for text in texts:
                data = np.append(encoder.encode(text or ""), END_ID).astype("<u4").tobytes()
                counts.append(len(data) // 4)
                spans.append([data[i:i + 4 * max_tokens] for i in range(0, len(data), 4 * max_tokens)])
            return {"doc_tokens": counts, "spans": spans}

        return of

    found = map_texts(docs, ["doc_id"], start, {"doc_tokens": "bigint", "spans": "array<binary>"})
    begin = F.col("place").cast("long") * max_tokens
    return (found.select("doc_id", "doc_tokens", F.posexplode("spans").alias("place", "ids"))
            .select("doc_id", begin.alias("start"), (F.octet_length("ids") / 4).cast("long").alias("length"), "ids", "doc_tokens"))


def packed_documents(docs: DataFrame, vocabulary: str, order: list[str] | None = None) -> DataFrame:
    """Every span of every document with its sequence and offset; all tokens of plain text bear loss.

    With ``order``, columns of ``docs``, sequences follow that order and hold documents
    that are near each other in it; otherwise documents are mixed at random. Repeated rows
    are packed as often as they occur; an empty table gives no rows.
    """
    if order:
        # Texts are dealt out before they are tokenized: the ranges are found by a look at all rows.
        docs = (docs.select("doc_id", "text", *order).repartitionByRange(*order)
                .sortWithinPartitions(*order, "doc_id", F.xxhash64("text")))
    pieces = token_pieces(docs, vocabulary).withColumn("loss_tokens", F.col("length"))
    return pack(pieces, None if order else ["doc_id", "start", "ids"]).drop("loss_tokens")
