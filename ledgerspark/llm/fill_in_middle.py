"""Fill-in-the-middle training texts: move a random middle of each text to its end.

Texts are cut only where a token begins: a token is a run of A-Z and a-z or any other
single character. All such places of a text form one set of offsets in the layout of a
Roaring bitmap: chunks of 65,536 offsets, each an array, a bitmap or a list of runs,
whichever is smallest. Running counts over the chunks find the chunk that holds the
k-th cut; a look inside that chunk finds the offset.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
NEW = ["n", "form", "prefix_chars", "middle_chars", "output"]


class ArrayContainer:
    """Offsets as they are: best for few of them."""

    def __init__(self, offsets: np.ndarray):
        self.offsets = offsets.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.offsets[k])


class BitmapContainer:
    """One bit for each offset of the chunk: best for many scattered offsets."""

    def __init__(self, marks: np.ndarray):
        self.bytes = np.packbits(marks)
        self.up_to = np.cumsum(np.bitwise_count(self.bytes), dtype=np.int64)

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.up_to, k, side="right"))
        rest = k - int(self.up_to[at - 1]) if at else k
        return 8 * at + int(np.flatnonzero(np.unpackbits(self.bytes[at:at + 1]))[rest])


class RunContainer:
    """First offset and running length of each run: best for offsets side by side."""

    def __init__(self, offsets: np.ndarray, first: np.ndarray):
        self.starts = offsets[first].astype(np.uint16)
        self.before = first

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


def container(marks: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest of the three layouts for the marked offsets of one chunk."""
    offsets = np.flatnonzero(marks)
    first = np.flatnonzero(np.diff(offsets, prepend=-2) != 1)
    sizes = {"array": 2 * len(offsets), "runs": 4 * len(first), "bitmap": CHUNK // 8}
    kind = min(sizes, key=sizes.get)
    if kind == "array":
        return ArrayContainer(offsets)
    return RunContainer(offsets, first) if kind == "runs" else BitmapContainer(marks)


class Boundaries:
    """The offsets, in characters, at which a text may be cut, its start and end included."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        letters = (codes | 32) - np.uint32(97) < 26
        marks = np.ones(len(codes) + 1, bool)
        marks[1:-1] = ~(letters[1:] & letters[:-1])
        chunks = [marks[i:i + CHUNK] for i in range(0, len(marks), CHUNK)]
        self.containers = [container(c) for c in chunks]
        self.up_to = np.cumsum([np.count_nonzero(c) for c in chunks])

    def __len__(self) -> int:
        return int(self.up_to[-1])

    def select(self, k: int) -> int:
        """The ``k``-th smallest offset, from 0."""
        at = int(np.searchsorted(self.up_to, k, side="right"))
        return at * CHUNK + self.containers[at].select(k - int(self.up_to[at - 1]) if at else k)


CUTS = pa.struct([("n", pa.int64()), ("first", pa.int64()), ("second", pa.int64())])


def cut_offsets(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Number of tokens and both cut offsets, in order, for each text and its two random numbers."""
    rows = []
    for text, *draws in zip(texts.to_pylist(), one.to_pylist(), other.to_pylist()):
        places = Boundaries(text)
        low, high = sorted(d % len(places) for d in draws)
        rows.append((len(places) - 1, places.select(low), places.select(high)))
    n, first, second = zip(*rows) if rows else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (n, first, second)], fields=list(CUTS))


def transform(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` plus the transformed text ``output`` and how it was made.

    ``n`` counts the text's tokens. ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix first; a fifth of the transformed texts) or ``plain``: a tenth of all texts,
    empty ones and those that hold a marker stay as they are. ``prefix_chars`` and
    ``middle_chars`` are null for plain texts. The choice depends only on ``seed`` and
    ``doc_id``, so repeated rows are cut alike and a task that runs again changes nothing.
    A null text counts as empty, a null ``doc_id`` as an id of its own. Columns of
    ``docs`` named like the new ones are replaced; an empty table gives no rows.
    """
    cuts = F.arrow_udf(cut_offsets, "struct<n: bigint, first: bigint, second: bigint>")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)

    def draw(i: int) -> Column:
        """The digest's ``i``-th group of eight hexadecimal digits, from 1."""
        return F.conv(F.substring(F.col("_digest"), 8 * i - 7, 8), 16, 10).cast("bigint")

    text, first, second = F.col("_text"), F.col("_cuts.first"), F.col("_cuts.second")
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains(text, F.lit(marker))
    prefix, middle = F.substring(text, F.lit(1), first.cast("int")), F.substring(text, (first + 1).cast("int"), (second - first).cast("int"))
    suffix = F.substring(text, (second + 1).cast("int"), F.lit(2**31 - 1))
    plain = F.col("form") == "plain"
    return (docs.select(*(c for c in docs.columns if c not in NEW), F.coalesce("text", F.lit("")).alias("_text"), digest.alias("_digest"))
            .withColumn("_cuts", cuts("_text", draw(1), draw(2)))
            .withColumn("form", F.when((text == "") | marked | (draw(3) % 100 >= 100 - PLAIN_PERCENT), "plain")
                        .when(draw(4) % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm"))
            .withColumns({
                "n": F.col("_cuts.n"), "prefix_chars": F.when(~plain, first), "middle_chars": F.when(~plain, second - first),
                "output": F.when(plain, text)
                .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
                .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))})
            .drop("_text", "_digest", "_cuts"))


def restore(output: Column, form: Column) -> Column:
    """The text from which ``output`` was made."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    one, two, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (F.when(form == "psm", F.concat(one, middle, two))
            .when(form == "spm", F.concat(two, middle, one)).otherwise(output))
