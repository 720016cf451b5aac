"""Words, shingles and per-document Arrow passes shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

ARROW_TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_(),
    "array<bigint>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64()),
    "array<binary>": pa.list_(pa.binary()),
}

# Texts that a worker holds as Python objects at a time; Arrow batches may hold many more.
TEXTS_AT_ONCE = 512


def words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space (space, tab to carriage return), as UTF-8."""
    return (text or "").encode().split()


def word_hashes(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash for each run of ``width`` consecutive words."""
    n = len(hashes) - width + 1
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out ^= out >> np.uint64(32)
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[i:i + n]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word runs, A-Z lower-cased.

    A text with fewer words counts as one shingle, a text without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(word_hashes(found), min(width, len(found))))


def map_texts(docs: DataFrame, keep: list[str], measure: Callable[[], Callable[[list], dict]],
              new: dict[str, str]) -> DataFrame:
    """``keep`` columns of ``docs`` plus ``new`` columns computed from ``text``, a few hundred texts at a time.

    ``measure()`` is called once for each task and returns a function from a list of
    texts to ``{column: values}``.
    """
    added = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in new.items()))
    schema = StructType([*(docs.schema[k] for k in keep), *added])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        of = measure()
        for batch in (whole.slice(i, TEXTS_AT_ONCE) for whole in batches for i in range(0, len(whole), TEXTS_AT_ONCE)):
            found = of(batch.column(len(keep)).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(len(keep))), *(pa.array(found[k], ARROW_TYPES[t]) for k, t in new.items())],
                names=[*keep, *new])
        # Workers outlive their tasks, and would keep the room of the largest batch.
        pa.default_memory_pool().release_unused()

    return docs.select(*keep, docs["text"].alias("_text")).mapInArrow(run, schema)
