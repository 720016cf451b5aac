"""Token counts that survive edits without encoding the whole text again.

A text is cut into segments where any tokenizer split falls for certain: before a space
or line end that follows a visible character, and between a letter or digit and a sign,
so that scripts without spaces are cut too. The segments' character and token counts are
the leaves of a segment tree. All edits of a text together encode each touched segment
once and update the sums above.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerspark.llm.text import map_texts
from ledgerspark.llm.tokens import Encoder

SEGMENT_CHARS = 1_000
CERTAIN = regex.compile(r"(?<=[\p{L}\p{N}\p{P}\p{S}])[ \n]|(?<=[\p{L}\p{N}])[\p{P}\p{S}]")
# Start, end and replacement of a stretch of the text.
Edit = tuple[int, int, str]


def cut(text: str) -> list[str]:
    """Segments of about ``SEGMENT_CHARS`` characters, each cut where the tokenizer splits for certain."""
    out, begin = [], 0
    while at := CERTAIN.search(text, begin + SEGMENT_CHARS):
        out.append(text[begin:at.start()])
        begin = at.start()
    return [*out, text[begin:]]


class TokenTree:
    """Sums of characters and tokens over segments; node 1 is the whole text, node k has the children 2k and 2k+1."""

    def __init__(self, leaves: np.ndarray):
        size = 1 << max(0, len(leaves) - 1).bit_length()
        self.first = size
        self.sums = np.zeros((2 * size, 2), np.int64)
        self.sums[size:size + len(leaves)] = leaves
        while size > 1:
            size //= 2
            self.sums[size:2 * size] = self.sums[2 * size:4 * size].reshape(size, 2, 2).sum(axis=1)

    @classmethod
    def of(cls, text: str, encoder: Encoder) -> TokenTree:
        return cls(np.array([(len(s), len(encoder.encode(s))) for s in cut(text)]))

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, place: int) -> tuple[int, int]:
        """The segment that holds the character at ``place`` (the last one, for the end), and where it begins."""
        node, begin = 1, 0
        while node < self.first:
            node *= 2
            if place - begin >= self.sums[node, 0] and self.sums[node + 1, 0]:
                begin += int(self.sums[node, 0])
                node += 1
        return node, begin

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        change = np.array([chars, tokens]) - self.sums[leaf]
        while leaf:
            self.sums[leaf] += change
            leaf //= 2

    def edit(self, text: str, edits: list[Edit], encoder: Encoder) -> tuple[str, int]:
        """The text after ``edits``, which must not overlap, and the number of characters that were encoded for them.

        A cut holds only while the characters on its two sides stay, so the segments of the
        character before an edit and of the one after it are encoded along. Edits that
        share a segment are encoded together.
        """
        touched: list[list] = []  # first and last leaf, begin and end in the text, edits
        for edit in sorted(edits):
            low, begin = self.find(max(0, edit[0] - 1))
            high, last_begin = self.find(edit[1])
            end = last_begin + int(self.sums[high, 0])
            if touched and low <= touched[-1][1]:
                group = touched[-1]
                if high > group[1]:
                    group[1], group[3] = high, end
                group[4].append(edit)
            else:
                touched.append([low, high, begin, end, [edit]])
        out, at, encoded = [], 0, 0
        for low, high, begin, end, group in touched:
            out.append(text[at:begin])
            pieces, at = [], begin
            for start, stop, replacement in group:
                pieces += [text[at:start], replacement]
                at = stop
            changed = "".join([*pieces, text[at:end]])
            segments = cut(changed)
            room = high - low
            segments[room:] = ["".join(segments[room:])]
            for leaf, segment in enumerate(segments + [""] * (room + 1 - len(segments)), low):
                self.put(leaf, len(segment), len(encoder.encode(segment)))
            out.append(changed)
            encoded += len(changed)
            at = end
        return "".join([*out, text[at:]]), encoded


def repeated_lines(text: str) -> list[Edit]:
    """Deletions of the lines that equal an earlier line of the text, blank ones aside."""
    seen, out, begin = set(), [], 0
    for line in text.split("\n"):
        end = begin + len(line)
        if line.strip():
            if line in seen:
                out.append((begin - 1, end, ""))
            seen.add(line)
        begin = end + 1
    return out


def count_edited(docs: DataFrame, edits: Callable[[str], list[Edit]], vocabulary: str) -> DataFrame:
    """Token counts of every document before and after the edits that ``edits`` finds in its text.

    Columns ``doc_id, tokens_before, tokens_after, n_edits, chars_encoded`` (again, for the
    edits), and the leaves of the edited tree, ``segment_chars, segment_tokens`` and
    ``segment_hashes``, which :func:`recount` takes when the text changes again. Edits of a
    text must not overlap. Null and empty texts count 0 tokens; every row is counted by itself.
    """

    def start():
        encoder = Encoder.cached(vocabulary)

        def of(texts: list) -> dict:
            rows = []
            for text in texts:
                text = text or ""
                tree = TokenTree.of(text, encoder)
                before, found = tree.tokens, edits(text)
                text, encoded = tree.edit(text, found, encoder)
                leaves = tree.sums[tree.first:]
                leaves = leaves[leaves[:, 0] > 0]
                rows.append((before, tree.tokens, len(found), encoded, leaves[:, 0], leaves[:, 1], segment_hashes(text, leaves[:, 0])))
            return dict(zip(NEW, zip(*rows))) if rows else {k: [] for k in NEW}

        return of

    return map_texts(docs, ["doc_id"], start, NEW)


NEW = {"tokens_before": "bigint", "tokens_after": "bigint", "n_edits": "bigint", "chars_encoded": "bigint",
       "segment_chars": "array<bigint>", "segment_tokens": "array<bigint>", "segment_hashes": "array<bigint>"}


def segment_hashes(text: str, chars: np.ndarray) -> np.ndarray:
    ends = np.cumsum(chars).tolist()
    return np.array([xxh3_64_intdigest(text[a:b].encode()) for a, b in zip([0, *ends], ends)], np.uint64).view(np.int64)


def unchanged(text: str, chars: list[int], hashes: list[int]) -> int:
    """How many of the segments, from the first on, the text still begins with."""
    end = 0
    for i, (n, known) in enumerate(zip(chars, hashes)):
        if segment_hashes(text[end:end + n], np.array([n]))[0] != known:
            return i
        end += n
    return len(chars)


def recounted(text: str, chars: list[int], tokens: list[int], hashes: list[int], encoder: Encoder) -> tuple[int, int]:
    """Tokens of a changed text, and characters encoded for it, from its segments before the change."""
    # The last segment before the change and the first one after it lend their context.
    head = max(0, unchanged(text, chars, hashes) - 1)
    begin, end, tail = sum(chars[:head]), len(text), len(chars)
    while tail > head and end - chars[tail - 1] >= begin and unchanged(
            text[end - chars[tail - 1]:end], chars[tail - 1:tail], hashes[tail - 1:tail]):
        tail -= 1
        end -= chars[tail]
    if tail < len(chars):
        end += chars[tail]
        tail += 1
    return sum(tokens[:head]) + len(encoder.encode(text[begin:end])) + sum(tokens[tail:]), end - begin


def recount(docs: DataFrame, counted: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, tokens, chars_encoded`` of documents whose texts changed since :func:`count_edited`.

    ``counted`` is what that function returned, one row per ``doc_id``. Only the stretch
    between the first and the last changed segment is encoded; documents that it lacks
    are encoded in full. Null and empty texts count 0 tokens.
    """

    def of(texts: pa.Array, *segments: pa.Array) -> pa.Array:
        encoder = Encoder.cached(vocabulary)
        rows = [recounted(text or "", *(x or [] for x in known), encoder)
                for text, *known in zip(texts.to_pylist(), *(s.to_pylist() for s in segments))]
        return pa.array([{"tokens": t, "chars_encoded": n} for t, n in rows], pa.struct([("tokens", pa.int64()), ("chars_encoded", pa.int64())]))

    columns = ["segment_chars", "segment_tokens", "segment_hashes"]
    known = counted.select(F.col("doc_id").alias("_id"), *columns)
    counts = F.arrow_udf(of, "struct<tokens: bigint, chars_encoded: bigint>")
    return (docs.select("doc_id", "text").join(known, F.col("doc_id") == F.col("_id"), "left")
            .select("doc_id", counts("text", *columns).alias("c")).select("doc_id", "c.*"))
