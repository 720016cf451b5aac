"""Token ids of whole texts from a public byte-level BPE vocabulary (a ``.tiktoken`` rank file)."""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import numpy as np
import tiktoken

# The published split pattern of these vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same without look-ahead, which only matters where white space repeats; a third faster.
SPLIT_SINGLE_SPACED = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
REPEATED_SPACE = re.compile(r"\s\s")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# The mark that ends a document in these vocabularies.
END_OF_TEXT = {"<|endoftext|>": 50_256}


class Encoder:
    """Encodes whole texts; strings of tokens other than those in ``special`` are ordinary text."""

    def __init__(self, path: str, special: dict[str, int] | None = None):
        self.special = special or {}
        with open(path, "rb") as f:
            self.ranks = {base64.b64decode(k): int(v) for k, v in map(bytes.split, f)}
        self._any = tiktoken.Encoding("any", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=self.special)
        self._single = tiktoken.Encoding("single", pat_str=SPLIT_SINGLE_SPACED, mergeable_ranks=self.ranks,
                                         special_tokens=self.special)

    @classmethod
    @cache
    def cached(cls, path: str, marks: bool = False) -> Encoder:
        """An encoder that lasts as long as the Python worker; with ``marks``, the end of a document is a token."""
        return cls(path, END_OF_TEXT if marks else None)

    def encode(self, text: str) -> np.ndarray:
        bpe = self._any if REPEATED_SPACE.search(text) else self._single
        if any(mark in text for mark in self.special):
            return np.array(bpe.encode(text, allowed_special="all"), np.uint32)
        return np.array(bpe.encode_ordinary(text), np.uint32)
