"""Find licence notices in texts and work out what their terms amount to.

One Aho-Corasick pass over a text's words finds notice phrases and the tags that
introduce a licence expression, such as ``SPDX-License-Identifier``. Expressions with
and, or, with and parentheses are parsed by the shunting-yard algorithm.
"""

from __future__ import annotations

import re
from itertools import islice

import ahocorasick
from pyspark.sql import DataFrame

from ledgerspark.llm.text import map_texts

# Bytes that part words: ASCII other than digits and, once lower-cased, letters.
SEPARATORS = bytes(c for c in range(128) if not (48 <= c <= 57 or 97 <= c <= 122))
BLANKS = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Notices whose places are counted.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Notices that only add a label.
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl", "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl", "mozilla public license": "mpl", "eclipse public license": "epl",
    "bsd license": "bsd", "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "cc by sa": "cc-by-sa", "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd", "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd", "cc0 1 0": "cc0", "creative commons zero": "cc0", "the unlicense": "unlicense",
    "boost software license": "bsl", "isc license": "isc", "all rights reserved": "proprietary",
}
TAGS = ["spdx license identifier", "license expression"]
# How much a licence asks of those who reuse the text: 0 nothing, 1 all is reserved.
DEMANDS = {
    "cc0": 0.0, "unlicense": 0.0, "0bsd": 0.0, "mit": 0.1, "bsd": 0.1, "isc": 0.1, "bsl": 0.1, "zlib": 0.1, "apache": 0.2,
    "cc-by": 0.2, "mpl": 0.5, "epl": 0.5, "lgpl": 0.5, "cc-by-sa": 0.6, "gpl": 0.7, "cc-by-nd": 0.8, "agpl": 0.8,
    "cc-by-nc": 0.9, "cc-by-nc-sa": 0.9, "cc-by-nc-nd": 0.9, "proprietary": 1.0,
}
# An exception ("with") lifts part of a licence's terms.
EXCEPTION = 0.5
BINDING = {"or": 1, "and": 2, "with": 3}
TERM = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.+-]*[a-z0-9+])?)")
# What parts a tag from its expression, as in comments, headers and package files.
ASSIGNED = re.compile(r"[\"']?[ \t]*[:=][ \t]*[\"']?")
LOWER_CASE = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def family(identifier: str) -> str | None:
    """The known licence that an identifier such as ``gpl-2.0-or-later`` names a version of."""
    name = identifier.rstrip("+")
    while name and name not in DEMANDS:
        name = name.rpartition("-")[0]
    return name or None


def terms(text: str, at: int) -> tuple[set[str], float] | None:
    """Labels and demands of the licence expression at ``at``, or None if there is none.

    "with" binds most and "or" least. Both sides of "and" apply, so the higher demands
    count; "or" leaves the choice, so the lower ones do. The expression ends before the
    first term that can't continue it.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, (more, right), (labels, left) = waiting.pop(), values.pop(), values.pop()
        values.append((labels | more, {"with": left * right, "and": max(left, right), "or": min(left, right)}[operator]))

    operand_next = True
    while match := TERM.match(text, at):
        term, at = match[1], match.end()
        if operand_next and term not in BINDING and term != ")":
            after_with, name = waiting[-1:] == ["with"], family(term)
            if term == "(" and not after_with:
                waiting.append(term)
                continue
            if term == "(" or not (after_with or name):
                break
            values.append((set(), EXCEPTION) if after_with else ({name}, DEMANDS[name]))
            operand_next = False
        elif not operand_next and term == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif not operand_next and term in BINDING:
            while waiting and BINDING.get(waiting[-1], 0) >= BINDING[term]:
                apply()
            waiting.append(term)
            operand_next = True
        else:
            break
    while operand_next and waiting:
        operand_next = waiting.pop() == "("
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return values[0] if values else None


def finder() -> ahocorasick.Automaton:
    """Matches whole words: every pattern and the text have a space at both ends."""
    automaton = ahocorasick.Automaton()
    for phrase in {**PHRASES, **MORE_PHRASES, **dict.fromkeys(TAGS)}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan_text(text: str, automaton: ahocorasick.Automaton) -> tuple:
    """Values of the columns ``NEW`` for one text."""
    words = text.encode("utf-8", "surrogatepass").lower().translate(BLANKS).split()
    line = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
    places, base, labels, demands, tags = [], set(), set(), [], []
    counted = at = 0
    for end, phrase in automaton.iter(line):
        counted += line.count(" ", at, end)
        at = end
        first = counted - phrase.count(" ") - 1
        if phrase in PHRASES:
            places.append(first)
            base.add(PHRASES[phrase])
        if phrase in TAGS:
            tags.append(first + phrase.count(" "))
        else:
            label = PHRASES.get(phrase) or MORE_PHRASES[phrase]
            labels.add(label)
            demands.append(DEMANDS[label])
    if tags:
        lower = text.translate(LOWER_CASE)
        spots, passed = WORD.finditer(lower), 0
        for last in tags:
            end = next(islice(spots, last - passed, None)).end()
            passed = last + 1
            assigned = ASSIGNED.match(lower, end)
            found = terms(lower, assigned.end()) if assigned else None
            if found:
                labels |= found[0]
                demands.append(found[1])
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels | base)), max(demands, default=0.0))


NEW = {"n_words": "bigint", "n_base": "bigint", "first_word": "bigint", "last_word": "bigint", "base_labels": "string",
       "labels": "string", "score": "double"}


def scan(docs: DataFrame) -> DataFrame:
    """One row per document: its licence notices and what they ask of those who reuse the text.

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased.
    ``n_base`` counts the places of the phrases in ``PHRASES``, ``first_word`` and
    ``last_word`` are the smallest and largest word numbers where one starts, and
    ``base_labels`` names them. ``labels`` adds further notices and tagged expressions.
    ``score`` is 0 for texts without terms or with none to keep, 1 where all rights are
    reserved; of several notices the most demanding counts. Null and empty texts have
    no words; repeated rows are scanned alike and an empty table gives no rows.
    """

    def start():
        automaton = finder()

        def of(texts: list) -> dict:
            rows = [scan_text(text or "", automaton) for text in texts]
            return dict(zip(NEW, zip(*rows))) if rows else {k: [] for k in NEW}

        return of

    return map_texts(docs, ["doc_id"], start, NEW)
