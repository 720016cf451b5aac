"""Fill-in-the-middle texts, licence notices and conversation repair against brute force.

All texts, licence notices and chat turns here are made up for the tests.
"""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import conversations, fill_in_middle, licenses

DOCS = "doc_id long, text string"
ODD = [None, "", " ", "\n", "word", "a<P>b", "é ü 漢字 \U0001f600", "same text", "same text", "<", "<<S", "x" * 70_000 + " y", "ab, " * 50_000]


@pytest.mark.parametrize("text", ["", "a", "ab c", "x" * 200_000, "a " * 100_000, "漢字" * 40_000 + "ab" * 30_000, "a,b;;; cd" * 20_000])
def test_every_cut_is_found(text):
    ends = [0, *(m.end() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text))]
    places = fill_in_middle.Boundaries(text)
    assert len(places) == len(ends)
    for k in {0, len(ends) - 1, *random.Random(1).choices(range(len(ends)), k=300)}:
        assert places.select(k) == ends[k]


def test_all_container_layouts_occur():
    marks = np.zeros(fill_in_middle.CHUNK, bool)
    marks[::97] = True
    assert isinstance(fill_in_middle.container(marks), fill_in_middle.ArrayContainer)
    marks[::3] = True
    assert isinstance(fill_in_middle.container(marks), fill_in_middle.BitmapContainer)
    assert isinstance(fill_in_middle.container(~np.zeros(1000, bool)), fill_in_middle.RunContainer)


def test_middles_move_and_come_back(spark):
    texts = ODD + [f"def f{i}(x):\n    return x + {i}" for i in range(200)]
    docs = spark.createDataFrame([(None if i == 3 else i, t) for i, t in enumerate(texts)], DOCS)
    docs = docs.withColumn("form", F.lit("own")).withColumn("n", F.lit("own"))
    out = fill_in_middle.transform(docs)
    out = out.withColumn("back", fill_in_middle.restore(F.col("output"), F.col("form"))).collect()
    assert len(out) == len(texts)
    for r in out:
        text = texts[3 if r.doc_id is None else r.doc_id] or ""
        assert r.back == text
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None
            continue
        a, b = r.prefix_chars, r.prefix_chars + r.middle_chars
        prefix, middle, suffix = f"<P>{text[:a]}", f"<M>{text[a:b]}", f"<S>{text[b:]}"
        assert r.output == (prefix + suffix + middle if r.form == "psm" else suffix + prefix + middle)
        assert all(not re.fullmatch("[A-Za-z]{2}", text[c - 1:c + 1]) for c in (a, b) if 0 < c < len(text))
    forms = [r.form for r in out]
    assert forms.count("psm") > forms.count("spm") > 0 and forms.count("plain") > 10
    assert fill_in_middle.transform(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("expression", "labels", "score"), [
    ("mit", {"mit"}, 0.1), ("gpl-2.0-only or mit", {"gpl", "mit"}, 0.1), ("gpl-2.0+ and mit", {"gpl", "mit"}, 0.7),
    ("mit and gpl-3.0-only or cc0-1.0", {"mit", "gpl", "cc0"}, 0.0), ("mit and (gpl-3.0-only or cc0-1.0)", {"mit", "gpl", "cc0"}, 0.1),
    ("gpl-2.0-only with classpath-exception-2.0 and apache-2.0", {"gpl", "apache"}, 0.35), ("((mit)) */", {"mit"}, 0.1),
    ("mit or later", {"mit"}, 0.1), ("mit or (", {"mit"}, 0.1), ("(mit or bsd-3-clause", {"mit", "bsd"}, 0.1), ("mit) or gpl", {"mit"}, 0.1),
    ("mit with (gpl)", {"mit"}, 0.1),
])
def test_licence_expressions(expression, labels, score):
    found = licenses.terms(expression, 0)
    assert found[0] == labels and found[1] == pytest.approx(score)


def test_texts_without_licence_expression():
    assert all(licenses.terms(t, 0) is None for t in ["", "see below", "or mit", ")", "(", "with mit"])


def test_notices_against_a_search_of_every_word(spark):
    rng = random.Random(2)
    parts = ["MIT", "License", "Apache", "gnu", "General", "public", "license", "CC", "by", "é", "0", "\n", "-", ". ", " ", "/*"]
    texts = ODD + ["".join(rng.choice(parts) + rng.choice(["", " ", " ", ", "]) for _ in range(60)) for _ in range(300)]
    texts += ["MIT License. MIT\tLicense", "# SPDX-License-Identifier: (GPL-2.0-only OR Apache-2.0) text", "SPDX-License-Identifier MIT"]
    out = licenses.scan(spark.createDataFrame(list(enumerate(texts)), DOCS)).orderBy("doc_id").collect()
    for r, text in zip(out, texts, strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [(i, label) for i in range(len(words)) for phrase, label in licenses.PHRASES.items()
                 if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        starts = [i for i, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(found), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({x for _, x in found})) and 0 <= r.score <= 1
        assert set(r.base_labels.split(",")) <= {*r.labels.split(","), ""}
    assert (out[-2].labels, out[-2].score, out[-1].labels) == ("apache,gpl", 0.2, "")
    assert licenses.scan(spark.createDataFrame([], DOCS)).count() == 0


def cheapest_repair(rows):
    """Cost, audit and resulting turns by a search over all edits, cheapest first; ``rows`` are (role, text, fault)."""
    following = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, last, out = heapq.heappop(heap)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return cost, audit, list(out)
        steps = [(3, "I", i, r, (names[r], "")) for r in following[last] if r in names]
        if i < len(rows):
            role, text, fault = rows[i]
            steps.append((4, "D", i + 1, last, None))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                steps += [(more + 3, "R", i + 1, r, (names[r], text)) for r in following[last] if r in names]
                if role and role[0] in following[last]:
                    steps.append((more, "K", i + 1, role[0], (role, text)))
        for more, letter, at, state, turn in steps:
            heapq.heappush(heap, (cost + more, audit + letter, at, state, out + ((turn,) if turn else ())))


def test_repairs_against_a_search_of_all_edits(spark):
    rng = random.Random(4)
    rows = []
    for conv_id in [None, *range(150)]:
        # One conversation is long enough to span several tasks.
        for turn in range(400 if conv_id == 70 else rng.randrange(9)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            row = (conv_id, rng.choice([turn, turn, turn, None, turn // 2]), role, rng.choice(["Yes.", f"Well {turn}!", "cut", " \n", None, f"{turn}? "]))
            rows += [row] * rng.choice([1, 1, 1, 2])
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("own"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        reports, turns = conversations.repair(frame)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert turns.filter("conv_id = 70").select(F.shiftright("place", 33)).distinct().count() > 1
    texts = dict(conversations.digests(turns).collect())
    left = defaultdict(list)
    for r in turns.orderBy("place", "step").collect():
        left[r.conv_id].append((r.role, r.text))
    given = defaultdict(list)
    for conv_id, turn, role, text in rows:
        given[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    found = {r.conv_id: r for r in reports.collect()}
    assert set(found) == set(given)
    for conv_id, members in given.items():
        members.sort()
        faults, seen = [], set()
        for _, _, role, text in members:
            faults.append("blank" if not text.strip() else "duplicate" if (role, text) in seen else None if text.strip()[-1] in ".!?" else "truncated")
            seen.add((role, text))
        cost, audit, out = cheapest_repair([(role, text, fault) for (_, _, role, text), fault in zip(members, faults)])
        r = found[conv_id]
        numbers = {turn for known, turn, _, _ in members if known}
        assert (r.cost, r.audit, left[conv_id]) == (cost, audit, out)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(members, members[1:]))
        if out:
            assert texts[conv_id] == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()
    assert conversations.repair(frame.limit(0)).reports.count() == 0
