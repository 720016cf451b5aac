"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, numbers and addresses here are made up for the tests.
"""

import base64
import glob
import gzip
import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerspark.llm import (boilerplate, fertility, graph, language, mixing, near_duplicates, neighbours, packing,
                             pseudonyms, token_trees, warc)
from ledgerspark.llm.tokens import END_OF_TEXT, Encoder, vocabulary_path
from ledgerspark.session import run_folder

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
BYTE_BPE = vocabulary_path("byte_bpe_50k.tiktoken")
MULTI_BPE = vocabulary_path("byte_bpe_multi_50k.tiktoken")


def table(spark, texts, ids=None, **columns):
    """Documents with the given texts; other columns are lists or one value for all."""
    def of(name, i, default):
        value = columns.get(name, default)
        return value[i] if isinstance(value, list) else value

    rows = [(ids[i] if ids else i, t, of("lang", i, "en"), of("source", i, "a"), len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, words, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}{rng.choice(['', ',', '.'])}" for _ in range(words))


ODD = [None, "", " \n\t ", "one", prose(1, 30_000), "same text here for two", "same text here for two", "é ü 漢字 \U0001f600"]


@pytest.mark.parametrize("apply", [
    lambda d: pseudonyms.pseudonymize(d, "k"), boilerplate.remove_boilerplate, near_duplicates.near_duplicates, mixing.mix,
    lambda d: fertility.verdicts(d, MULTI_BPE), lambda d: packing.packed_documents(d, BYTE_BPE),
    lambda d: token_trees.count_edited(d, token_trees.repeated_lines, BYTE_BPE),
    lambda d: language.identify(d, language.train(d.withColumn("key", F.col("doc_id"))), ["doc_id"]),
], ids=["pseudonyms", "boilerplate", "near duplicates", "mixture", "quality", "packing", "token counts", "language"])
def test_odd_rows_and_empty_tables(spark, apply):
    docs = table(spark, ODD, ids=[None, 1, 2, 3, 4, 5, 5, 7], lang=["en", None] * 4, source=[None, "a"] * 4)
    # Columns with names that operators also use.
    docs = docs.withColumn("kept", F.lit("x")).withColumn("position", F.lit(1)).withColumn("component", F.lit(2))
    ids = [r.doc_id for r in apply(docs).select("doc_id").collect()]
    assert set(ids) == {None, 1, 2, 3, 4, 5, 7} and ids.count(5) >= 2
    assert apply(docs.limit(0)).count() == 0


def test_pseudonyms_keep_format_links_and_decoys(spark):
    texts = ["card 4111 1111 1111 1111, mail jo.7@mail.example.com", "again 4111111111111111 and 1984-02-29",
             "no card 4111111111111112, no date 2023-02-30, no address 999.1.1.1", "call +1 (017) 555-7713 at 10.0.0.1"]
    out = [r.text for r in pseudonyms.pseudonymize(table(spark, texts), "k").orderBy("doc_id").collect()]
    digits = out[0][5:24].replace(" ", "")
    assert digits != "4111111111111111" and digits in out[1]
    luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    assert luhn % 10 == 0 and out[0][9] == " "
    assert "jo.7" not in out[0] and out[0].endswith(".com") and "1984-02-29" not in out[1]
    assert out[2] == texts[2] and "555" not in out[3] and "10.0.0.1" not in out[3]


def test_every_value_is_replaced_next_to_every_other(spark):
    """All values here are made up or published examples."""
    values = ["4111 1111 1111 1111", "4111-1111-1111-1111", "378282246310005", "3782 822463 10005", "PL61 1090 1014 0000 0712 1981 2874",
              "PL61109010140000071219812874", "DE89 3704 0044 0532 0130 00", "+1 (826) 555-4081", "+1 826 555 4081", "+48 600 700 800",
              "+49 30 1234-5678", "(826) 555-4081", "826-555-4081", "600 700 800", "190.137.223.204", "2001:db8::1", "fe80:0:0:0:202:b3ff:fe1e:8329",
              "2024-05-12", "12.05.2024", "Jo.Doe@mail.example.com"]
    rest = ["12/27", "123", "PLN", "EUR 5", "cvv", "42."]  # what may follow a value and stays
    texts = [*values, *rest, *(f"{a} {b}" for a in values for b in values + rest)]
    out = dict(zip(texts, (r.text for r in pseudonyms.pseudonymize(table(spark, texts), "k").orderBy("doc_id").collect())))
    shape = re.compile("[0-9A-Za-z]+")
    assert [v for v in values if out[v] == v or shape.sub("x", out[v]) != shape.sub("x", v)] == [] and [x for x in rest if out[x] != x] == []
    wrong = [(a, b) for a in values for b in values + rest if out[f"{a} {b}"] != f"{out[a]} {out[b]}"]
    assert not wrong


def test_links_ignore_capitals_and_dates_stay_plausible(spark):
    texts = ["jo@x.com", "Jo@X.com", "2001:DB8::A1", "2001:db8::a1", *(f"20{y:02}-02-28" for y in range(30)), "12:30:45", "std::ab", "1 600 700"]
    out = [r.text for r in pseudonyms.pseudonymize(table(spark, texts), "k").orderBy("doc_id").collect()]
    assert out[0] == out[1].lower() != texts[0] and out[1][0].isupper()
    assert out[3] == out[2].lower() != texts[3]
    assert all("1930" <= x[:4] <= "2029" for x in out[4:34]) and out[34:] == texts[34:]


def test_permutations_never_merge_values(spark):
    days = spark.range(3000).select(F.date_format(F.date_from_unix_date(F.col("id").cast("int")), "yyyy-MM-dd").alias("v"))
    assert days.select(pseudonyms.date(F.col("v"), "k")).distinct().count() == 3000
    codes = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("v"))
    assert codes.select(pseudonyms.permute_symbols(F.col("v"), "k").alias("p")).distinct().filter("p rlike '^[0-9]{3}$'").count() == 1000


def test_boilerplate_leaves_one_copy(spark):
    texts = [f"Subscribe now \nown line {i}" for i in range(12)] + ["rare\nrare"]
    docs = table(spark, texts, source=[f"s{i}" for i in range(12)] + ["s0"])
    out = [r.text for r in boilerplate.remove_boilerplate(docs).orderBy("doc_id").collect()]
    assert out == [texts[0], *(f"own line {i}" for i in range(1, 12)), texts[12]]
    assert boilerplate.remove_boilerplate(docs, min_sites=13).filter("lines_removed > 0").count() == 0


def test_languages_of_held_out_texts(spark):
    syllables = {"en": "the and ing ton wh", "de": "der und ung sch ein", "fr": "les eau oir que ent", "es": "los cion ado que mente"}

    def text(code, seed):
        rng = random.Random(f"{code}{seed}")
        return " ".join("".join(rng.choices(syllables[code].split(), k=rng.randint(1, 3))) for _ in range(40))

    pairs = [(code, text(code, i)) for i in range(60) for code in syllables]
    docs = table(spark, [t for _, t in pairs], lang=[c for c, _ in pairs]).withColumn("key", F.col("doc_id"))
    model = language.train(docs.filter("doc_id < 160"))
    rest = language.identify(docs.filter("doc_id >= 160"), model, ["lang"]).collect()
    assert sum(r.lang == r.lang_pred for r in rest) >= 0.95 * len(rest)
    assert all(0 <= r.score <= 1 for r in rest)


SCRIPTS = {"spaced": prose(1, 3000).replace("w1", " \n w1"), "unspaced": "".join(random.Random(2).choices("漢字仮名交文、。", k=20_000)),
           "signs": "".join(random.Random(3).choices("ab1 .,'s\n-é", k=20_000))}


@pytest.mark.parametrize("script", SCRIPTS)
def test_edited_token_trees_equal_counting_anew(script):
    encoder, rng, text = Encoder(BYTE_BPE), random.Random(3), SCRIPTS[script]
    assert max(map(len, token_trees.cut(text))) < 1_200
    tree = token_trees.TokenTree.of(text, encoder)
    for _ in range(40):
        places = sorted(rng.sample(range(len(text) + 1), 2 * rng.randint(1, 6)))
        edits = [(a, min(b, a + rng.choice([0, 1, 5, 2500])), rng.choice(["", " ", "x", "'s new\n\n", "  ", "字"])) for a, b in zip(places[::2], places[1::2])]
        expected = text
        for a, b, new in reversed(edits):
            expected = expected[:a] + new + expected[b:]
        text, encoded = tree.edit(text, edits, encoder)
        assert text == expected and tree.tokens == len(encoder.encode(text))
        assert encoded <= min(len(text), 2_600 * len(edits) + sum(len(new) for *_, new in edits))


def test_deleting_repeated_lines_encodes_no_more_than_the_text():
    encoder, text = Encoder(BYTE_BPE), "\n".join(f"line {i % 50} of many" for i in range(20_000))
    tree = token_trees.TokenTree.of(text, encoder)
    left, encoded = tree.edit(text, token_trees.repeated_lines(text), encoder)
    assert left.count("\n") == 49 and tree.tokens == len(encoder.encode(left)) and encoded <= len(left) + 1_200


def test_changed_texts_are_counted_from_stored_segments(spark):
    texts = [*SCRIPTS.values(), None, "", "new"]
    counted = token_trees.count_edited(table(spark, texts[:5]), token_trees.repeated_lines, BYTE_BPE)
    whole = {r.doc_id: sum(r.segment_chars) for r in counted.collect()}
    before = [texts[0], texts[1], texts[2]]
    for i, t in enumerate(before):
        for a, b, _ in reversed(token_trees.repeated_lines(t)):
            t = t[:a] + t[b:]
        assert whole[i] == len(t)
        texts[i] = t[:9_000] + " changed" + t[9_003:]
    encoder = Encoder(BYTE_BPE)
    for r in token_trees.recount(table(spark, texts), counted, BYTE_BPE).collect():
        assert r.tokens == len(encoder.encode(texts[r.doc_id] or "")) and r.chars_encoded <= 4_000


def test_short_documents_fill_their_sequences(spark):
    out = packing.packed_documents(table(spark, [prose(i, 3) for i in range(3000)]), BYTE_BPE)
    sizes = [r.n for r in out.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()]
    assert sum(sizes) >= 0.97 * packing.MAX_TOKENS * (len(sizes) - 1)


def test_marks_are_single_tokens():
    whole, encoder = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json")), Encoder(BYTE_BPE, END_OF_TEXT)
    mark = "<|endoftext|>"
    for text in [mark, f"first part{mark}second", f"a  {mark}  b \n{mark}{mark}", "<|endof text|>", f"x {mark} y"]:
        assert list(encoder.encode(text)) == whole.encode(text, add_special_tokens=False).ids


def test_encoder_equals_the_published_tokenizer():
    whole = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    encoder = Encoder(BYTE_BPE)
    for text in ["", " ", "a  b\n\n c \t\td  ", "I'll don't 'RE 12x!!", "漢字 é  x", *map(str, ODD)]:
        assert list(encoder.encode(text)) == whole.encode(text, add_special_tokens=False).ids


def test_archives_round_trip(spark):
    pages = [(3, "http://a/ b", "<p>WARC/1.1\r\n\r\nx</p>"), (1, None, "same é"), (2, "u", "same é"), (9, "u", None), (7, "u", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = run_folder(spark, "archive-test")
    warc.write_pages(frame, path)
    out = {r.page_id: r for r in warc.page_records(spark, path).collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (out[i].payload_bytes, out[i].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    assert {i: r.refers_to for i, r in out.items()} == {1: None, 2: 1, 3: None, 7: None, 9: 7}
    one = warc.read_archives(spark, path).filter(F.col("page_id") == "3").collect()
    assert [r.payload.decode() for r in one] == [pages[0][2]] and one[0].target_uri == "http://a/%20b"
    every = warc.read_archives(spark, path, payload=False).collect()
    assert len({r.record_id for r in every}) == len(pages) and all(r.payload is None for r in every)
    text = b"".join(gzip.open(f).read() for f in glob.glob(f"{path}/*.gz"))
    assert text.count(b"WARC-Date: 20") == len(pages) and text.count(b"WARC-Profile: ") == 2
    warc.write_pages(frame.limit(0), path + "-empty")
    assert warc.page_records(spark, path + "-empty").count() == 0


def test_archives_from_elsewhere(spark, scratch):
    """Made-up records, one with a broken length, in one gzip stream, plain, and mixed with our own."""
    def record(n, length=None):
        body = f"text {n}".encode()
        return f"WARC/1.0\r\nWARC-Type: resource\r\nPage-ID: {n}\r\nContent-Length: {length or len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"

    everything = record(1) + record(2, "many") + record(3)
    for name, data in {"a.warc.gz": gzip.compress(everything), "b.warc": everything, "c.warc.gz": warc.member(record(4)) + gzip.compress(record(5))}.items():
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(data)
    found = warc.read_archives(spark, scratch)
    assert sorted(bytes(r.payload) for r in found.filter("record_type = 'resource'").collect()) == sorted(
        [b"text 1", b"text 3"] * 2 + [b"text 4", b"text 5"])
    assert found.filter("record_type = 'malformed'").count() == 2


def test_packing_keeps_limits_and_every_token(spark):
    texts = [prose(i, random.Random(i).randint(0, 2500)) for i in range(60)] + [None]
    spans = defaultdict(list)
    sequences = defaultdict(list)
    for r in packing.packed_documents(table(spark, texts), BYTE_BPE).collect():
        spans[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    encoder = Encoder(BYTE_BPE)
    for i, text in enumerate(texts):
        ids, at = np.append(encoder.encode(text or ""), 1).astype("<u4"), 0
        for r in sorted(spans[i], key=lambda r: r.start):
            assert (r.start, bytes(r.ids), r.doc_tokens) == (at, ids[at:at + r.length].tobytes(), len(ids))
            at += r.length
        assert at == len(ids)
    for members in sequences.values():
        assert len(members) <= packing.MAX_SEGMENTS and sum(n for _, n in members) <= packing.MAX_TOKENS
        assert [o for o, _ in sorted(members)] == [sum(n for _, n in sorted(members)[:k]) for k in range(len(members))]
    demands = np.array([[5, 1, 1], [5, 1, 9], [9, 1, 1], [1, 1, 1], [1, 1, 1]])
    bins = packing.dot_product_packing(demands, np.array([10, 3, 10]))
    assert all((demands[bins == b].sum(axis=0) <= [10, 3, 10]).all() for b in set(bins))


def test_every_source_stays_within_one_block():
    rng = np.random.default_rng(1)
    cases = [[21, 1, 125, 434, 301, 22, 68, 35], [1], [1] * 50, [1, 10_000], [3, 3, 1]]
    cases += [[*rng.integers(1, 10 ** rng.integers(1, 4), rng.integers(1, 30)).tolist()] for _ in range(300)]
    for blocks in cases:
        slots, n = mixing.earliest_deadline_first(blocks), sum(blocks)
        time = np.arange(1, n + 1)
        for i, b in enumerate(blocks):
            # In units of 1 / n blocks, so that nothing is rounded.
            assert (abs(np.cumsum(slots == i) * n - time * b) < n).all()


def test_long_mixtures_repeat_the_schedule(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_CHARS", 1_000)
    monkeypatch.setattr(mixing, "PERIOD", 20)
    docs = table(spark, ["x" * 499] * 900 + ["y" * 499] * 300, source=["a"] * 900 + ["b"] * 300)
    out = mixing.mix(docs, {"a": 3, "b": 1}).orderBy("mix_slot").collect()
    done = np.cumsum([r.source == "b" for r in out])
    assert len(out) == 1200 and (abs(done - np.arange(1, 1201) / 4) <= 4).all()  # two documents a block


def test_small_sources_get_their_exact_weight(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_CHARS", 5_000)
    # Twenty sources of equal size, and one with a single short document that is due ten times.
    docs = table(spark, ["x" * 9_999] * 200 + ["y" * 9], source=[f"s{i % 20}" for i in range(200)] + ["tiny"])
    out = mixing.mix(docs, {f"s{i}": 1 for i in range(20)} | {"tiny": 0.001}).select("source", "mix_slot").collect()
    places = sorted(r.mix_slot for r in out if r.source == "tiny")
    last = max(r.mix_slot for r in out)
    assert len(places) == 10 and max(np.diff([0, *places, last])) <= 0.15 * last


def test_more_sources_than_ten_thousand(spark):
    docs = spark.range(10_050).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.col("id").cast("string").alias("source"))
    assert mixing.mix(docs).select("mix_slot").distinct().count() == 10_050


def test_mixture_reaches_its_weights_and_keeps_all(spark):
    docs = table(spark, [prose(i, 300) for i in range(400)], source=["big"] * 300 + ["small"] * 100)
    out = mixing.mix(docs, {"big": 1, "small": 1})
    sizes = dict(out.groupBy("source").agg(F.sum(F.length("text"))).collect())
    assert out.select("doc_id").distinct().count() == 400
    assert abs(sizes["big"] / sizes["small"] - 1) < 0.02
    assert sorted(r[0] for r in out.filter("source = 'big'").select("doc_id").collect()) == list(range(300))


def test_loss_bearing_tokens_have_their_own_limit(spark):
    # Ten pieces would fit by length, but only two by the tokens that bear loss.
    pieces = spark.range(40).selectExpr("id", "10L as length", "IF(id < 20, 9L, 0L) as loss_tokens").coalesce(1)
    sums = packing.pack(pieces, ["id"], max_tokens=100, max_loss_tokens=20).groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), F.sum("loss_tokens").alias("loss")).collect()
    assert all(r.tokens <= 100 and r.loss <= 20 for r in sums) and len(sums) == 10


def test_sequences_follow_the_mixture(spark):
    docs = table(spark, [prose(i, 100) for i in range(600)] + [prose(-1, 40)], source=["big"] * 600 + ["small"])
    mixed = mixing.mix(docs, {"big": 1, "small": 0.02})
    order = {(r.doc_id, r.mix_pass): r.mix_slot for r in mixed.collect()}
    assert sum(i == 600 for i, _ in order) > 5
    before, packing.WINDOW = packing.WINDOW, 50
    try:
        out = packing.packed_documents(mixed, BYTE_BPE, ["mix_slot", "mix_pass"]).collect()
    finally:
        packing.WINDOW = before
    assert len(out) == len(order)
    copies = [r.sequence_id for r in out if r.doc_id == 600]
    assert len(set(copies)) == len(copies)
    slots = defaultdict(list)
    for r in out:
        if r.doc_id < 600:
            slots[r.sequence_id].append(order[r.doc_id, 0])
    middles = [np.mean(slots[i]) for i in sorted(slots)]
    assert np.corrcoef(middles, np.arange(len(middles)))[0, 1] > 0.9


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 16))
    vectors = centres[rng.integers(0, 40, 1500)] + 0.5 * rng.standard_normal((1500, 16))
    vectors[10:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (None, [1.0] * 16), (2080, [1.0, 2.0])]
    found = defaultdict(list)
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    for r in neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for q, near in found.items():
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:20]
        hits += len(set(best) & set(near))
        assert near == sorted(near, key=lambda i: (-scores[i], i))
    assert hits >= 0.95 * 20 * len(found)


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 90), (95, 100)]
    out = dict(graph.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert out == {**{i: 0 for i in range(61)}, 90: 90, 95: 90, 100: 90}


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(9)
    texts = []
    for g in range(12):
        base = prose(100 + g, 120, 5000).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = t.lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)})
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if root[i] != root[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    for blocks in (near_duplicates.BLOCK_DOCS, 5):  # one task for each group, then pairs of blocks
        near_duplicates.BLOCK_DOCS, before = blocks, near_duplicates.BLOCK_DOCS
        out = near_duplicates.near_duplicates(table(spark, texts)).orderBy("doc_id").collect()
        near_duplicates.BLOCK_DOCS = before
        assert [r.component_id for r in out] == root
        assert [r.n_shingles for r in out] == [len(s) for s in sets]


def test_similarity_to_drop_at_can_be_chosen(spark):
    words = prose(7, 200, 10**6).split()
    # Four changed words far apart: 176 of 216 shingles in common, a similarity of 0.81.
    near = [f"new{i}" if i in (20, 60, 100, 140) else w for i, w in enumerate(words)]
    docs = table(spark, [" ".join(words), " ".join(near)])
    assert near_duplicates.keep_first(docs, percent=85).count() == 2
    assert [r.doc_id for r in near_duplicates.keep_first(docs, percent=80).collect()] == [0]
    for percent in (50, 80, 85, 95):
        bands, rows = near_duplicates.bands_and_rows(percent)
        assert (1 - (percent / 100) ** rows) ** bands <= 2e-5


def test_quality_counts_and_verdicts(spark):
    plain = [prose(i, 80) for i in range(60)]
    odd = [" ".join(f"{w}***" for w in prose(99, 80).split()), "a b c d e f g h " * 9, "x y\nx y\n \n z #$"]
    out = fertility.verdicts(table(spark, plain + odd), MULTI_BPE).orderBy("doc_id").collect()
    assert sum(r.kept for r in out[:60]) >= 59 and not any(r.kept for r in out[60:])
    assert (out[61].n_repeat_words, out[61].base_failed, out[60].base_failed) == (72, True, False)
    assert (out[62].n_words, out[62].word_chars, out[62].n_symbols, out[62].n_dup_lines) == (6, 7, 2, 1)
