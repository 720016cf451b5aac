"""The corpus pipeline as a whole, on made-up documents."""

import numpy as np
from pyspark.sql import functions as F
from test_corpus import BYTE_BPE, ODD, prose, table

import corpus_pipeline
from ledgerspark.llm import queries
from ledgerspark.llm.tokens import Encoder


def test_documents_become_training_sequences(spark, scratch):
    good = [prose(i, 120) for i in range(80)]
    texts = ODD + good + [good[3], good[5] + " one more word"] + [f"w1 w2 w3 ### $$$ {'%%% ' * 60}"]
    docs = table(spark, texts, ids=[None, *range(1, len(texts))], source=[None] + [f"s{i % 3}" for i in range(len(texts) - 1)])
    docs.write.parquet(f"{scratch}/documents.parquet")
    out = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in out}
    first = len(ODD)
    assert len(kept & set(range(first, first + 80))) >= 78 and not kept & {1, 2, 3, len(texts) - 1, len(texts) - 2, len(texts) - 3}
    encoder = Encoder(BYTE_BPE)
    ids = np.frombuffer(next(r.ids for r in out if r.doc_id == first + 7), "<u4")
    assert list(ids) == [*encoder.encode(texts[first + 7]), 1]


def test_pipeline_and_queries_without_documents(spark, scratch):
    table(spark, []).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
    for query in (queries.packed_sequences, queries.source_mixture, queries.near_duplicate_groups, queries.document_quality,
                  queries.documents_without_boilerplate, queries.middles_moved, queries.document_licenses):
        assert query(spark, scratch).count() == 0


def test_held_out_documents_are_never_learned_from(spark, scratch):
    words = {"en": "the and with for", "de": "der und mit ein"}
    texts = [(" ".join([words[c]] * 8), c) for c in ("en", "de") for _ in range(100)]
    table(spark, [t for t, _ in texts], lang=[c for _, c in texts]).write.parquet(f"{scratch}/documents.parquet")
    out = queries.document_languages(spark, scratch).withColumn("rest", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).collect()
    assert len(out) == 200 and all(r.held_out == (r.rest == 0) and r.lang_pred == texts[r.doc_id][1] for r in out)
