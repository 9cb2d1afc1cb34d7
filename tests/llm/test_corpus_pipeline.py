"""Stages of the corpus pipeline on small tables made up for the tests."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from barforge.llm import jobs, pieces
from barforge.sources.tables import read_table


def test_documents_without_any_label_stay(spark):
    docs = spark.createDataFrame([(1, "a story", None), (2, "12 !?", None), (3, None, "en"), (4, "собака", None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 4}


def test_whole_pipeline(spark, sf001):
    """Every id list decodes to a part of one document, copies are gone, and every source has its part."""
    ids = corpus_pipeline.run(spark, sf001)
    assert ids.columns == ["doc_id", "ids"]
    docs = {r.doc_id: r for r in read_table(spark, sf001, "documents").collect()}
    parts = pieces.decode_ids(ids, jobs.tokenizer_file(jobs.PIECE_MODEL)).collect()
    taken = Counter()
    for r in parts:
        assert r.text in docs[r.doc_id].text
        taken[docs[r.doc_id].source] += len(r.text.split())
    texts = [docs[i].text for i in {r.doc_id for r in parts}]
    assert len(texts) == len(set(texts)) and len(texts) > len(docs) / 2
    assert set(taken) == {r.source for r in docs.values()}
