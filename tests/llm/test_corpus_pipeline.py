"""What the stages of the corpus pipeline keep."""

from __future__ import annotations

import corpus_pipeline


def test_one_row_of_each_group_of_near_copies_stays(spark, corpus):
    texts = [
        (None, "a unique text without an id"), (None, "another one that no other row repeats"),
        (4, "the same row twice"), (4, "the same row twice"),
        (None, "a copy with and without ids"), (9, "a copy with and without ids"), (7, "a copy with and without ids"),
        (None, "twice and never with an id"), (None, "twice and never with an id"),
    ]
    kept = corpus_pipeline.drop_near_copies(spark, corpus(texts), "").collect()
    expected = [texts[0], texts[1], texts[2], texts[6], texts[7]]
    assert sorted(((r["doc_id"], r["text"]) for r in kept), key=str) == sorted(expected, key=str)


def test_encoding_handles_missing_texts_and_empty_tables(spark, corpus):
    docs = corpus([(1, None), (2, ""), (3, "two words"), (3, "two words"), (None, "no id")])
    rows = corpus_pipeline.encode(spark, docs, "").collect()
    got = sorted(((r["doc_id"], r["n_tokens"], len(r["ids"])) for r in rows), key=str)
    assert [(i, n > 0) for i, n, _ in got] == [(1, False), (2, False), (3, True), (3, True), (None, True)]
    assert all(size == 4 * n for _, n, size in got)
    assert corpus_pipeline.encode(spark, docs.limit(0), "").count() == 0
