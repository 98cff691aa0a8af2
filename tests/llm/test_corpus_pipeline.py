"""Stages of the corpus pipeline on a few documents."""

from __future__ import annotations

from corpus_pipeline import known_language


def test_missing_language_is_named(spark):
    texts = [("the house and the garden of them", "en"), ("der Garten und das Haus", "de")] * 20
    texts += [("the garden", None), ("das Haus", None), ("12 -- !", None), (None, "en")]
    rows = [(k, text, lang, "web", len(text or "")) for k, (text, lang) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = known_language(spark, docs, "").orderBy("doc_id").collect()
    assert [r.lang for r in kept] == ["en", "de"] * 21
