"""Chain inference against enumeration, and language labels on held-out texts."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from statpanel.llm import crf
from statpanel.llm.language import PASSAGE_WORDS, PASSAGES_PER_TEXT, fit_language_model, predict_language, training_chance


def test_chain_inference_equals_enumeration():
    rng = np.random.default_rng(3)
    offsets = np.array([0, 3, 3, 4, 9])
    scores, transitions = rng.normal(size=(9, 3)), rng.normal(size=(3, 3))
    chance, expected = crf.marginals(scores, transitions, offsets)
    best = crf.best_labels(scores, transitions, offsets)
    moves = np.zeros((3, 3))
    for a, b in itertools.pairwise(offsets):
        paths = list(itertools.product(range(3), repeat=b - a))
        value = np.array(
            [sum(scores[a + k, y] for k, y in enumerate(p)) + sum(transitions[x, y] for x, y in itertools.pairwise(p)) for p in paths]
        )
        weight = np.exp(value) / np.exp(value).sum()
        assert best[a:b].tolist() == list(paths[value.argmax()])
        for p, w in zip(paths, weight, strict=True):
            for k, y in enumerate(p):
                chance[a + k, y] -= w
            for x, y in itertools.pairwise(p):
                moves[x, y] += w
    assert np.allclose(chance, 0) and np.allclose(moves, expected)


def test_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(docs.where(~held_out))
    rows = predict_language(docs.where(held_out), model, carry=("lang",)).collect()
    right = np.mean([r.lang == r.lang_pred for r in rows])
    print("accuracy", right, [r for r in rows if r.lang != r.lang_pred][:20], sorted(r.score for r in rows)[:20])
    assert right >= 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    known = [("the house and the garden of them", "en"), ("der Garten und das Haus", "de"), (None, "fr"), ("le chat", None)]
    labelled = spark.createDataFrame(known * 20, "text string, lang string")
    model = fit_language_model(labelled)
    assert model.languages == ["de", "en"]
    rows = [(1, None), (2, ""), (3, "12 -- !"), (4, "the garden"), (4, "the garden"), (None, "das Haus"), (5, "und " * 20000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    got = predict_language(docs, model, carry=("text",)).collect()
    assert [(r.doc_id, r.lang_pred) for r in got] == [
        (1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (None, "de"), (5, "de"),
    ]
    assert predict_language(docs.limit(0), model).count() == 0
    empty = fit_language_model(labelled.limit(0))
    assert {r.lang_pred for r in predict_language(docs, empty).collect()} == {"und"}


def test_copies_of_a_text_are_learned_from_once(spark, monkeypatch):
    sizes, train = [], crf.train
    monkeypatch.setattr(crf, "train", lambda features, *rest, **named: sizes.append(len(features)) or train(features, *rest, **named))
    texts = [" ".join(f"{name}{k}" for k in range(60)) for name in "abcd"]
    labelled = spark.createDataFrame([(t, "en") for t in texts[:1] * 300 + texts], "text string, lang string")
    for most in (10, 1000):
        fit_language_model(labelled, max_texts=most)
    assert sizes == [4 * PASSAGES_PER_TEXT * PASSAGE_WORDS] * 2


def test_large_languages_are_learned():
    assert training_chance(10**9, 500) * 10**9 == pytest.approx(500 * 2**60)
    assert training_chance(10**13, 20) > 0
    assert training_chance(3, 500) == 2**60


def test_texts_without_spaces(spark):
    # Made-up runs that begin and end alike; only their middle tells the languages apart.
    rng = random.Random(2)
    letters = {"one": "\u4e00\u4e8c\u4e09\u56db\u4e94\u516d", "two": "\u6c34\u706b\u6728\u91d1\u571f\u65e5"}

    def run(lang):
        return "\u3042" * 4 + "".join(rng.choice(letters[lang]) for _ in range(40)) + "\u3044" * 4

    rows = [(k, run(lang), lang) for k, lang in enumerate(["one", "two"] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = predict_language(docs.where("doc_id >= 100"), fit_language_model(docs.where("doc_id < 100")), carry=("lang",)).collect()
    assert len(found) == 100 and all(r.lang == r.lang_pred for r in found)
