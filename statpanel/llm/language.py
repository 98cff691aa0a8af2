"""Language identification for texts that may switch languages.

A linear-chain conditional random field labels every word. A word's features
are its prefixes and suffixes, its character n-grams and the word itself (a
learned lexicon); learned transitions say how often the language changes
between neighbours. Forward-backward gives each word's language probabilities,
and a text's language is the one with the largest mean over its words.

The model is fitted on passages of labelled texts, some of them joined from two
languages. How many texts are read for that is bounded by ``max_texts``;
prediction reads every word of every text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statpanel.llm import crf
from statpanel.llm.words import Words, find_words, mix, text_slices, word_hashes

UNKNOWN = "und"
FEATURES = 1 << 18
EDGE = 12  # n-grams come from a word's first and last 12 bytes, which are all of it
PIECE = 2 * EDGE
CHANCES = 1 << 60
AT_ONCE = 1 << 14
SLICE_BYTES = 1 << 21  # steps along the chains cost the same for few texts as for many
PASSAGE_WORDS = 40
PASSAGES_PER_TEXT = 4


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def find_pieces(texts: pa.Array) -> Words:
    """The words of the texts, with runs of over 24 bytes cut into pieces that are labelled like words.

    Languages written without spaces have a clause or more in a run.
    """
    words = find_words(texts)
    parts = -(-(words.ends - words.starts) // PIECE)
    before = np.concatenate([[0], np.cumsum(parts)])
    starts = np.repeat(words.starts, parts) + PIECE * (np.arange(before[-1]) - np.repeat(before[:-1], parts))
    return Words(words.data, starts, np.minimum(starts + PIECE, np.repeat(words.ends, parts)), before[words.offsets])


def training_chance(texts: int, share: float) -> int:
    """How many of 2**60 equal parts of the hash range choose about ``share`` of so many texts."""
    return int(min(1.0, share / texts) * CHANCES)


def word_features(words: Words, pick: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Feature numbers of the picked words, padded with 0."""
    starts, ends = words.starts[pick][:, None], words.ends[pick][:, None]
    data = np.concatenate([words.data, [0]]).astype(np.uint64)
    ahead = starts + np.arange(EDGE)
    head = np.where(ahead < ends, data[np.minimum(ahead, len(data) - 1)], np.uint64(0))
    behind = ends - np.arange(1, EDGE + 1)
    tail = np.where(behind >= starts + EDGE - 2, data[np.maximum(behind, 0)], np.uint64(0))
    codes = []
    for side, edge in enumerate((head, tail)):
        three = (edge[:, :-2] << np.uint64(16)) | (edge[:, 1:-1] << np.uint64(8)) | edge[:, 2:]
        codes.append(np.where(edge[:, 2:] > 0, three * np.uint64(8) + np.uint64(side), np.uint64(0)))
    last = data[np.maximum(ends - np.arange(1, 4), 0)]
    last = np.where(ends - np.arange(1, 4) >= starts, last, np.uint64(0))
    for kind, (edge, size) in enumerate(((head, 2), (head, 3), (last, 2), (last, 3)), start=2):
        code = np.zeros(len(pick), dtype=np.uint64)
        for k in range(size):
            code = (code << np.uint64(8)) | edge[:, k]
        codes.append((code * np.uint64(8) + np.uint64(kind))[:, None])
    codes.append((hashes[pick] | np.uint64(7))[:, None])
    codes = np.concatenate(codes, axis=1)
    return np.where(codes > 0, mix(codes) % np.uint64(FEATURES - 1) + np.uint64(1), np.uint64(0)).astype(np.int64)


def _word_scores(model: LanguageModel, words: Words) -> np.ndarray:
    hashes = word_hashes(words)
    _, pick, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    scores = np.empty((len(pick), len(model.languages)))
    for k in range(0, len(pick), AT_ONCE):
        part = pick[k : k + AT_ONCE]
        scores[k : k + len(part)] = model.weights[word_features(words, part, hashes)].sum(axis=1)
    return scores[inverse]


def fit_language_model(
    labelled: DataFrame, text_column: str = "text", label_column: str = "lang", max_texts: int = 2000, seed: int = 0
) -> LanguageModel:
    """Fit on at most about ``max_texts`` of the labelled texts, chosen by a hash of the text.

    Rows with a null text or label are left out, and equal rows count once. Each
    language gets an equal share of the sample as far as it has that many texts.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).alias("lang"))
    rows = rows.where("text is not null and lang is not null").withColumn("key", F.xxhash64("text"))
    counts = {r.lang: r.n for r in rows.select("key", "lang").distinct().groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0)), np.zeros((0, 0)))
    share = max_texts / len(languages)
    limit = F.create_map(*[F.lit(x) for lang in languages for x in (lang, training_chance(counts[lang], share))])
    # Only passages travel to the driver, cut at places that the text's hash chooses.
    words = F.split("text", "[ \t-\r]+")
    place = lambda k: F.pmod(F.xxhash64("text", F.lit(k)), F.greatest(F.size("words") - PASSAGE_WORDS, F.lit(1))) + 1
    chosen = rows.where(F.pmod("key", F.lit(CHANCES)) < limit[F.col("lang")]).withColumn("words", words)
    cut = F.array(*[F.array_join(F.slice("words", place(k).cast("int"), PASSAGE_WORDS), " ") for k in range(PASSAGES_PER_TEXT)])
    once = chosen.select("key", "lang", cut.alias("passages")).dropDuplicates(["key", "lang"])
    passages = once.select("lang", F.explode("passages").alias("text")).collect()
    rng = np.random.default_rng(seed)
    passages = [passages[k] for k in rng.permutation(len(passages))]
    found = find_pieces(pa.array([p.text for p in passages], pa.string()))
    sizes = np.diff(found.offsets)
    labels = np.repeat([languages.index(p.lang) for p in passages], sizes)
    # Half of the passages are joined in pairs, so that changes of language are seen.
    half = len(passages) // 4 * 2
    offsets = np.concatenate([found.offsets[:half:2], found.offsets[half:]])
    hashes, every = word_hashes(found), np.arange(len(found.starts))
    parts = [word_features(found, every[k : k + AT_ONCE], hashes).astype(np.int32) for k in range(0, len(every), AT_ONCE)]
    features = np.concatenate(parts) if parts else np.zeros((0, 1), np.int32)
    weights, transitions = crf.train(features, labels, offsets, FEATURES, len(languages), epochs=4, seed=seed)
    return LanguageModel(languages, weights.astype(np.float32), transitions)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _predictor(shared) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for piece in text_slices(batch, "text", SLICE_BYTES):
                words = find_pieces(piece.column("text"))
                known = np.array([_has_letter(t) for t in piece.column("text").to_pylist()], dtype=bool)
                names, score = np.full(piece.num_rows, UNKNOWN, dtype=object), np.zeros(piece.num_rows)
                if model.languages and len(words.starts):
                    chance, _ = crf.marginals(_word_scores(model, words), model.transitions, words.offsets)
                    total = np.zeros((len(chance) + 1, chance.shape[1]))
                    np.cumsum(chance, axis=0, out=total[1:])
                    mean = (total[words.offsets[1:]] - total[words.offsets[:-1]]) / np.maximum(np.diff(words.offsets), 1)[:, None]
                    names[known] = np.array(model.languages, dtype=object)[mean.argmax(axis=1)][known]
                    score[known] = np.clip(mean.max(axis=1), 0, 1)[known]
                carried = [c for c in piece.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()), pa.array(score), *map(piece.column, carried)],
                    ["lang_pred", "score", *carried],
                )

    return rows


def predict_language(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text", carry: tuple[str, ...] = ()
) -> DataFrame:
    """One row per input row: the id, the columns in ``carry``, ``lang_pred`` and ``score``.

    ``score`` is the mean probability of the predicted language over the words.
    A null text, a text without letters and any text under a model without
    languages give ``und`` and 0. An empty table gives an empty result.
    """
    names = [id_column, *carry]
    inputs = docs.select(F.col(text_column).alias("text"), *[F.col(c).alias(f"carried{k}") for k, c in enumerate(names)])
    types = "".join(f", carried{k} {docs.schema[c].dataType.simpleString()}" for k, c in enumerate(names))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    predicted = inputs.mapInArrow(_predictor(shared), "lang_pred string, score double" + types)
    return predicted.select(*[F.col(f"carried{k}").alias(c) for k, c in enumerate(names)], "lang_pred", "score")
