"""Long word sequences that occur more than once in a corpus, by recompression.

Every text is rewritten in rounds: neighbouring symbols become one new symbol
where the hash of the first says "left" and that of the second "right", and
runs of one symbol become one as well. A new symbol's name depends only on what
it stands for, so the names agree over the whole corpus without a dictionary,
and equal passages are rewritten alike except near their ends. Each symbol
carries the range of words that its making depended on.

1. Symbols of the last round are counted over the corpus. A window of words
   that holds all that a symbol depended on, while the symbol occurs nowhere
   else, cannot occur elsewhere either. In most texts this settles everything.
2. The windows that are left are compared by a 96-bit hash of their words.

Counting looks for what occurs once, so a passage shared by any number of
texts stays one row per task and no group of copies is gathered anywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statpanel.llm.keys import join_wide, row_key
from statpanel.llm.words import coefficients, find_words, list_column, mix, text_slices, word_hashes
from statpanel.session import checkpoint_root

ROUNDS = 5
SPARE_BITS = np.uint64(16)  # symbols are counted by 48 bits; two that agree by chance only leave more windows to compare
WINDOW_WORDS = 35


def recompress(symbols: np.ndarray, text: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """Rewrite the symbol sequences of several texts.

    Returns the last symbols, their text, and the word ranges ``low``, ``high``
    that each depended on. A range reaches outside its text where the text's end
    decided something.
    """
    low, high = np.arange(len(symbols)), np.arange(len(symbols)) + 1
    left, right, run = coefficients(3, seed=2)
    for level in range(rounds):
        if not len(symbols):
            break
        together = text[1:] == text[:-1]
        side = mix(symbols + np.uint64(level)) & np.uint64(1)
        pair = together & (side[:-1] < side[1:])
        free = np.ones(len(symbols), dtype=bool)
        free[:-1] &= ~pair
        free[1:] &= ~pair
        repeat = together & free[:-1] & free[1:] & (symbols[1:] == symbols[:-1])
        # That a symbol was left alone depends on both of its neighbours.
        from_low, to_high = low.copy(), high.copy()
        from_low[1:] = np.where(free[1:], np.where(together, low[:-1], low[1:] - 1), low[1:])
        to_high[:-1] = np.where(free[:-1], np.where(together, high[1:], high[:-1] + 1), high[:-1])
        # An equal neighbour would have joined it, had that not been taken by a neighbour of its own.
        equal = together & (symbols[1:] == symbols[:-1])
        after = np.flatnonzero(equal & free[1:] & ~free[:-1]) + 1
        from_low[after] = low[after - 2]
        ahead = np.flatnonzero(equal & free[:-1] & ~free[1:])
        to_high[ahead] = high[ahead + 2]
        from_low[0] -= free[0]
        to_high[-1] += free[-1]
        first = np.flatnonzero(np.concatenate([[True], ~(pair | repeat)]))
        last = np.concatenate([first[1:], [len(symbols)]]) - 1
        length = (last - first + 1).astype(np.uint64)
        paired = mix(symbols[first] * left + symbols[last] * right)
        made = np.where(free[first], mix(symbols[first] * run + length), paired)
        symbols = np.where(first == last, symbols[first], made)
        low, high, text = from_low[first], to_high[last], text[first]
    return symbols, text, low, high


def _symbols(window: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch, "text"):
                words = find_words(piece.column("text"))
                sizes, starts = np.diff(words.offsets), words.offsets[:-1]
                symbols, text, low, high = recompress(word_hashes(words), words.text_of_word())
                use = (sizes[text] >= window) & (high - low <= window)
                use &= (low >= starts[text]) & (high <= words.offsets[1:][text])
                symbols, text, low, high = symbols[use], text[use], low[use], high[use]
                long = np.flatnonzero(sizes >= window)
                row = piece.column("row").to_numpy()
                span = ((low - starts[text]) << 8) | (high - low)
                # One more row for each text tells its length; it is kept whatever it is counted.
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([row[text], row[long]])),
                        pa.array(np.concatenate([sizes[text], sizes[long]])),
                        pa.array(np.concatenate([span, np.full(len(long), -1)])),
                        pa.array(np.concatenate([(symbols >> SPARE_BITS).astype(np.int64), row[long]])),
                    ],
                    ["row", "words", "span", "symbol"],
                )

    return rows


def _open_windows(window: int) -> Callable:
    """Per text, the ranges of window starts that no symbol of its own rules out."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, ranges = [], []
            for row, words, spans in zip(*(batch.column(c) for c in ("row", "words", "spans")), strict=True):
                spans = spans.values.to_numpy()
                spans = spans[spans >= 0]
                low, size = spans >> 8, spans & 255
                change = np.zeros(words.as_py() - window + 2, dtype=np.int64)
                np.add.at(change, np.maximum(low + size - window, 0), 1)
                np.add.at(change, np.minimum(low + 1, len(change) - 1), -1)
                found = _ranges(np.cumsum(change)[:-1] == 0)
                if len(found):
                    keep.append(row.as_py())
                    ranges.append(found)
            yield _row_ranges(keep, ranges, "open")

    return rows


def _ranges(flags: np.ndarray) -> np.ndarray:
    """Starts and ends of the stretches of true values, one after the other."""
    return np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8))).astype(np.int32)


def _row_ranges(rows: list[int], ranges: list[np.ndarray], name: str) -> pa.RecordBatch:
    offsets = np.cumsum([0, *map(len, ranges)])
    values = np.concatenate([np.zeros(0, np.int32), *ranges])
    return pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), list_column(values, offsets)], ["row", name])


def _inside(ranges: np.ndarray, size: int) -> np.ndarray:
    """Flags for 0..size-1, true inside the ranges."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, ranges[0::2], 1)
    np.add.at(change, ranges[1::2], -1)
    return np.cumsum(change)[:-1] > 0


def _window_hashes(window: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = coefficients(window, seed=3), coefficients(window, seed=4)
        for batch in batches:
            for piece in text_slices(batch, "text"):
                words = find_words(piece.column("text"))
                hashes, row = word_hashes(words), piece.column("row").to_numpy()
                ranges = [r.values.to_numpy() for r in piece.column("open")]
                starts = [np.flatnonzero(_inside(r, r[-1])) for r in ranges]
                at = np.concatenate([s + first for s, first in zip(starts, words.offsets[:-1], strict=True)])
                a, b = np.zeros(len(at), dtype=np.uint64), np.zeros(len(at), dtype=np.uint64)
                for k in range(window):
                    a += hashes[at + k] * one[k]
                    b += hashes[at + k] * two[k]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(row, [len(s) for s in starts])),
                        pa.array(np.concatenate(starts).astype(np.int32)),
                        pa.array(mix(a).astype(np.int64)),
                        pa.array((mix(b) >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                    ],
                    ["row", "start", "a", "b"],
                )

    return rows


def _covered(window: int) -> Callable:
    """Word ranges covered by the open windows that are not alone."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, ranges = [], []
            for row, open_, alone in zip(*(batch.column(c) for c in ("row", "open", "alone")), strict=True):
                repeated = _inside(open_.values.to_numpy(), open_.values[-1].as_py())
                if alone.is_valid:
                    repeated[alone.values.to_numpy()] = False
                starts = np.flatnonzero(repeated)
                if len(starts):
                    keep.append(row.as_py())
                    both = np.stack([starts, starts + window], axis=1).ravel()
                    ranges.append(_ranges(_inside(both, both[-1])))
            yield _row_ranges(keep, ranges, "repeated")

    return rows


def repeated_words(texts: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Which words of each text lie in a window of ``window`` words that occurs more than once.

    ``texts`` has a long ``row``, equal only for equal rows, and ``text``.
    Returns ``row`` and ``repeated``, the word ranges as start, end, start, end
    and so on, for texts that have any. ``window`` is at most 255.
    """
    if not 2 <= window <= 255:
        raise ValueError("a window has 2 to 255 words")
    checkpoint_root(texts.sparkSession)
    symbols = texts.mapInArrow(_symbols(window), "row long, words long, span long, symbol long")
    own = symbols.groupBy("symbol").agg(
        F.count("*").alias("n"), F.min("row").alias("row"), F.min("words").alias("words"), F.min("span").alias("span")
    )
    own = own.where("n = 1 or span < 0").groupBy("row").agg(
        F.max("words").alias("words"), F.collect_list("span").alias("spans")
    )
    candidates = own.mapInArrow(_open_windows(window), "row long, open array<int>").checkpoint()
    windows = join_wide(texts, candidates, "row").mapInArrow(_window_hashes(window), "row long, start int, a long, b int")
    alone = windows.groupBy("a", "b").agg(F.count("*").alias("n"), F.min("row").alias("row"), F.min("start").alias("start"))
    alone = alone.where("n = 1").groupBy("row").agg(F.collect_list("start").alias("alone"))
    return candidates.join(alone, "row", "left").mapInArrow(_covered(window), "row long, repeated array<int>")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(batch, "text"):
            texts, counts, removed = [], [], []
            for text, ranges in zip(piece.column("text"), piece.column("repeated"), strict=True):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                if ranges.is_valid:
                    edges = [0, *ranges.values.to_pylist(), len(words)]
                    words = [w for k in range(0, len(edges), 2) for w in words[edges[k] : edges[k + 1]]]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            carried = [c for c in piece.schema.names if c.startswith("carried")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()), pa.array(counts), pa.array(removed), *map(piece.column, carried)],
                ["kept", "n_words", "n_removed", *carried],
            )


def without_repeats(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Texts without the words that lie in a repeated window, one result row per input row.

    Returns the id, the columns named in ``carry``, ``kept`` (the remaining
    words joined by one space), ``n_words`` and ``n_removed``. A window is
    repeated when its words also start anywhere else, in the same text too, and
    is judged on the input. Null and empty texts have no words and give an empty
    ``kept``; texts shorter than a window keep every word; repeated rows lose
    whatever a window covers. An empty table gives an empty result.
    """
    names = [id_column, *carry]
    inputs = [F.col(c).alias(f"carried{k}") for k, c in enumerate(names)]
    texts = docs.select(row_key(id_column, text_column).alias("row"), F.col(text_column).alias("text"), *inputs)
    repeated = repeated_words(texts.select("row", "text"), window).checkpoint()
    types = "".join(f", carried{k} {docs.schema[c].dataType.simpleString()}" for k, c in enumerate(names))
    cut = join_wide(texts, repeated, "row", "left").mapInArrow(_cut, "kept string, n_words long, n_removed long" + types)
    return cut.select(*[F.col(f"carried{k}").alias(c) for k, c in enumerate(names)], "kept", "n_words", "n_removed")
