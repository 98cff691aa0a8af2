"""Words and their hashes, computed over whole Arrow text columns at once.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Texts stay in the UTF-8 buffer that Arrow
delivers; only byte positions and 64-bit hashes are derived, so a batch costs
a few bytes per word and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SLICE_BYTES = 1 << 20
WORDS_AT_ONCE = 1 << 16


@dataclass
class Words:
    """Word positions of several texts: word ``k`` is ``data[starts[k]:ends[k]]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray  # text i has the words offsets[i]:offsets[i + 1]

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def coefficients(n: int, seed: int = 0) -> np.ndarray:
    """``n`` fixed pseudo-random odd multipliers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of about ``max_bytes`` of text; a longer text stands alone.

    What is made of a slice takes many times its size, and so much memory stays with
    a Python worker while it waits for its next task. Arrow's share is given back after each batch.
    """
    if not batch.num_rows:
        return
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes) - sizes) // max_bytes
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [batch.num_rows]])
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Word positions in a string column; null counts as empty. ``lower`` maps A-Z to a-z."""
    texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    gap = np.ones(len(data) + 1, dtype=bool)  # gap[i]: no word goes on from byte i - 1 to byte i
    inside = ~SPACE[data]
    gap[1:-1] = ~inside[:-1] | ~inside[1:]
    gap[offsets] = True
    starts = np.flatnonzero(inside & gap[:-1])
    ends = np.flatnonzero(inside & gap[1:]) + 1
    return Words(LOWER[data] if lower else data, starts, ends, np.searchsorted(starts, offsets))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash for each word that depends on its bytes alone."""
    out = np.zeros(len(words.starts), dtype=np.uint64)
    if not len(out):
        return out
    factors = coefficients(int((words.ends - words.starts).max()))
    for k in range(0, len(out), WORDS_AT_ONCE):
        starts, ends = words.starts[k : k + WORDS_AT_ONCE], words.ends[k : k + WORDS_AT_ONCE]
        lengths = ends - starts
        first = np.cumsum(lengths) - lengths
        within = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
        values = words.data[within + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
        out[k : k + WORDS_AT_ONCE] = np.add.reduceat(values * factors[within], first)
    return mix(out)


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow list column: row i holds ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
