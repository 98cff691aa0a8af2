"""Byte-level BPE encoding and decoding with a public vocabulary.

Merges follow a segment tree over the ranks of adjacent pairs: the root names
the leftmost pair of lowest rank, merging it changes three leaves, and their
paths to the root are updated in logarithmic time, until no pair can merge. The
trees of many word pieces are rows of one array and advance together.

The vocabulary is a ``tokenizers`` JSON file with a byte-level BPE model, whose
folder defaults to the environment variable ``TOKENIZER_DIR``. Its content is
read once on the driver and sent to the executors, which need not see the file.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statpanel.llm.words import text_slices

VOCABULARY = "byte_bpe_50k.json"
# The split pattern of this vocabulary family, with white space as Unicode defines it.
PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NO_PAIR = np.iinfo(np.int64).max
CELLS_AT_ONCE = 1 << 21
CACHED_PIECES = 1 << 18


def vocabulary_json(path: str | None = None) -> str:
    """The text of a vocabulary file; by default the 50k byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        vocabulary = spec["model"]["vocab"]
        byte_of = {c: b for b, c in _byte_characters().items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.byte_ids = np.array([vocabulary[c] for _, c in sorted(_byte_characters().items())], dtype=np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        self.cache: dict[str, bytes] = {}
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids, ``NO_PAIR`` where there is none or an id is negative."""
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.ranks[at], NO_PAIR)

    def _merge(self, pieces: list[bytes], leaves: int) -> list[bytes]:
        """Encode pieces of at most ``leaves`` bytes, a power of two; returns int32 ids as bytes."""
        n, depth = len(pieces), leaves.bit_length() - 1
        ids = np.full((n, leaves + 1), -1, dtype=np.int64)
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        ids[np.arange(leaves + 1) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        # Symbols keep their first byte's place; before and after link the ones that are left.
        after = np.tile(np.arange(1, leaves + 2), (n, 1))
        before = np.tile(np.arange(-1, leaves), (n, 1))
        place = np.arange(leaves)
        tree = np.full((n, 2 * leaves), NO_PAIR, dtype=np.int64)
        ranks = self._pair_ranks(ids[:, :-1], ids[:, 1:])
        tree[:, leaves:] = np.where(ranks == NO_PAIR, NO_PAIR, ranks * leaves + place)
        for level in range(depth - 1, -1, -1):
            first = 1 << level
            tree[:, first : 2 * first] = np.minimum(tree[:, 2 * first : 4 * first : 2], tree[:, 2 * first + 1 : 4 * first : 2])
        row = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(row):
            rank, left = np.divmod(tree[row, 1], leaves)
            right = after[row, left]
            following = after[row, right]
            ids[row, left] = self.merged[rank]
            ids[row, right] = -1
            after[row, left] = following
            before[row, np.minimum(following, leaves)] = left
            previous = before[row, left]
            start = np.maximum(previous, 0)
            into = np.where(previous < 0, NO_PAIR, self._pair_ranks(ids[row, start], ids[row, left]))
            out = self._pair_ranks(ids[row, left], ids[row, np.minimum(following, leaves)])
            self._update(tree, row, right + leaves, np.full(len(row), NO_PAIR))
            self._update(tree, row, left + leaves, np.where(out == NO_PAIR, NO_PAIR, out * leaves + left))
            inner, into = previous >= 0, np.where(into == NO_PAIR, NO_PAIR, into * leaves + start)
            self._update(tree, row[inner], start[inner] + leaves, into[inner])
            row = row[tree[row, 1] != NO_PAIR]
        kept = ids[:, :-1] >= 0
        data = ids[:, :-1][kept].astype(np.int32).tobytes()
        ends = (np.cumsum(kept.sum(axis=1)) * 4).tolist()
        return [data[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    @staticmethod
    def _update(tree: np.ndarray, row: np.ndarray, node: np.ndarray, value: np.ndarray) -> None:
        """Set one leaf in each given row and renew its path to the root."""
        tree[row, node] = value
        while len(node) and node[0] > 1:
            node = node >> 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    def _learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces that the cache lacks, in groups of similar length."""
        groups: dict[int, tuple[list[str], list[bytes]]] = {}
        for piece in pieces:
            data = piece.encode()
            texts, encoded = groups.setdefault((len(data) - 1).bit_length() or 1, ([], []))
            texts.append(piece)
            encoded.append(data)
        for depth, (texts, encoded) in groups.items():
            step = max(1, CELLS_AT_ONCE >> depth)
            for k in range(0, len(texts), step):
                self.cache.update(zip(texts[k : k + step], self._merge(encoded[k : k + step], 1 << depth), strict=True))

    def _pieces(self, text: str) -> list[str]:
        if self.split is None or not any(token in text for token in self.special):
            return PIECE.findall(text)
        parts = self.split.split(text)
        return [p for k, part in enumerate(parts) for p in ([part] if k % 2 else PIECE.findall(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, as the bytes of an int32 array."""
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        self.cache.update({t: np.array([i], np.int32).tobytes() for t, i in self.special.items()})
        pieces = [self._pieces(t) for t in texts]
        self._learn(set().union(*pieces).difference(self.cache))
        return [b"".join(map(self.cache.__getitem__, found)) for found in pieces]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are not UTF-8 become the replacement character."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _bpe(content: str) -> ByteBpe:
    return ByteBpe(content)


def _encoder(shared) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(shared.value)
        for batch in batches:
            for piece in text_slices(batch, "text"):
                ids = bpe.encode([t or "" for t in piece.column("text").to_pylist()])
                offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                carried = [c for c in piece.schema.names if c.startswith("carried")]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(offsets), values), *map(piece.column, carried)],
                    ["token_ids", *carried],
                )

    return rows


def _decoder(shared) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                piece = batch.slice(start, 256)
                texts = [None if not x.is_valid else bpe.decode(x.values.to_pylist()) for x in piece.column("token_ids")]
                yield piece.append_column("decoded", pa.array(texts, pa.string()))

    return rows


def encode_texts(
    docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", carry: tuple[str, ...] = ()
) -> DataFrame:
    """One row per input row: the id, the columns in ``carry`` and ``token_ids``.

    ``vocabulary`` is the text of the vocabulary file. A special token's string
    in a text becomes that token. Null and empty texts have no tokens; an empty
    table gives an empty result.
    """
    names = [id_column, *carry]
    inputs = docs.select(F.col(text_column).alias("text"), *[F.col(c).alias(f"carried{k}") for k, c in enumerate(names)])
    types = "".join(f", carried{k} {docs.schema[c].dataType.simpleString()}" for k, c in enumerate(names))
    encoded = inputs.mapInArrow(_encoder(docs.sparkSession.sparkContext.broadcast(vocabulary)), "token_ids array<int>" + types)
    return encoded.select(*[F.col(f"carried{k}").alias(c) for k, c in enumerate(names)], "token_ids")


def decode_tokens(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its column ``token_ids``; null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(_decoder(shared), schema + ", decoded string")
