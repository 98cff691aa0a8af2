"""The main text of web pages, found by a linear-chain conditional random field.

A page is a sequence of text blocks. Each is described by the elements around it
(their names and the words of their class, id and role) and by its own look:
length, links, punctuation and digits. The field was trained on labelled pages;
the most probable labelling of the whole page (Viterbi) says which blocks are
main text, so a short line amid an article counts as part of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statpanel.llm import crf
from statpanel.llm.pages import Block, labelled_pages, read_blocks
from statpanel.llm.words import text_slices

FEATURES = 1 << 14


@dataclass
class PageModel:
    weights: np.ndarray
    transitions: np.ndarray


def _number(name: str) -> int:
    return crc32(name.encode()) % (FEATURES - 1) + 1


def block_features(block: Block) -> list[int]:
    text = block.text
    look = (
        f"words {min(6, text.count(' ').bit_length())}",
        f"links {round(4 * block.linked / len(text))}",
        f"end {text[-1] in '.!?:;…'}",
        f"digits {4 * sum(map(str.isdigit, text)) > len(text)}",
        f"innermost {next((n for n in reversed(block.inside) if n[0] != '.'), '')}",
    )
    return [*map(_number, look), *map(_number, block.inside)]


def _table(pages: Iterable[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all blocks, padded with 0, and the pages' offsets."""
    rows, offsets = [], [0]
    for page in pages:
        rows += map(block_features, page)
        offsets.append(len(rows))
    table = np.zeros((len(rows), max(map(len, rows), default=1)), dtype=np.int64)
    for k, row in enumerate(rows):
        table[k, : len(row)] = row
    return table, np.array(offsets)


def train_page_model(pages: Iterable[list[tuple[Block, int]]] | None = None) -> PageModel:
    """Fit on pages of (block, 1 for main text or 0) pairs; by default on made-up layouts."""
    pages = list(labelled_pages() if pages is None else pages)
    features, offsets = _table([[b for b, _ in page] for page in pages])
    labels = np.array([y for page in pages for _, y in page], dtype=np.int64)
    return PageModel(*crf.train(features, labels, offsets, FEATURES, 2, epochs=10, sequences_at_once=64))


def main_blocks(model: PageModel, pages: list[list[Block]]) -> list[list[str]]:
    """The texts of each page's main blocks, in page order."""
    features, offsets = _table(pages)
    if not len(features):
        return [[] for _ in pages]
    labels = crf.best_labels(model.weights[features].sum(axis=1), model.transitions, offsets)
    return [[b.text for b, y in zip(page, labels[at:], strict=False) if y] for page, at in zip(pages, offsets, strict=False)]


def _extractor(shared) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch, "html"):
                found = main_blocks(shared.value, [read_blocks(h) for h in piece.column("html").to_pylist()])
                texts = [" ".join(blocks) for blocks in found]
                carried = [c for c in piece.schema.names if c != "html"]
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), *map(piece.column, carried)], ["text", *carried])

    return rows


def extract_main_text(
    pages: DataFrame, model: PageModel, html_column: str = "html", carry: tuple[str, ...] = ("page_id", "url")
) -> DataFrame:
    """One row per page: the columns in ``carry`` and ``text``, its main blocks joined by one space.

    White space inside a block becomes one space. A null or empty page, and one
    without main text, gives an empty text. An empty table gives an empty result.
    """
    inputs = pages.select(F.col(html_column).alias("html"), *[F.col(c).alias(f"carried{k}") for k, c in enumerate(carry)])
    types = "".join(f", carried{k} {pages.schema[c].dataType.simpleString()}" for k, c in enumerate(carry))
    shared = pages.sparkSession.sparkContext.broadcast(model)
    found = inputs.mapInArrow(_extractor(shared), "text string" + types)
    return found.select(*[F.col(f"carried{k}").alias(c) for k, c in enumerate(carry)], "text")
