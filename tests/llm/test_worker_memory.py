"""Working memory of the functions that Python workers run over batches of texts."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from statpanel.llm.bpe import _encoder, vocabulary_json
from statpanel.llm.language import FEATURES, LanguageModel, _predictor
from statpanel.llm.near_duplicates import _parts_of_texts


class Shared:
    def __init__(self, value):
        self.value = value


MODEL = LanguageModel(["de", "en", "es", "fr"], np.zeros((FEATURES, 4), np.float32), np.zeros((4, 4)))
WORKERS = {
    "near duplicates": (lambda: _parts_of_texts, 40),
    "language": (lambda: _predictor(Shared(MODEL)), 70),
    "tokens": (lambda: _encoder(Shared(vocabulary_json())), 40),
}


@pytest.mark.parametrize("name", WORKERS)
def test_memory_over_a_large_batch(name):
    make, limit_mb = WORKERS[name]
    rng = np.random.default_rng(5)
    texts = [" ".join(f"word{k}" for k in rng.integers(0, 5000, 300)) for _ in range(2500)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["row", "text"])
    rows = make()
    for _ in rows(iter([batch.slice(0, 1)])):  # what a worker loads once is not counted
        pass
    tracemalloc.start()
    try:
        for _ in rows(iter([batch])):
            pass
        peak_mb = tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()
    assert peak_mb < limit_mb
