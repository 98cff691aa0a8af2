"""Lengths of documents in flat token files that the test writes."""

from __future__ import annotations

import numpy as np
import pytest

from statpanel.llm.token_files import document_lengths


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_documents_across_blocks(spark, scratch_dir, block):
    rng = np.random.default_rng(block)
    expected = {}
    for name in ("one", "two", "three"):
        lengths = rng.choice([0, 1, 2, 5, 30], size=40)
        tokens = np.concatenate([np.append(rng.integers(1, 9, n), 0) for n in lengths])
        if name == "two":
            tokens, lengths = np.append(tokens, [4, 4]), np.append(lengths, 2)
        tokens.astype("<u2").tofile(f"{scratch_dir}/{name}.bin")
        expected[name] = lengths.tolist()
    open(f"{scratch_dir}/empty.bin", "wb").close()
    got: dict[str, dict[int, int]] = {}
    for r in document_lengths(spark, scratch_dir, 0, block_tokens=block).collect():
        got.setdefault(r.path.rsplit("/")[-1][:-4], {})[r.document] = r.n_tokens
    assert {k: [v[i] for i in range(len(v))] for k, v in got.items()} == expected


def test_half_a_token_is_an_error(spark, scratch_dir):
    with open(f"{scratch_dir}/x.bin", "wb") as file:
        file.write(b"abc")
    with pytest.raises(Exception, match="multiple of 2"):
        document_lengths(spark, scratch_dir, 0).collect()
