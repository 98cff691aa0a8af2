"""Removal of repeated lines against a plain pass over all documents."""

from __future__ import annotations

import os
import random

from statpanel.llm.lines import without_repeated_lines

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, min_chars=10):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)

    first = {}
    for doc, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or first[key(x)] == doc]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def found(spark, rows, **options):
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return sorted((tuple(r) for r in without_repeated_lines(frame, **options).collect()), key=str)


def test_equals_a_plain_pass(spark):
    rng = random.Random(1)
    shared = [f"A line that recurs {k}" for k in range(40)] + ["short", "ÀÉÎ ÕÜ ñandú K", "àéî õü ñandú k", "exactly 10", "only 9 ch"]
    rows = []
    for k in range(200):
        lines = [rng.choice(shared) if rng.random() < 0.5 else f"own {k} {rng.random()}" for _ in range(rng.choice((1, 3, 70, 200)))]
        lines = [rng.choice((str.upper, str.lower, str))(x) if x.isascii() else x for x in lines]
        rows.append((k * 7 % 200, "\n".join(rng.choice(("", " ", "\t", "\r", "\x0b")) + x + rng.choice(("", "\r", "  ")) for x in lines)))
    rows += [(900, None), (901, ""), (902, "\n\n"), (903, "the very same line\n" * 300), (904, "the very same line"), (904, "the very same line")]
    rows += [rows[5], (rows[6][0], "another text under a known id\nexactly 10"), (None, rows[7][1]), (None, "a line without an id")]
    assert found(spark, rows) == brute_force(rows)
    assert found(spark, rows, min_chars=1) == brute_force(rows, 1)


def test_one_line_in_every_document(spark):
    rows = [(k, f"All rights reserved.\nown line number {k}") for k in range(3000)]
    got = found(spark, rows)
    assert got == brute_force(rows)
    assert sum(r[3] for r in got) == 2999


def test_empty_table_and_clashing_columns(spark):
    assert found(spark, []) == []
    rows = [(1, "one line of text", 5, "x"), (2, "one line of text", 6, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, line int, row string")
    got = sorted(tuple(r) for r in without_repeated_lines(frame, carry=("line", "row")).collect())
    assert got == [(1, 5, "x", "one line of text", 1, 0), (2, 6, None, "", 1, 1)]


def test_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()]
    assert sorted((tuple(r) for r in without_repeated_lines(docs).collect()), key=str) == brute_force(rows)
