"""Keyed tables that are written by key."""

from __future__ import annotations

from statpanel.sources import tables
from statpanel.sources.tables import merge_keyed, read_keyed, replace_keys

SCHEMA = "year int, name string, n int"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_change_writes_only_its_keys(spark, scratch_dir):
    start = [(y, name, y) for y in range(20) for name in ("a", "b", None)]
    first = replace_keys(spark, scratch_dir, spark.createDataFrame(start, SCHEMA), ["year", "name"])
    one = spark.createDataFrame([(3, None, 33), (3, None, 34)], SCHEMA)
    replace_keys(spark, scratch_dir, one, ["year", "name"])
    assert spark.read.parquet(f"{scratch_dir}/v=2/rows").count() == 2
    assert spark.read.parquet(f"{scratch_dir}/v=2/keys").count() == 1
    expected = [r for r in start if r[:2] != (3, None)] + [(3, None, 33), (3, None, 34)]
    assert rows(read_keyed(spark, scratch_dir)) == sorted(expected, key=str)
    gone = spark.createDataFrame([(3, None), (4, "a")], "year int, name string")
    replace_keys(spark, scratch_dir, spark.createDataFrame([(4, "a", 0)], SCHEMA), ["year", "name"], gone)
    expected = [r for r in start if r[:2] not in ((3, None), (4, "a"))] + [(4, "a", 0)]
    assert rows(read_keyed(spark, scratch_dir)) == sorted(expected, key=str)
    assert rows(first) == sorted(start, key=str)


def test_an_unfinished_version_is_ignored(spark, scratch_dir):
    replace_keys(spark, scratch_dir, spark.createDataFrame([(1, "a", 1)], SCHEMA), ["year"])
    spark.createDataFrame([(1, "a", 2, 2)], SCHEMA + ", table_version int").write.parquet(f"{scratch_dir}/v=2/rows")
    assert rows(read_keyed(spark, scratch_dir)) == [(1, "a", 1)]
    replace_keys(spark, scratch_dir, spark.createDataFrame([(1, "a", 3)], SCHEMA), ["year"])
    assert rows(read_keyed(spark, scratch_dir)) == [(1, "a", 3)]


def test_whole_versions_come_back_and_merges_keep_the_newest(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(tables, "WHOLE_AFTER", 2)
    assert read_keyed(spark, scratch_dir) is None
    for k, n in ((1, 5), (2, 1), (1, 4), (1, 6), (3, 1)):
        merged = merge_keyed(spark, scratch_dir, spark.createDataFrame([(k, "x", n)], SCHEMA), ["year"], ["n"])
    assert rows(merged) == rows(read_keyed(spark, scratch_dir)) == [(1, "x", 6), (2, "x", 1), (3, "x", 1)]
    assert spark.read.parquet(f"{scratch_dir}/v=4").count() == 2
