"""Lookups of keys for wide rows, with keys too many to broadcast."""

import pytest
from pyspark.sql import functions as F

from sitewatch.llm import tables


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_lookup_through_a_key_filter(spark, monkeypatch, how):
    rows = spark.range(30_000).select(F.when(F.col("id") % 100 != 7, F.col("id") % 20_000).alias("key"), F.col("id").alias("text"))
    found = tables.stored(spark.range(0, 40_000, 9).select(F.col("id").alias("key"), (-F.col("id")).alias("value")), "found-test")
    want = rows.join(found, "key", how)
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    got = tables.looked_up(rows, found, "key", how)
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_few_other_rows_pass_a_key_filter(spark):
    keys = spark.range(5_000).select(F.concat(F.lit("k"), "id").alias("key"))
    chunks, is_set = tables.key_filter(keys, 5_000)
    passed = lambda rows: rows.join(F.broadcast(chunks), is_set(F.col("key")), "left_semi").count()
    assert passed(keys) == 5_000
    assert passed(spark.range(10_000).select(F.concat(F.lit("other"), "id").alias("key"))) < 1_000


def test_no_keys(spark):
    chunks, is_set = tables.key_filter(spark.range(0), 0)
    assert spark.range(100).join(chunks, is_set(F.col("id")), "left_semi").count() == 0
