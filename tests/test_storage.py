"""Replays leave maintained tables unchanged."""

import os
import tempfile
from sitewatch.sources import storage


def test_append_new_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="sitewatch-append-") + "/t"
    rows = spark.createDataFrame([("a", "b1"), ("b", "b1"), ("c", "b2")], "k string, batch string")
    storage.append_new(rows, path, ["k"], ["batch"])
    again = storage.append_new(rows, path, ["k"], ["batch"])
    assert sorted(r["k"] for r in again.collect()) == ["a", "b", "c"]
    more = spark.createDataFrame([("c", "b3"), ("d", "b3")], "k string, batch string")
    final = storage.append_new(more, path, ["k"], ["batch"])
    got = sorted((r["k"], r["batch"]) for r in final.collect())
    assert got == [("a", "b1"), ("b", "b1"), ("c", "b2"), ("d", "b3")]


def test_overwrite_partitions_replaces_only_its_batches(spark):
    path = tempfile.mkdtemp(prefix="sitewatch-parts-") + "/t"
    first = spark.createDataFrame([(1, "b1"), (2, "b2")], "v int, batch string")
    storage.overwrite_partitions(first, path, "batch")
    replay = spark.createDataFrame([(3, "b2")], "v int, batch string")
    out = storage.overwrite_partitions(replay, path, "batch")
    assert sorted((r["v"], r["batch"]) for r in out.collect()) == [(1, "b1"), (3, "b2")]


BATCH_ROWS = "source string, ingestion_batch_id string, source_file string, row_no bigint"


def test_replayed_batch_without_rejects_clears_its_old_ones(spark):
    path = tempfile.mkdtemp(prefix="sitewatch-rejects-") + "/t"
    rows = spark.createDataFrame([("eu", "b1", "f", 1), ("eu", "b2", "f", 1)], BATCH_ROWS)
    storage.replace_batches(rows, path, rows)
    left = storage.replace_batches(rows.where("false"), path, rows.where("ingestion_batch_id = 'b2'"))
    assert [r["ingestion_batch_id"] for r in left.collect()] == ["b1"]


def test_tables_without_rows_can_be_read_back(spark):
    folder = tempfile.mkdtemp(prefix="sitewatch-empty-")
    none = spark.createDataFrame([], BATCH_ROWS)
    assert storage.replace_batches(none, f"{folder}/a", none).count() == 0
    assert storage.overwrite(none, f"{folder}/b").columns == none.columns
    assert storage.append_new(none, f"{folder}/c", ["row_no"], ["source"]).count() == 0
    more = spark.createDataFrame([("eu", "b1", "f", 1)], BATCH_ROWS)
    assert storage.append_new(more, f"{folder}/c", ["row_no"], ["source"]).count() == 1
