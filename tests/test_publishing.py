"""Releases, and what changed between two versions of a table."""

import random

import pytest
from helpers import rows_of_spark

from sitewatch.operators.changes import keyed_changes, with_buckets


def contents(tables):
    return {name: sorted(map(tuple, rows.collect())) for name, rows in tables.items()}


def test_changes_lead_from_one_version_to_the_other(spark):
    rng = random.Random(1)
    versions = [{k: (rng.choice([None, "x", "y"]), rng.choice([None, 1])) for k in rng.sample(range(400), 300)} for _ in range(2)]
    versions[1] |= {k: v for k, v in versions[0].items() if k < 250}
    frames = [spark.createDataFrame([(k, *v) for k, v in each.items()], "k int, a string, b int") for each in versions]
    found = keyed_changes(*(with_buckets(f, ["k"], 64) for f in frames), ["k"]).collect()
    before, after = versions
    want = [(k, "added", *after[k]) for k in after.keys() - before.keys()]
    want += [(k, "removed", *before[k]) for k in before.keys() - after.keys()]
    want += [(k, "changed", *after[k]) for k in after.keys() & before.keys() if before[k] != after[k]]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    same = with_buckets(frames[0], ["k"])
    assert rows_of_spark(keyed_changes(same, same.repartition(3), ["k"]), ["k"]) == {}
