"""Which documents the copy stages of the corpus pipeline keep."""

import random

import pytest

import corpus_pipeline
from sitewatch.llm import tables

SCHEMA = "doc_id bigint, text string, key string, row string, component_id int"


@pytest.mark.parametrize("broadcast_rows", [200_000, 0])
def test_copies_are_dropped_and_the_rest_is_unchanged(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(5)
    text = lambda: " ".join(f"w{rng.randrange(900)}" for _ in range(60))
    one, other = text(), text()
    texts = {3: one, 1: one + "  ", 2: one + " end", 7: other, 5: other.replace(" ", "\n"), 6: text(), 8: None, 9: "", 4: "short one"}
    rows = [(i, t, f"k{i}", None, i) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(3)  # a repeated row
    left = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 2, 3, 4, 5, 6, 8]
    left = corpus_pipeline.drop_near_copies(spark, left, "")
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect())) == sorted(r for r in rows if r[0] in (1, 4, 5, 6, 8))
