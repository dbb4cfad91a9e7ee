"""Sharding, mixing and packing: laws that their results keep."""

import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sitewatch.llm.mixing import mix_sources, mixed_documents
from sitewatch.llm.packing import cutting_patterns, pack_documents, text_encoder
from sitewatch.llm.sharding import assign_shards
from sitewatch.llm.text import slices

DOCS = "doc_id bigint, text string, source string, size string, h string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(4)
    rows = [(i, "w " * int(rng.integers(0, 60)), f"s{min(i % 7, 3)}", "size", "h") for i in range(600)]
    rows += [(1000, None, None, None, None), (1001, "", None, None, None), (1002, "only  words\there", "ß", "", "")]
    return spark.createDataFrame(rows, DOCS)


def test_one_more_shard_takes_rows_only_into_itself(spark, docs):
    placed = assign_shards(docs.union(docs.limit(1)), [1.0, 2.0, 0.0, 1.0]).toPandas()
    assert len(placed) == 604
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    moved = placed[placed["shard"] != placed["grown_shard"]]
    assert set(moved["grown_shard"]) == {4} and 60 < len(moved) < 190
    share = placed["shard"].value_counts(normalize=True)
    assert 2 not in share and abs(share[1] - 0.5) < 0.08
    assert assign_shards(docs.limit(0), [1.0]).count() == 0


def test_mix_meets_targets(spark, docs):
    mixed = mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert len(mixed) == 603 and mixed["copies"].between(0, 2).all()
    assert mixed["target"].groupby(mixed["source"], dropna=False).first().sum() == pytest.approx(1.5 * mixed["size"].sum())
    for _, source in mixed.groupby("source", dropna=False):
        taken = (source["size"] * source["copies"]).sum()
        assert abs(taken - source["target"].iloc[0]) <= source["size"].max() / 2 + 1
        assert source["target"].iloc[0] <= 2 * source["size"].sum() + 1e-6
    rows = mixed_documents(docs)
    assert rows.columns == docs.columns and rows.where("source = 's3'").count() > 0
    assert mix_sources(docs.limit(0)).count() == 0


def test_mix_takes_the_long_document_that_comes_nearer(spark):
    rows = [(i, "w " * (1000 if i == 7 else 1), "mostly one") for i in range(21)] + [(50, "w " * 1000, "one")]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), [1.0], share=0.75).toPandas()
    assert mixed.set_index("doc_id")["copies"][[7, 50]].tolist() == [1, 1]
    for _, source in mixed.groupby("source_size"):
        assert abs((source["size"] * source["copies"]).sum() - source["target"].iloc[0]) <= 500


def test_mix_takes_no_document_more_than_twice(spark):
    rows = [(i, "w" if i < 3 else "", "small") for i in range(200)] + [(500 + i, "w " * 90, "z") for i in range(50)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert mix_sources(frame).toPandas()["copies"].max() == 2
    assert mixed_documents(frame).groupBy("doc_id").count().toPandas()["count"].max() == 2


def test_patterns_place_every_piece():
    rng = np.random.default_rng(2)
    # Enough small pieces to fill what the large ones leave.
    demand = {s: int(rng.integers(0, 9000 // s)) for s in range(1, 65)}
    patterns, placed = cutting_patterns(demand, 64), defaultdict(int)
    for pattern, times in patterns:
        assert sum(size * n for size, n in pattern.items()) <= 64
        for size, n in pattern.items():
            placed[size] += n * times
    assert dict(placed) == {s: n for s, n in demand.items() if n}
    assert sum(t for _, t in patterns) <= 1.01 * sum(s * n for s, n in demand.items()) / 64 + 2
    assert cutting_patterns({}, 64) == []


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_remembered_chunks_give_the_tokenizers_ids(tokenizer_path):
    texts = ["", "It's  a\n\n test  of \x1c spaces\t\tand ünï 12 345!?  ", "a" * 5000, "\U0001f600 日本語 'll 'LL", "\x85 x 　y"]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    wanted = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    for _ in range(2):  # met for the first time, then remembered
        got = []
        for part in slices(pa.array(texts), 1000, lower=False):
            ids, bounds = text_encoder(tokenizer_path)(part)
            got += [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
        assert got == wanted


def test_short_pieces_leave_little_padding(spark, tokenizer_path):
    texts = [(i, text) for i, text in enumerate(["a b"] * 3000 + [""] * 3001 + ["a b c d e f g h"] * 3002)]
    pieces = pack_documents(spark.createDataFrame(texts, "doc_id bigint, text string"), tokenizer_path).toPandas()
    used = pieces.groupby("sequence_id")["length"].sum()
    assert len(pieces) == len(texts) and used.max() <= 2048 and used.sum() > 0.95 * 2048 * (len(used) - 1)


def test_packing_round_trip(spark, tokenizer_path):
    texts = {1: "word " * 900, 2: None, 3: "", 4: "Some text, and more of it.", 5: "x y z " * 40}
    rows = [*texts.items(), (4, texts[4])]  # a repeated row is packed twice
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), tokenizer_path, capacity=256).toPandas()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, own in pieces.groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert own["length"].sum() == len(ids) * (2 if doc_id == 4 else 1)
        for p in own.itertuples():
            assert zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["length"].sum() <= 256
        assert (own["length"].cumsum() - own["length"]).tolist() == own["offset"].tolist()
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), tokenizer_path).count() == 0
