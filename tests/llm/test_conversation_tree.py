"""Prefix trees against plain ones.  All conversations are made up for the test."""

import random

import numpy as np
from plain_conversations import tree_nodes

from sitewatch.llm.conversation_tree import Paths, Trie, conversation_tree

SCHEMA = "conv_id bigint, turn bigint, role string, text string, path string"


def tree(spark, paths, *ids):
    rows = [(c, t, role, text, "x") for c, path in paths.items() for t, (role, text) in enumerate(path)]
    others = spark.createDataFrame([(c,) for c in [*paths, *ids]], "conv_id bigint")
    found = conversation_tree(spark.createDataFrame(rows, SCHEMA).repartition(5), others)
    return sorted(map(tuple, found.collect()), key=str)


def test_tree_of_shared_beginnings(spark):
    rng = random.Random(2)
    turn = lambda: (rng.choice("ua"), rng.choice(["Yes.", "No.", "ä" * rng.randrange(4)]))
    paths = {c: tuple(turn() for _ in range(rng.randrange(7))) for c in range(800)}
    beginning = tuple(("u", f"{i}") for i in range(300))
    paths |= {c: beginning + tuple(turn() for _ in range(rng.randrange(5))) for c in range(1000, 1300)}
    paths |= {c: beginning[:4] for c in range(2000, 2500)}
    assert tree(spark, paths) == sorted(tree_nodes(paths), key=str)


def test_few_conversations(spark):
    for paths in ({}, {5: ()}, {3: (("", ""),)}, {3: (("u", "a"),), 1: (("u", "a"),), 2: (("ua", ""),)}):
        assert tree(spark, paths) == sorted(tree_nodes(paths), key=str)


def test_odd_rows(spark):
    rows = [(1, None, None, None, "x"), (1, 0, "u", "z" * 3_000_000, "x"), (2, 7, "", "", "x"), (2, 7, "", "", "x"), (None, 1, "u", "a", "x")]
    found = conversation_tree(spark.createDataFrame(rows, SCHEMA))
    assert sorted(tuple(r)[:7] for r in found.collect()) == [
        (1, 0, None, 2, 1, 2, 0),
        (1, 1, 1, 2, 2, 2, 0),
        (1, 2, 1, 1, 0, 1, 0),
        (2, 2, 1, 1, 0, 1, 0),
    ]


def test_trie_finds_just_its_paths():
    rng = random.Random(1)
    paths = sorted({tuple(rng.choices(range(40), k=rng.randrange(1, 5))) for _ in range(900)})
    length = np.array([len(p) for p in paths])
    trie = Trie(Paths(np.concatenate(paths), np.cumsum(length) - length, length))
    known = {p[:d] for p in paths for d in range(5)}
    cells = {}
    for path in known | {p + (code,) for p in known for code in (0, 7, 39, 41)}:
        node = np.zeros(1, np.int64)
        for code in path:
            node = trie.step(node, np.array([code])) if node[0] >= 0 else node
        assert (node[0] >= 0) == (path in known)
        if path in known:
            assert cells.setdefault(int(node[0]), path) == path
