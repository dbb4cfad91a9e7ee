"""Exact and near copies against plain comparison of all pairs."""

import hashlib
import random
import re
import string
from itertools import combinations

import numpy as np
import pytest

from sitewatch.llm import ngram_join, tables
from sitewatch.llm.exact_dedup import filter_runs, mark_exact_copies, merge_runs, without_exact_copies
from sitewatch.llm.ngram_join import near_copy_groups

DOCS = "doc_id bigint, text string, row string, id string, norm string, keep string"


def documents(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    rows = [(i, t, "r", "i", "n", "k") for i, t in texts]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_filters_merge_without_loss():
    values = np.random.default_rng(1).integers(0, 1 << 12, 500).astype(np.uint64) << np.uint64(52)
    runs = {}
    for part in np.array_split(values, 4):
        for quotient, remainders, counts in filter_runs(part, 6):
            r, c = runs.get(quotient, (remainders[:0], counts[:0]))
            runs[quotient] = merge_runs(np.concatenate([r, remainders]), np.concatenate([c, counts]))
    got = {(q << 58) | int(r): int(n) for q, (rs, ns) in runs.items() for r, n in zip(rs, ns)}
    want = dict(zip(*[a.tolist() for a in np.unique(values, return_counts=True)]))
    assert got == want


@pytest.mark.parametrize("broadcast_rows", [200_000, 0])
def test_exact_copies(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    texts = [(9, "a  b"), (4, "a\tb"), (7, "a b "), (5, None), (3, ""), (8, "x" * 200_000), (2, "x" * 200_000), (6, "ü")]
    texts += [(6, "ü")]  # a repeated row
    docs = documents(spark, texts)
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts}
    groups = {}
    for i, _ in texts:
        groups.setdefault(normal[i], []).append(i)
    marked = mark_exact_copies(docs).selectExpr("row.doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(tuple, marked)) == sorted(
        (i, min(groups[normal[i]]), len(groups[normal[i]]), i == min(groups[normal[i]]), hashlib.sha256(normal[i].encode()).hexdigest())
        for i, _ in texts
    )
    left = without_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [2, 3, 4, 6, 7]


def test_no_documents(spark):
    none = documents(spark, []).limit(0)
    assert mark_exact_copies(none).count() == 0
    assert without_exact_copies(none).count() == 0
    assert near_copy_groups(none).count() == 0


def shingles(text):
    low = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(low))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(2)
    vocabulary = [rng.choice("abcdefgh") + str(i) for i in range(400)]
    common = " ".join(rng.choices(vocabulary, k=30))
    texts = [None, "", " \n", "One two", "one TWO", "two one", "x", "word " * 3000, "word " * 9]
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([12, 60, 150]))
        for _ in range(rng.choice([1, 2, 9])):
            changed = [rng.choice(vocabulary) if rng.random() < 0.02 else w for w in words]
            texts.append(" ".join(changed) + rng.choice(["", " " + common]))
    rows = list(enumerate(texts))
    sets = {i: shingles(t) for i, t in rows}
    group = {i: {i} for i, _ in rows}
    for a, b in combinations(sets, 2):
        same = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * same >= 75 * len(sets[a] | sets[b]):
            joined = group[a] | group[b]
            group |= dict.fromkeys(joined, joined)
    found = near_copy_groups(documents(spark, rows)).collect()
    assert sorted(map(tuple, found)) == [(i, len(sets[i]), min(group[i])) for i, _ in rows]
    assert len({min(g) for g in group.values()}) < len(rows) - 20


def test_fragments_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "FRAGMENT_GRAMS", 100)
    words = [f"w{i}" for i in range(3000)]
    docs = documents(spark, [(1, " ".join(words)), (2, " ".join(words[:-9])), (3, " ".join(words[::-1]))])
    keyed = ngram_join.set_keys(docs, 5, "doc_id", "text")
    assert ngram_join.fragment_count(keyed) == 90
    assert sorted(map(tuple, near_copy_groups(docs).collect())) == [(1, 2996, 1), (2, 2987, 1), (3, 2996, 3)]


def test_a_fragment_holds_a_million_ngrams(spark):
    sizes = spark.createDataFrame([(60_000_000,), (40_000_000,)], "n_shingles bigint")
    assert ngram_join.fragment_count(sizes) == 100
