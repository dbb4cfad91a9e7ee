"""Names compared by blocks against the plain score of every pair."""

import random

import numpy as np
import pytest

from sitewatch.functions.name_blocks import Comparison, Names, Patterns
from sitewatch.functions.similarity import weighted_ratio
from sitewatch.operators.matching import nearest_names, similar_names

WORDS = ["Acme", "GmbH", "Pharma", "Isar", "Bio", "AG", "& Co", "x"]


def some_names(rng, longest, words):
    if words:
        return list({" ".join(rng.choices(WORDS, k=rng.randint(1, 7))) for _ in range(30)})
    return list({"".join(rng.choices("abcAB .-é", k=rng.randint(1, longest))) for _ in range(30)})


@pytest.mark.parametrize("longest, words", [(6, False), (24, False), (90, False), (0, True)])
def test_blocks_equal_plain_scores(longest, words):
    rng = random.Random(longest)
    a, b = some_names(rng, longest, words), some_names(rng, longest, words) + ["zz 中"]
    want = {(i, j): round(weighted_ratio(x, y), 6) for i, x in enumerate(a) for j, y in enumerate(b)}
    compared = Comparison(Patterns(a), Names(b))
    for floor in (0.0, 60.0, 85.0):
        i, j, score, _ = compared.reaching(np.full(len(a), floor))
        assert dict(zip(zip(i.tolist(), j.tolist()), score.tolist())) == {k: v for k, v in want.items() if v >= floor}
    for best in (1, 5):
        i, j, score, _ = compared.reaching(np.full(len(a), -1.0), best)
        got = dict(zip(zip(i.tolist(), j.tolist()), score.tolist()))
        for x in range(len(a)):
            least = sorted(want[x, y] for y in range(len(b)))[-best]
            assert all(got.get((x, y)) == want[x, y] for y in range(len(b)) if want[x, y] >= least)
    for floor in (-1.0, 60.0, 85.0):
        found, score = compared.nearest(np.full(len(a), floor))
        for x in range(len(a)):
            highest, first = max((want[x, y], -y) for y in range(len(b)))
            assert (found[x], score[x]) == ((-first, highest) if highest >= floor else (-1, floor))


def test_the_nearest_name_is_one_row_however_many_share_a_word(spark):
    sites = spark.createDataFrame([("Spain", f"Acme {'x' * k}") for k in (2, 3)], "country string, site_name string")
    known = [(f"R{k:03}", "Spain", f"Acme Laboratories of Town {k:03}") for k in range(200)]
    registry = spark.createDataFrame(known[::-1], "registry_site_id string, country string, canonical_name string")
    found = nearest_names(sites, registry)
    assert sorted(map(tuple, found.collect())) == [("Spain", "Acme xx", "R000", 85.5), ("Spain", "Acme xxx", "R000", 85.5)]


def test_similar_names_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("sitewatch.operators.matching.SITE_BLOCK", 7)
    monkeypatch.setattr("sitewatch.operators.matching.REGISTRY_BLOCK", 5)
    a, b = some_names(random.Random(1), 0, True), some_names(random.Random(2), 0, True)
    sites = spark.createDataFrame([(c, n) for c in ("Spain", "Italy") for n in a], "country string, site_name string")
    known = spark.createDataFrame([("Spain", n) for n in b], "country string, canonical_name string")
    want = {("Spain", x, y, s) for x in a for y in b if (s := round(weighted_ratio(x, y), 6)) >= 85}
    assert set(map(tuple, similar_names(sites, known).collect())) == want
    best = {x: max(s for _, n, _, s in want if n == x) for _, x, _, _ in want}
    found = {tuple(r) for r in similar_names(sites, known, best=1).collect()}
    assert found <= want and {r for r in want if r[3] == best[r[1]]} <= found


def test_blocks_of_names_spread_over_tasks(spark):
    names = some_names(random.Random(3), 24, False)
    sites = spark.createDataFrame([(c, n) for c in "ABCDEFGH" for n in names], "country string, site_name string")
    found = similar_names(sites, sites.withColumnRenamed("site_name", "canonical_name"), best=1)
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
