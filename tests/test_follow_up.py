"""What follows from the event log: dispatch, forecasts, exposure, registry
versions.  All rows are made up for the test."""

import random
from collections import defaultdict

import pytest
from sitewatch.operators.exposure import supply_exposure
from sitewatch.operators.survival import resolution_forecast


def test_forecast_equals_the_estimate_by_definition(spark):
    rng = random.Random(5)
    rows = [(f"d{i}", "b", rng.choice([None, "x", "y"]), rng.randrange(0, 30) * 20, rng.random() < 0.4) for i in range(300)]
    frame = spark.createDataFrame([*rows, ("z", "b", "z", 3, True)], "source_document_id string, detected_in_batch_id string, country string, days int, is_open boolean")
    found = {r["source_document_id"]: r["probability"] for r in resolution_forecast(frame).collect()}
    assert found.keys() == {r[0] for r in rows if r[4]} | {"z"} and found["z"] is None

    def still_open(country, t):
        share, own = 1.0, [r for r in rows if r[2] == country]
        for d in {r[3] for r in own if not r[4] and r[3] <= t}:
            share *= 1 - sum(r[3] == d and not r[4] for r in own) / sum(r[3] >= d for r in own)
        return share

    for doc, _, country, days, is_open in rows:
        if is_open and max(r[3] for r in rows if r[2] == country) < days + 183:
            assert found[doc] is None
        elif is_open:
            assert found[doc] == pytest.approx(1 - still_open(country, days + 183) / still_open(country, days), abs=2e-6)


def test_exposure_over_many_links(spark):
    rng = random.Random(7)
    links = [(f"s{rng.randrange(80):02d}", f"s{rng.randrange(80):02d}") for _ in range(90)] + [(f"t{i}", f"t{i + 1}") for i in range(8)]
    affected = ["s03", "s11", "s40", "t0", None]
    buyers, reached = defaultdict(set), {a: (0, a) for a in affected if a}
    for supplier, buyer in links:
        buyers[supplier].add(buyer)
    level, hops = dict(reached), 0
    while level:
        hops, new = hops + 1, {}
        for site, (_, nearest) in level.items():
            for buyer in buyers[site] - reached.keys():
                new[buyer] = (hops, min(nearest, new.get(buyer, (0, nearest))[1]))
        reached |= new
        level = new
    frames = spark.createDataFrame([(a,) for a in affected], "registry_site_id string"), spark.createDataFrame(links, "supplier_site_id string, buyer_site_id string")
    found = {r[0]: (r[1], r[2]) for r in supply_exposure(*frames).collect()}
    assert found == {site: way for site, way in reached.items() if way[0]}
