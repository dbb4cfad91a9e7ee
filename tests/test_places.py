"""Address candidates and the screening of new sites against every pair."""

import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from sitewatch.functions.similarity import weighted_ratio
from sitewatch.operators import places
from sitewatch.plans import jobs
from sitewatch.plans.context import History, LandedExports


def score(a, b):
    value = round(weighted_ratio(a, b), 6) if a and a.strip() and b and b.strip() else 0
    return value if value >= 85 else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_address_candidates(spark, data_root, folder):
    h = History(spark, os.path.join(data_root, folder))
    registry, want = h.registry.collect(), []
    for s in h.matches.where("match_confidence = 'unmatched'").collect():
        found = []
        for r in registry:
            if s["country"] is not None and s["country"] == r["country"]:
                city, address = score(s["city"], r["city"]), score(s["address_1"], r["canonical_address"])
                if city and address:
                    found.append((-round((city + address) / 2, 6), -address, r["registry_site_id"], city))
        want += [(s["oms_location_id"], i, r, -a, c, -m) for i, (m, a, r, c) in enumerate(sorted(found), 1)]
    assert sorted(map(tuple, places.address_candidates(h.matches, h.registry).collect())) == sorted(want)


def test_new_sites_are_screened(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    before = {s["oms_location_id"]: s for s in History(spark, folder).sites.collect()}
    after = History(spark, folder, LandedExports(spark, folder).rows)
    registry = after.registry.collect()
    known = [("registry", r["registry_site_id"], r["country"], r["canonical_name"], r["canonical_address"], r["city"]) for r in registry]
    known += [("register", s["oms_location_id"], s["country"], s["site_name"], s["address_1"], s["city"]) for s in before.values()]
    want = []
    for s in after.sites.collect():
        site = s["oms_location_id"]
        if site in before:
            continue
        linked = min((r["registry_site_id"] for r in registry if r["oms_location_id"] == site), default=None)
        found = []
        for kind, known_id, country, name, address, city in known:
            if country is not None and country == s["country"] and (c := score(s["city"], city)) and (a := score(s["address_1"], address)):
                if n := score(s["site_name"], name):
                    found.append((-n, -a, kind != "registry", known_id, kind))
        if linked:
            want.append((site, "linked", "registry", linked, None, None))
        elif found:
            n, a, _, known_id, kind = min(found)
            want.append((site, "review", kind, known_id, -n, -a))
        else:
            want.append((site, "new", None, None, None, None))
    assert sorted(map(tuple, jobs.new_site_screening(spark, folder).collect())) == sorted(want)
