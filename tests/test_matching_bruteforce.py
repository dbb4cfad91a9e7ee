"""The match cascade compared with a brute-force version: every site scored
against every same-country registry site with the plain scorer."""

import os

import pytest

from sitewatch.functions.similarity import weighted_ratio
from sitewatch.plans import jobs


def brute_force_matches(spark, base):
    sites = jobs.latest_sites_rebuild(spark, base).collect()
    registry = spark.read.parquet(f"{base}/registry_sites.parquet").collect()
    lookup = {}
    for r in registry:
        if r["oms_location_id"] is not None:
            cur = lookup.get(r["oms_location_id"])
            lookup[r["oms_location_id"]] = min(cur, r["registry_site_id"]) if cur else r["registry_site_id"]
    out = {}
    for s in sites:
        loc = s["oms_location_id"]
        if loc in lookup:
            out[loc] = (lookup[loc], "exact", None)
            continue
        best = None
        name, country = s["site_name"], s["country"]
        if name and country:
            for r in registry:
                if r["country"] == country and r["canonical_name"]:
                    score = round(weighted_ratio(name, r["canonical_name"]), 6)
                    if score >= 85 and (best is None or (-score, r["registry_site_id"]) < (-best[1], best[0])):
                        best = (r["registry_site_id"], score)
        out[loc] = (best[0], "fuzzy", best[1]) if best else (None, "unmatched", None)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cascade_matches_brute_force(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    want = brute_force_matches(spark, base)
    got = {
        r["oms_location_id"]: (r["registry_site_id"], r["match_confidence"], r["match_score"])
        for r in jobs.site_match_cascade(spark, base).collect()
    }
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_review_queue_matches_brute_force(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    matches = jobs.site_match_cascade(spark, base).collect()
    sites = {r["oms_location_id"]: r for r in jobs.latest_sites_rebuild(spark, base).collect()}
    registry = spark.read.parquet(f"{base}/registry_sites.parquet").collect()
    want = set()
    for m in matches:
        if m["match_confidence"] not in ("fuzzy", "unmatched") or not m["site_name"] or not m["country"]:
            continue
        address = sites[m["oms_location_id"]]["address_1"]
        cands = []
        for r in registry:
            if r["country"] == m["country"] and r["canonical_name"]:
                name_score = round(weighted_ratio(m["site_name"], r["canonical_name"]), 6)
                addr = r["canonical_address"]
                addr_score = round(weighted_ratio(address, addr), 6) if address and addr else None
                cands.append((-name_score, 0 if addr_score is not None else 1, -(addr_score or 0), r["registry_site_id"], name_score, addr_score))
        cands.sort()
        for rank, c in enumerate(cands[:5], start=1):
            want.add((m["oms_location_id"], rank, c[3], c[4], c[5], m["match_confidence"]))
    got = {
        (r["oms_location_id"], r["rank"], r["registry_site_id"], r["name_score"], r["address_score"], r["match_confidence"])
        for r in jobs.match_review_queue(spark, base).collect()
    }
    assert got == want
