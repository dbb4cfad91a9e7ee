"""The event log compared with a plain-Python computation of episodes and
resolutions, written directly from their definition."""

import os

import pytest

from sitewatch.functions.nulls import NULL_TOKENS
from sitewatch.plans import jobs


def brute_force_events(spark, base):
    raw = spark.read.parquet(f"{base}/export_rows.parquet").select("doc_ref", "document_type", "ingestion_batch_id").collect()
    batches = {r["ingestion_batch_id"]: r for r in spark.read.parquet(f"{base}/export_batches.parquet").collect()}
    with_rows = sorted({r["ingestion_batch_id"] for r in raw} & set(batches), key=lambda b: (batches[b]["source"], batches[b]["batch_seq"]))
    positions = {}
    for b in with_rows:
        src = batches[b]["source"]
        positions.setdefault(src, []).append(b)
    pos_of = {b: (batches[b]["source"], i + 1) for src, bs in positions.items() for i, b in enumerate(bs)}

    tokens = set(NULL_TOKENS)
    ncrs = {r["doc_ref"] for r in raw if r["document_type"] == "GMPNC" and r["doc_ref"] is not None and r["doc_ref"] not in tokens}
    present = {}
    for r in raw:
        d = r["doc_ref"]
        if d in ncrs and r["ingestion_batch_id"] in pos_of:
            src, p = pos_of[r["ingestion_batch_id"]]
            present.setdefault((src, d), set()).add(p)

    docs = {r["source_document_id"]: r for r in jobs.latest_documents_rebuild(spark, base).collect()}
    bronze = [r for r in jobs.bronze_validate_load(spark, base).collect() if r["is_valid"] and r["document_type"] == "GMPC"]

    events = set()
    for (src, d), ps in present.items():
        ps = sorted(ps)
        runs, start = [], ps[0]
        for a, b in zip(ps, ps[1:] + [None]):
            if b != a + 1:
                runs.append((start, a))
                start = b
        doc = docs.get(d)
        site = doc["oms_location_id"] if doc else None
        issue = doc["issue_date"] if doc else None
        certs = [
            r["ingested_at"] for r in bronze
            if site is not None and issue is not None and r["oms_location_id"] == site
            and r["issue_date"] is not None and r["issue_date"] > issue
        ]
        certified_at = min(certs) if certs else None
        last = len(positions[src])
        for s, e in runs:
            batch = positions[src][s - 1]
            events.add((d, batch, "ncr_detected", batches[batch]["landed_at"], site, issue))
            candidates = []
            if e < last:
                candidates.append(e + 1)
            if certified_at is not None:
                hits = [p for p in range(s, e + 1) if batches[positions[src][p - 1]]["landed_at"] >= certified_at]
                if hits:
                    candidates.append(hits[0])
            if candidates:
                rb = positions[src][min(candidates) - 1]
                events.add((d, rb, "ncr_resolved", batches[rb]["landed_at"], site, issue))
    return events


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_events_match_brute_force(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    want = brute_force_events(spark, base)
    got = {
        (r["source_document_id"], r["detected_in_batch_id"], r["event_type"], r["event_timestamp"], r["oms_location_id"], r["issue_date"])
        for r in jobs.ncr_lifecycle_events(spark, base).collect()
    }
    assert got == want
