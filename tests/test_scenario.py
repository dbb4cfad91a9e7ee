"""A hand-checked three-batch history, built in the test (all rows are made
up): validation, latest versions, matching, alerts and the lifecycle."""

import datetime as dt
import tempfile

import pytest

from sitewatch.plans import jobs
from sitewatch.schemas import EXPORT_FIELDS

UTC = dt.timezone.utc
B1, B2, B3 = "b1", "b2", "b3"
LANDED = {B1: dt.datetime(2026, 2, 1, tzinfo=UTC), B2: dt.datetime(2026, 2, 15, tzinfo=UTC), B3: dt.datetime(2026, 3, 10, tzinfo=UTC)}

# batch, doc, type, location, site name, country, inspection, issue, last updated
LINES = [
    (B1, "101", "GMPC", "LOC-1", "Danube Pharma", "Hungary", "2026-01-05", "2026-01-20", "2026-01-20"),
    (B1, "101", "GMPC", "LOC-1", "Danube Pharma", "Hungary", "2026-01-05", "2026-01-20", "2026-01-20"),
    (B1, "102", "GMPNC", "LOC-2", "Rhein Arzneimittel GmbH", "Germany", "2026-01-06", "2026-01-21", "2026-01-21"),
    (B1, "103", "GMPC", "LOC-3", "Boreal Nordic Manufacturing", "Sweden", "2026-01-07 00:00:00", "2026-01-22", "soon"),
    (B1, "104", "OTHER", "LOC-4", "Acme GmbH", "Germany", "2026-01-08", "2026-01-23", "2026-01-23"),
    (B1, "105", "GMPNC", "LOC-5", "LIFFEY STERILE SOLUTIONS LTD", "Ireland", "2026-01-09", "2026-01-24", "2026-01-24"),
    (B1, "106", "GMPC", None, "Tagus Labs", None, "2026-01-10", None, None),
    (B1, "107", "GMPC", "LOC-7", "Seine Labs", "France", "not-a-date", "20/01/2026", None),
    (B2, "101", "GMPC", "LOC-1", "Danube Pharma Plc.", "Hungary", "2026-01-05", "2026-01-20", "2026-02-10"),
    (B2, "102", "GMPNC", "LOC-2", "Rhein Old Name", "Germany", "2026-01-06", "2026-01-21", "2026-01-01"),
    (B2, "108", "GMPNC", "LOC-1", "Danube Pharma Plc.", "Hungary", "2026-02-01", "2026-02-05", "2026-02-05"),
    (B3, "102", "GMPNC", "LOC-2", "Rhein Arzneimittel GmbH", "Germany", "2026-01-06", "2026-01-21", "2026-01-21"),
    (B3, "105", "GMPNC", "LOC-5", "LIFFEY STERILE SOLUTIONS LTD", "Ireland", "2026-01-09", "2026-01-24", "2026-01-24"),
    (B3, "108", "GMPNC", "LOC-1", "Danube Pharma Plc.", "Hungary", "2026-02-01", "2026-02-05", "2026-02-05"),
    (B3, "109", "GMPC", "LOC-2", "Rhein Arzneimittel GmbH", "Germany", "2026-02-20", "2026-03-01", "2026-03-01"),
]

REGISTRY = [
    ("R1", "LOC-1", "Danube Pharma Plc.", "Hungary"),
    ("R2", "LOC-2", "Rhein Arzneimittel GmbH", "Germany"),
    ("R3", None, "Isar Biotech Werke GmbH", "Germany"),
    ("R4", None, "Boreal Nordic Manufacturing AB", "Sweden"),
    ("R5", None, "Liffey Sterile Solutions Ltd", "Ireland"),
]


@pytest.fixture(scope="module")
def scenario(spark):
    base = tempfile.mkdtemp(prefix="sitewatch-scenario-")
    rows = []
    for i, (b, doc, typ, loc, name, country, insp, issue, upd) in enumerate(LINES, start=1):
        values = dict.fromkeys(EXPORT_FIELDS)
        values.update(
            doc_ref=doc, document_type=typ, oms_location_id=loc, site_name=name, country=country,
            inspection_end_date=insp, issue_date=issue, last_updated_date=upd,
        )
        rows.append(tuple(values[f] for f in EXPORT_FIELDS) + ("eu_register", b, f"landing/eu/{b}/export.xls", i))
    schema = ", ".join(f"{f} string" for f in EXPORT_FIELDS) + ", source string, ingestion_batch_id string, source_file string, row_no bigint"
    spark.createDataFrame(rows, schema).write.parquet(f"{base}/export_rows.parquet")
    batches = [(b, "eu_register", i + 1, LANDED[b], f"landing/eu/{b}/") for i, b in enumerate((B1, B2, B3))]
    spark.createDataFrame(
        batches, "ingestion_batch_id string, source string, batch_seq int, landed_at timestamp, landing_path string"
    ).write.parquet(f"{base}/export_batches.parquet")
    reg = [(r, loc, name, None, None, country, LANDED[B1]) for r, loc, name, country in REGISTRY]
    spark.createDataFrame(
        reg,
        "registry_site_id string, oms_location_id string, canonical_name string, canonical_address string, "
        "city string, country string, updated_at timestamp",
    ).write.parquet(f"{base}/registry_sites.parquet")
    spark.createDataFrame(
        [("GMPC", dt.date(2024, 1, 1), "team"), ("GMPNC", dt.date(2024, 1, 1), "team"), ("GMPC", dt.date(2024, 1, 1), "team")],
        "document_type string, added_at date, added_by string",
    ).write.parquet(f"{base}/accepted_types.parquet")
    return base


def test_validation(spark, scenario):
    out = {r["doc_ref"] + r["ingestion_batch_id"] + str(r["row_no"]): r for r in jobs.bronze_validate_load(spark, scenario).collect()}
    assert len(out) == 15
    rejected = sorted((r["doc_ref"], r["rejection_reason"]) for r in out.values() if not r["is_valid"])
    assert rejected == [
        ("106", "oms_location_id country issue_date_null"),
        ("107", "inspection_end_date_invalid issue_date_invalid"),
    ]


def test_latest_versions(spark, scenario):
    sites = {r["oms_location_id"]: r for r in jobs.latest_sites_rebuild(spark, scenario).collect()}
    assert set(sites) == {"LOC-1", "LOC-2", "LOC-3", "LOC-4", "LOC-5"}
    assert sites["LOC-1"]["site_name"] == "Danube Pharma Plc."
    docs = {r["source_document_id"]: r for r in jobs.latest_documents_rebuild(spark, scenario).collect()}
    assert len(docs) == 7
    assert docs["102"]["site_name"] == "Rhein Arzneimittel GmbH"
    assert docs["103"]["last_updated_date"] is None


def test_matching(spark, scenario):
    m = {r["oms_location_id"]: r for r in jobs.site_match_cascade(spark, scenario).collect()}
    assert (m["LOC-1"]["registry_site_id"], m["LOC-1"]["match_confidence"]) == ("R1", "exact")
    assert (m["LOC-3"]["registry_site_id"], m["LOC-3"]["match_score"]) == ("R4", 95.0)
    assert (m["LOC-4"]["registry_site_id"], m["LOC-4"]["match_score"]) == ("R2", 85.5)
    assert m["LOC-5"]["match_confidence"] == "unmatched"
    counts = jobs.match_summary_counts(spark, scenario).collect()[0]
    assert (counts["exact"], counts["fuzzy"], counts["unmatched"]) == (2, 2, 1)


def test_views(spark, scenario):
    view = jobs.compliance_view_build(spark, scenario).collect()
    assert len(view) == 8
    accepted = jobs.compliance_view_accepted(spark, scenario).collect()
    assert len(accepted) == 7
    unknown = [(r["document_type"], r["occurrences"]) for r in jobs.unknown_type_monitor(spark, scenario).collect()]
    assert unknown == [("OTHER", 1)]


def test_alerts(spark, scenario):
    alerts = {r["source_document_id"]: r["detected_in_batch_id"] for r in jobs.ncr_alerts_append(spark, scenario).collect()}
    assert alerts == {"102": B1, "105": B1, "108": B2}


def test_lifecycle(spark, scenario):
    events = sorted(
        (r["detected_in_batch_id"], r["source_document_id"], r["event_type"])
        for r in jobs.ncr_lifecycle_events(spark, scenario).collect()
    )
    assert events == [
        (B1, "102", "ncr_detected"),
        (B1, "105", "ncr_detected"),
        (B2, "105", "ncr_resolved"),
        (B2, "108", "ncr_detected"),
        (B3, "102", "ncr_resolved"),
        (B3, "105", "ncr_detected"),
    ]
    flags = {(r["source_document_id"], r["detected_in_batch_id"], r["event_type"]): r["is_reissued"] for r in jobs.ncr_reissue_flag(spark, scenario).collect()}
    assert flags[("105", B3, "ncr_detected")] is True
    assert flags[("102", B1, "ncr_detected")] is False
    status = {r["oms_location_id"]: r for r in jobs.ncr_site_status(spark, scenario).collect()}
    got = {k: (v["active_ncr_count"], v["total_ncr_count"], v["avg_resolution_days"]) for k, v in status.items()}
    assert got == {"LOC-1": (1, 1, None), "LOC-2": (0, 1, 37.0), "LOC-5": (1, 2, 14.0)}


def test_batch_duplicates(spark, scenario):
    dups = [(r["ingestion_batch_id"], r["doc_ref"], r["duplicate_count"]) for r in jobs.batch_duplicate_check(spark, scenario).collect()]
    assert dups == [(B1, "101", 2)]
