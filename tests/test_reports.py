"""Reports, risk figures and match curation on small tables; all rows are made
up for the tests."""

import datetime as dt

import pytest

from sitewatch.operators import validate
from sitewatch.schemas import EXPORT_FIELDS

UTC = dt.timezone.utc
JAN1, JAN15 = dt.datetime(2026, 1, 1, tzinfo=UTC), dt.datetime(2026, 1, 15, tzinfo=UTC)
EVENTS = (
    "oms_location_id string, source_document_id string, event_type string, event_timestamp timestamp, "
    "detected_at timestamp, resolved_at timestamp, registry_site_id string"
)
BRONZE = (
    "ingestion_batch_id string, source string, batch_seq int, ingested_at timestamp, doc_ref string, document_type string, "
    "oms_location_id string, site_name string, country string, issue_date date, inspection_end_date date, "
    "last_updated_date date, source_file string, row_no bigint"
)


def bronze(spark, *rows):
    """Rows of (landing, doc, type, site, name, country, issue date)."""
    full = [
        (f"b{at:%m%d}", "eu", at.day, at, doc, kind, site, name, country, issued, issued, at.date(), "f", i)
        for i, (at, doc, kind, site, name, country, issued) in enumerate(rows)
    ]
    return spark.createDataFrame(full, BRONZE)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_required_field_impact(spark):
    raw = [("1", "L1", "A"), ("2", None, "A"), ("1", None, "A"), ("3", None, None)]
    values = [{**dict.fromkeys(EXPORT_FIELDS), "doc_ref": d, "oms_location_id": s, "site_name": n} for d, s, n in raw]
    for v in values:
        v.update(country="Italy", document_type="GMPC", inspection_end_date="2025-01-01", issue_date="2025-01-02")
    values.append({**values[0], "doc_ref": "5", "oms_location_id": "L9", "issue_date": "soon"})
    data = [(*[v[f] for f in EXPORT_FIELDS], "eu", "b1", "f", i) for i, v in enumerate(values)]
    names = [*EXPORT_FIELDS, "source", "ingestion_batch_id", "source_file"]
    table = spark.createDataFrame(data, ", ".join(f"{n} string" for n in names) + ", row_no bigint")
    batches = spark.createDataFrame([("b1", "eu", 1, JAN1)], "ingestion_batch_id string, source string, batch_seq int, landed_at timestamp")
    out = {r[0]: tuple(r)[1:] for r in validate.required_field_impact(validate.classify_rows(table, batches)).collect()}
    assert len(out) == 7
    assert out["oms_location_id"] == (3, 2, 1, 0)
    assert out["site_name"] == (1, 0, 0, 0)
    assert out["issue_date"] == (1, 1, 1, 1)
    assert out["country"] == (0, 0, 0, 0)
