"""Validity and reasons of rows built in the test."""

import datetime as dt
import io
from contextlib import redirect_stdout

import pytest

from sitewatch.operators import validate
from sitewatch.schemas import EXPORT_FIELDS, RAW_SCHEMA

GOOD = dict.fromkeys(EXPORT_FIELDS, "x") | {
    "inspection_end_date": "2026-01-05",
    "issue_date": "2026-01-06T10:00Z",
    "last_updated_date": "N/A",
    "source": "eu_register",
    "ingestion_batch_id": "b1",
    "source_file": "f",
}
#: Changes to a good row, and the reason they give.
CASES = [
    ({}, None),
    ({"site_name": "N/A"}, "site_name"),
    ({"oms_location_id": None, "country": ""}, "oms_location_id country"),
    ({"inspection_end_date": "null"}, "inspection_end_date_null"),
    ({"issue_date": "06/01/2026", "document_type": "nan"}, "document_type issue_date_invalid"),
    ({"issue_date": "2026-02-30"}, "issue_date_invalid"),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [tuple((GOOD | change | {"row_no": k})[c] for c in RAW_SCHEMA.fieldNames()) for k, (change, _) in enumerate(CASES)]
    batch = ("eu_register", "b1", dt.datetime(2026, 2, 1), 1)
    batches = spark.createDataFrame([batch], "source string, ingestion_batch_id string, landed_at timestamp, batch_seq int")
    return validate.classify_rows(spark.createDataFrame(rows, RAW_SCHEMA), batches)


def test_valid_rows_are_those_without_a_reason(classified):
    got = {r["row_no"]: (r["is_valid"], r["rejection_reason"]) for r in classified.collect()}
    assert got == {k: (reason is None, reason) for k, (_, reason) in enumerate(CASES)}
    bronze = validate.bronze_rows(classified).collect()
    assert [(r["row_no"], r["issue_date"], r["last_updated_date"]) for r in bronze] == [(0, dt.date(2026, 1, 6), None)]


def test_bronze_does_not_spell_out_reasons(classified):
    """Texts of reasons for every valid row would double the time it takes to read the history."""
    plan = io.StringIO()
    with redirect_stdout(plan):
        validate.bronze_rows(classified).explain()
    assert "concat_ws" not in plan.getvalue()
