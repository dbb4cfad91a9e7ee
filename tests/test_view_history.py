"""The history of the customer view against a view built anew per landing."""

import datetime as dt
from sitewatch.operators.view_history import customer_view_history

SHOWN = ("registry_site_id", "source_document_id", "source", "document_type", "inspection_date", "issue_date")


def test_renames_returns_and_stale_rows(spark):
    """Made-up exports: a site takes another site's name and goes back, a
    document changes to a type that is not accepted and back, one arrives stale."""
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [  # landing, document, type, site, site name, updated
        (1, "A", "GMPC", "S1", "Northern Vaccines", 1),
        (1, "B", "GMPC", "S1", "Northern Vaccines", 1),
        (2, "A", "GMPC", "S1", "Southern Tablets", 2),
        (2, "B", "OTHER", "S1", "Southern Tablets", 2),
        (3, "A", "GMPC", "S1", "Old Name", 1),  # older than what is known
        (4, "B", "GMPC", "S1", "Northern Vaccines", 4),
        (4, "C", "GMPC", None, None, None),
        (5, "B", "GMPC", "S1", "Northern Vaccines", 5),  # nothing new to show
    ]
    bronze = spark.createDataFrame(
        [(d, t, s, n, "X", None, None, u and day(u).date(), "r", f"b{at}", "f", i, day(at)) for i, (at, d, t, s, n, u) in enumerate(rows)],
        "doc_ref string, document_type string, oms_location_id string, site_name string, country string, inspection_end_date date,"
        "issue_date date, last_updated_date date, source string, ingestion_batch_id string, source_file string, row_no long, ingested_at timestamp",
    )
    registry = spark.createDataFrame(
        [("R1", None, "Northern Vaccines", "X", None), ("R2", None, "Southern Tablets", "X", None)],
        "registry_site_id string, oms_location_id string, canonical_name string, country string, canonical_address string",
    )
    accepted = spark.createDataFrame([("GMPC",), ("GMPC",)], "document_type string")
    found = customer_view_history(bronze, registry, accepted).select("registry_site_id", "source_document_id", "shown_from", "shown_to")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [
            ("R1", "A", day(1), day(2)),
            ("R1", "B", day(1), day(2)),
            ("R2", "A", day(2), day(4)),
            ("R1", "A", day(4), None),
            ("R1", "B", day(4), None),
        ],
        key=str,
    )
    assert customer_view_history(bronze.limit(0), registry, accepted).count() == 0
