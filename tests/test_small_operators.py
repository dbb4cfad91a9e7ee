"""Seed loading, registry assembly, batch ids and single checks on rows built
in the test."""

import datetime as dt
import tempfile
from sitewatch.sources import tables


def test_seed_csv(spark):
    folder = tempfile.mkdtemp(prefix="sitewatch-seed-")
    with open(f"{folder}/accepted.csv", "w") as fh:
        fh.write("document_type,added_at,added_by\nGMPC,2024-01-01,team\nGMPNC,2024-01-01,team\n")
    rows = tables.read_seed_csv(spark, f"{folder}/accepted.csv").collect()
    assert [(r["document_type"], r["added_at"]) for r in rows] == [("GMPC", dt.date(2024, 1, 1)), ("GMPNC", dt.date(2024, 1, 1))]
