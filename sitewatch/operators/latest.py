"""Latest version of every site and document over the bronze history.

The winner for a key is the row first in this order: parsed last-updated date
descending with NULL last, then batch landing time, batch id, document
reference, source file and row number, all descending.  Rows equal on all of
these are copies, so the winner's attributes are well defined.

The winner is picked with ``max`` over a struct whose leading fields are the
ordering columns.  Struct comparison puts NULL below any value, which gives
"NULL last" for a descending order.  Being an aggregate, it is computed
partially on each map task before the shuffle, so a key holding a large share
of all rows (a hot site) sends at most one row per task across the network
instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.schemas import SITE_FIELDS

# Ordering columns of the winner, most significant first; all descending.
WINNER_ORDER = ("last_updated_date", "ingested_at", "ingestion_batch_id", "doc_ref", "source_file", "row_no")


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    order: Sequence[str] = WINNER_ORDER,
) -> DataFrame:
    """One row per ``keys``: the ``payload`` columns of the row greatest in
    ``order`` (all descending, NULL last).  Ordering columns may also appear in
    ``payload``."""
    keys = list(keys)
    order_fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    payload_fields = [F.col(c).alias(f"p{i}") for i, c in enumerate(payload)]
    winner = F.max(F.struct(*order_fields, *payload_fields)).alias("w")
    picked = df.groupBy(*keys).agg(winner)
    return picked.select(*keys, *[F.col(f"w.p{i}").alias(c) for i, c in enumerate(payload)])


def latest_sites(bronze: DataFrame) -> DataFrame:
    """The site table: latest version of every ``oms_location_id`` with NULL
    registry id and ``'unmatched'`` until matching fills them."""
    payload = [c for c in SITE_FIELDS if c != "oms_location_id"] + ["last_updated_date"]
    latest = latest_by_key(bronze, ["oms_location_id"], payload)
    return latest.select(
        *SITE_FIELDS,
        "last_updated_date",
        F.lit(None).cast("string").alias("registry_site_id"),
        F.lit("unmatched").alias("match_confidence"),
    )


DOCUMENT_PAYLOAD = (
    "source",
    "document_type",
    "oms_location_id",
    "site_name",
    "country",
    "inspection_end_date",
    "issue_date",
    "last_updated_date",
)


def conform_documents(latest: DataFrame) -> DataFrame:
    """Cross-source document shape from winning bronze rows."""
    return latest.select(
        "source",
        F.col("doc_ref").alias("source_document_id"),
        "document_type",
        "oms_location_id",
        "site_name",
        "country",
        F.col("inspection_end_date").alias("inspection_date"),
        "issue_date",
        "last_updated_date",
        F.lit(None).cast("string").alias("severity"),
        F.lit(None).cast("string").alias("outcome"),
    )


def latest_documents(bronze: DataFrame) -> DataFrame:
    """The document table: latest version of every ``doc_ref``."""
    return conform_documents(latest_by_key(bronze, ["doc_ref"], DOCUMENT_PAYLOAD))


def latest_documents_per_source(bronze: DataFrame) -> DataFrame:
    """Documents of several register feeds, each feed conformed on its own:
    one row per (source, document id).  One aggregation keyed by both columns
    does every feed at once."""
    payload = [c for c in DOCUMENT_PAYLOAD if c != "source"]
    return conform_documents(latest_by_key(bronze, ["source", "doc_ref"], payload))


def source_metadata(bronze: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Current documents with the winning row's source-specific fields as a
    JSON object (NULL values kept as JSON null)."""
    latest = latest_by_key(bronze, ["doc_ref"], ["source", *fields])
    meta = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    return latest.select("source", F.col("doc_ref").alias("source_document_id"), meta.alias("source_metadata"))
