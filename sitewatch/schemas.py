"""Column names and schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 fields of a register export, in canonical order.
EXPORT_FIELDS = (
    "certificate_number",
    "doc_ref",
    "document_type",
    "mia_number",
    "oms_organisation_id",
    "oms_location_id",
    "site_name",
    "address_1",
    "address_2",
    "address_3",
    "address_4",
    "city",
    "postcode",
    "country",
    "duns_number",
    "site_nca_reference",
    "inspection_end_date",
    "issue_date",
    "last_updated_date",
)

# Lineage columns that follow the export fields in the raw history.
LINEAGE_FIELDS = ("source", "ingestion_batch_id", "source_file", "row_no")

RAW_COLUMNS = EXPORT_FIELDS + LINEAGE_FIELDS

# The three export fields holding dates as text.
DATE_FIELDS = ("inspection_end_date", "issue_date", "last_updated_date")

# Fields that must be present for a row to be valid, in the order their
# failure flags are reported.
REQUIRED_TEXT_FIELDS = ("oms_location_id", "doc_ref", "site_name", "country", "document_type")

# Site attributes carried by the site table.
SITE_FIELDS = (
    "oms_location_id",
    "oms_organisation_id",
    "site_name",
    "address_1",
    "address_2",
    "address_3",
    "address_4",
    "city",
    "postcode",
    "country",
    "duns_number",
    "site_nca_reference",
)

# Export fields kept as per-document metadata beside the common schema.
SOURCE_METADATA_FIELDS = (
    "certificate_number",
    "mia_number",
    "oms_organisation_id",
    "address_1",
    "address_2",
    "address_3",
    "address_4",
    "city",
    "postcode",
    "duns_number",
    "site_nca_reference",
)

DOCUMENT_COLUMNS = (
    "source",
    "source_document_id",
    "document_type",
    "oms_location_id",
    "site_name",
    "country",
    "inspection_date",
    "issue_date",
    "last_updated_date",
    "severity",
    "outcome",
)

RAW_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType(), True) for f in EXPORT_FIELDS]
    + [
        T.StructField("source", T.StringType(), True),
        T.StructField("ingestion_batch_id", T.StringType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("row_no", T.LongType(), True),
    ]
)

# Document types with a meaning of their own.
CERTIFICATE = "GMPC"
NON_COMPLIANCE = "GMPNC"
