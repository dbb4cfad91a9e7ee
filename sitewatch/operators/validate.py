"""Validation of raw export rows into bronze rows and a quarantine.

One pass over the raw history classifies every row: null tokens become NULL,
the three dates are parsed strictly, and each required field that fails adds a
flag to the row's rejection reason.  Valid rows become bronze; the rest are
quarantined with all their flags.  Both sides come from the same column
expressions, so every row lands on exactly one side.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewatch.functions.dates import parse_export_date
from sitewatch.functions.nulls import normalize_null_tokens
from sitewatch.schemas import EXPORT_FIELDS, REQUIRED_TEXT_FIELDS

# Every flag a rejection reason can carry, in reporting order.
REJECTION_FLAGS = (
    "oms_location_id",
    "doc_ref",
    "site_name",
    "country",
    "document_type",
    "inspection_end_date_null",
    "inspection_end_date_invalid",
    "issue_date_null",
    "issue_date_invalid",
)

# Flags about identifying the site and document, and flags about the
# document's business fields.
IDENTIFICATION_FLAGS = ("oms_location_id", "doc_ref", "site_name", "country")
BUSINESS_FLAGS = (
    "document_type",
    "inspection_end_date_null",
    "inspection_end_date_invalid",
    "issue_date_null",
    "issue_date_invalid",
)

# Typed date columns added beside the raw text.
INSPECTION_ON = "inspection_end_on"
ISSUE_ON = "issue_on"
LAST_UPDATED_ON = "last_updated_on"


def batch_info(batches: DataFrame) -> DataFrame:
    """Batch attributes joined onto rows: source, landing time and sequence.

    The batch table has one row per export landing, so it stays small; Spark's
    size-based join planning broadcasts it and falls back to a shuffle join
    beyond the threshold.
    """
    return batches.select(
        "ingestion_batch_id",
        F.col("source").alias("batch_source"),
        F.col("landed_at").alias("ingested_at"),
        "batch_seq",
    )


def with_batch_info(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows with ``source`` taken from the batch table (raw ``source`` may be
    NULL for batches loaded before the column existed), ``ingested_at`` (the
    batch's landing time) and ``batch_seq``."""
    joined = rows.join(batch_info(batches), "ingestion_batch_id", "left")
    return joined.withColumn("source", F.coalesce(F.col("batch_source"), F.col("source"))).drop(
        "batch_source"
    )


def _date_flag(text: str, parsed: Column, name: str) -> Column:
    return F.when(F.col(text).isNull(), F.lit(f"{name}_null")).when(
        parsed.isNull(), F.lit(f"{name}_invalid")
    )


def rejection_reason(inspection_on: Column, issue_on: Column) -> Column:
    """All failing flags joined by one space, or NULL for a valid row."""
    flags = [F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_TEXT_FIELDS]
    flags.append(_date_flag("inspection_end_date", inspection_on, "inspection_end_date"))
    flags.append(_date_flag("issue_date", issue_on, "issue_date"))
    joined = F.concat_ws(" ", *flags)
    return F.when(joined != "", joined)


def classify_rows(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Every raw row, normalized and judged.

    Returns the 19 export fields as text after null-token normalization, the
    lineage columns (``source`` from the batch table), ``ingested_at``,
    ``batch_seq``, typed dates ``inspection_end_on``, ``issue_on``,
    ``last_updated_on``, ``is_valid`` and ``rejection_reason``.  Repeated rows
    are kept.  A narrow, map-only transformation plus a join to the batch
    table.
    """
    # No null token is a date, so the raw text will do.  Validity is a plain
    # conjunction rather than an empty reason: the code that Spark generates for
    # either stays small enough for the JVM to compile.
    df = with_batch_info(rows, batches).withColumns(
        {
            INSPECTION_ON: parse_export_date("inspection_end_date"),
            ISSUE_ON: parse_export_date("issue_date"),
            LAST_UPDATED_ON: parse_export_date("last_updated_date"),
        }
    )
    df = normalize_null_tokens(df, EXPORT_FIELDS)
    required = [F.col(c).isNotNull() for c in (*REQUIRED_TEXT_FIELDS, INSPECTION_ON, ISSUE_ON)]
    return df.withColumns(
        {
            "rejection_reason": rejection_reason(F.col(INSPECTION_ON), F.col(ISSUE_ON)),
            "is_valid": reduce(and_, required),
        }
    )


def bronze_rows(classified: DataFrame) -> DataFrame:
    """Valid rows with typed dates: the 19 fields (dates as ``date``), lineage,
    ``ingested_at`` and ``batch_seq``."""
    typed = {
        "inspection_end_date": F.col(INSPECTION_ON),
        "issue_date": F.col(ISSUE_ON),
        "last_updated_date": F.col(LAST_UPDATED_ON),
    }
    cols = [typed.get(c, F.col(c)).alias(c) for c in EXPORT_FIELDS]
    return classified.where("is_valid").select(
        *cols, "source", "ingestion_batch_id", "source_file", "row_no", "ingested_at", "batch_seq"
    )


def raw_row_json() -> Column:
    """JSON object of the 19 export fields as text, NULL fields kept."""
    return F.to_json(F.struct(*[F.col(c) for c in EXPORT_FIELDS]), {"ignoreNullFields": "false"})


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Quarantined rows: source, batch, lineage, the row as JSON, the reason and
    ``rejected_at`` (the batch's landing time, so a replay writes the same
    rows)."""
    return classified.where(~F.col("is_valid")).select(
        "source",
        "ingestion_batch_id",
        "source_file",
        "row_no",
        raw_row_json().alias("raw_row"),
        "rejection_reason",
        F.col("ingested_at").alias("rejected_at"),
    )


def validation_result(classified: DataFrame) -> DataFrame:
    """One row per raw row with its verdict and typed dates."""
    return classified.select(
        "source",
        "ingestion_batch_id",
        "source_file",
        "row_no",
        "doc_ref",
        "oms_location_id",
        "document_type",
        "is_valid",
        "rejection_reason",
        F.col(INSPECTION_ON).alias("inspection_end_date"),
        F.col(ISSUE_ON).alias("issue_date"),
        F.col(LAST_UPDATED_ON).alias("last_updated_date"),
        "ingested_at",
    )


def rejection_flags(reason: Column) -> Column:
    """The reason split into its flags."""
    return F.split(reason, " ")


def rejection_category(rejected: DataFrame) -> DataFrame:
    """Tag quarantined rows as identification and/or business failures."""
    flags = rejection_flags(F.col("rejection_reason"))
    return rejected.select(
        "ingestion_batch_id",
        "source_file",
        "row_no",
        "rejection_reason",
        F.arrays_overlap(flags, F.array(*[F.lit(f) for f in IDENTIFICATION_FLAGS])).alias(
            "identification_failure"
        ),
        F.arrays_overlap(flags, F.array(*[F.lit(f) for f in BUSINESS_FLAGS])).alias(
            "business_failure"
        ),
    )


def rejection_summary(rejected: DataFrame) -> DataFrame:
    """Quarantined rows per batch and flag; a row counts once under each flag.

    The explode is map-side and the count is a partial aggregation, so the
    shuffle carries at most one row per (batch, flag) per task.
    """
    exploded = rejected.select(
        "source", "ingestion_batch_id", F.explode(rejection_flags(F.col("rejection_reason"))).alias("flag")
    )
    return exploded.groupBy("source", "ingestion_batch_id", "flag").agg(
        F.count(F.lit(1)).alias("rejected_rows")
    )


def required_field_impact(classified: DataFrame) -> DataFrame:
    """Per required field: rejected rows failing on it, and what would be
    recovered if it were optional: rows failing on nothing else, and the
    documents and sites that no valid row has."""
    failing = F.transform(rejection_flags(F.col("rejection_reason")), lambda f: F.regexp_replace(f, "_(null|invalid)$", ""))
    failed = classified.where(~F.col("is_valid")).withColumn("failing", failing)
    failed = failed.select("doc_ref", "oms_location_id", (F.size("failing") == 1).alias("alone"), F.explode("failing").alias("field"))
    impact = failed.groupBy("field").agg(
        F.count(F.lit(1)).alias("rejected_rows"), F.count_if("alone").alias("recovered_rows")
    )
    for key, name in (("doc_ref", "recovered_documents"), ("oms_location_id", "recovered_sites")):
        known = classified.where("is_valid").select(key).distinct()
        new = failed.where("alone").where(F.col(key).isNotNull()).select("field", key).distinct().join(known, key, "left_anti")
        impact = impact.join(new.groupBy("field").agg(F.count(F.lit(1)).alias(name)), "field", "left")
    required = [*REQUIRED_TEXT_FIELDS, "inspection_end_date", "issue_date"]
    fields = classified.sparkSession.createDataFrame([(f,) for f in required], "field string")
    return fields.join(impact, "field", "left").na.fill(0)
