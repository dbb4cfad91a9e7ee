"""Non-compliance lifecycle across export snapshots.

Each batch is a full snapshot of one source's register, so a report that is
missing from a batch has been withdrawn.  An *episode* is a maximal run of
consecutive batches of a source (batches with rows, ordered by ``batch_seq``)
in which a non-compliance report is present.  Every episode is detected at its
first batch and resolved at most once: at the first batch after it, or
earlier, at the first batch of the episode by whose landing the report's site
holds a valid certificate issued after the report.

Work is keyed by document or by (site, month), never by site alone, so a
site holding a large share of all rows does not become one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitewatch.functions.nulls import null_token_free
from sitewatch.schemas import CERTIFICATE, NON_COMPLIANCE

DETECTED = "ncr_detected"
RESOLVED = "ncr_resolved"


def batch_positions(batches: DataFrame, rows: DataFrame) -> DataFrame:
    """Batches with rows, numbered 1.. per source in ``batch_seq`` order.  The
    batch table holds one row per landing, so the window is tiny."""
    present = rows.select("ingestion_batch_id").distinct()
    with_rows = batches.join(present, "ingestion_batch_id", "left_semi")
    order = Window.partitionBy("source").orderBy("batch_seq")
    return with_rows.select(
        "source", "ingestion_batch_id", "batch_seq", "landed_at", F.row_number().over(order).alias("pos")
    )


def presence(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Distinct (document, batch) pairs: a document is present in a batch when
    a raw row of the batch carries its reference, valid or not."""
    refs = rows.select(null_token_free("doc_ref").alias("doc_ref"), "ingestion_batch_id")
    distinct = refs.where(F.col("doc_ref").isNotNull()).distinct()
    return distinct.join(positions, "ingestion_batch_id")


def snapshot_diff(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Per batch: documents present, new, returned and removed against the
    previous batch of the same source."""
    pres = presence(rows, positions)
    per_doc = Window.partitionBy("source", "doc_ref").orderBy("pos")
    flagged = pres.withColumn("prev_pos", F.lag("pos").over(per_doc)).withColumn(
        "next_pos", F.lead("pos").over(per_doc)
    )
    counts = flagged.groupBy("source", "ingestion_batch_id").agg(
        F.count(F.lit(1)).alias("present_docs"),
        F.sum(F.when(F.col("prev_pos").isNull(), 1).otherwise(0)).alias("new_docs"),
        F.sum(F.when(F.col("prev_pos") < F.col("pos") - 1, 1).otherwise(0)).alias("returned_docs"),
    )
    # A document removed in batch p+1 is one present in p whose next sighting
    # is not p+1; count it under batch p+1 when that batch exists.
    removed = flagged.where(F.col("next_pos").isNull() | (F.col("next_pos") > F.col("pos") + 1)).select(
        "source", (F.col("pos") + 1).alias("pos")
    )
    removed_counts = removed.groupBy("source", "pos").agg(F.count(F.lit(1)).alias("removed_docs"))
    out = positions.join(counts, ["source", "ingestion_batch_id"], "left").join(
        removed_counts, ["source", "pos"], "left"
    )
    return out.select(
        "source",
        "ingestion_batch_id",
        "batch_seq",
        F.coalesce("present_docs", F.lit(0)).cast("bigint").alias("present_docs"),
        F.coalesce("new_docs", F.lit(0)).cast("bigint").alias("new_docs"),
        F.coalesce("returned_docs", F.lit(0)).cast("bigint").alias("returned_docs"),
        F.coalesce("removed_docs", F.lit(0)).cast("bigint").alias("removed_docs"),
    )


def ncr_references(rows: DataFrame) -> DataFrame:
    """Documents with some raw row of type exactly ``GMPNC``."""
    refs = rows.where(F.col("document_type") == NON_COMPLIANCE).select(null_token_free("doc_ref").alias("doc_ref"))
    return refs.where(F.col("doc_ref").isNotNull()).distinct()


def episodes(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """One row per episode of a non-compliance report: source, doc_ref,
    first and last position, and the position after it (NULL when the
    episode reaches the newest batch)."""
    pres = presence(rows, positions).join(ncr_references(rows), "doc_ref", "left_semi")
    per_doc = Window.partitionBy("source", "doc_ref").orderBy("pos")
    islands = pres.withColumn("island", F.col("pos") - F.row_number().over(per_doc))
    spans = islands.groupBy("source", "doc_ref", "island").agg(
        F.min("pos").alias("start_pos"), F.max("pos").alias("end_pos")
    )
    last = positions.groupBy("source").agg(F.max("pos").alias("last_pos"))
    spans = spans.join(last, "source")
    return spans.select(
        "source",
        "doc_ref",
        "start_pos",
        "end_pos",
        F.when(F.col("end_pos") < F.col("last_pos"), F.col("end_pos") + 1).alias("after_pos"),
    )


def earliest_later_certificate(ncrs: DataFrame, bronze: DataFrame) -> DataFrame:
    """For each (``oms_location_id``, ``issue_date``) of ``ncrs``: the earliest
    landing time by which the site holds a valid certificate issued strictly
    later, as ``certified_at`` (NULL if never).

    Certificates are reduced to the first landing per (site, issue date).  A
    certificate issued in a later month is found through a per-site suffix
    minimum over months (at most one row per site and month); one issued
    later in the same month through an equi-join on (site, month) that meets
    at most 31 dates per report.  Both are linear in the data, whatever the
    size of the largest site.
    """
    certs = bronze.where(F.col("document_type") == CERTIFICATE).where(F.col("issue_date").isNotNull())
    per_day = certs.groupBy("oms_location_id", "issue_date").agg(F.min("ingested_at").alias("landed"))
    per_day = per_day.withColumn("month", F.trunc("issue_date", "month"))
    per_month = per_day.groupBy("oms_location_id", "month").agg(F.min("landed").alias("landed"))

    keys = ncrs.select("oms_location_id", "issue_date").where(
        F.col("oms_location_id").isNotNull() & F.col("issue_date").isNotNull()
    ).distinct()
    keys = keys.withColumn("month", F.trunc("issue_date", "month"))

    same_month = (
        keys.alias("k")
        .join(
            per_day.alias("c"),
            (F.col("k.oms_location_id") == F.col("c.oms_location_id"))
            & (F.col("k.month") == F.col("c.month"))
            & (F.col("c.issue_date") > F.col("k.issue_date")),
        )
        .groupBy(F.col("k.oms_location_id").alias("oms_location_id"), F.col("k.issue_date").alias("issue_date"))
        .agg(F.min("c.landed").alias("same_month"))
    )
    # Suffix minimum over later months, per site: the rows of a site are its
    # distinct certificate months plus its distinct report months, a number
    # bounded by the calendar rather than by the data.
    key_months = keys.select("oms_location_id", "month").distinct().withColumn(
        "landed", F.lit(None).cast("timestamp")
    )
    months = per_month.unionByName(key_months).withColumn(
        "month_idx", F.year("month") * 12 + F.month("month")
    )
    later = Window.partitionBy("oms_location_id").orderBy("month_idx").rangeBetween(1, Window.unboundedFollowing)
    suffix = months.withColumn("later_months", F.min("landed").over(later))
    later_months = suffix.groupBy("oms_location_id", "month").agg(F.min("later_months").alias("later_months"))

    result = keys.join(same_month, ["oms_location_id", "issue_date"], "left").join(
        later_months, ["oms_location_id", "month"], "left"
    )
    return result.select(
        "oms_location_id", "issue_date", F.least("same_month", "later_months").alias("certified_at")
    )


def event_id(document: F.Column) -> F.Column:
    """The same id for the same event, whenever it is derived."""
    key = F.concat_ws("|", F.col("source"), document, F.col("event_type"), F.col("detected_in_batch_id"))
    return F.substring(F.sha2(key, 256), 1, 32).alias("event_id")


def episode_events(
    rows: DataFrame,
    batches: DataFrame,
    bronze: DataFrame,
    documents: DataFrame,
    matches: DataFrame,
) -> DataFrame:
    """The event log with episode bookkeeping.

    Columns: ``event_id``, ``oms_location_id``, ``source_document_id``,
    ``event_type``, ``event_timestamp``, ``detected_in_batch_id``,
    ``issue_date``, ``registry_site_id``, and for the episode: ``source``,
    ``episode_start`` (position of its first batch), ``resolved_at`` (landing
    of its resolution or NULL) and ``detected_at``.
    """
    positions = batch_positions(batches, rows)
    eps = episodes(rows, positions)
    docs = documents.select(F.col("source_document_id").alias("doc_ref"), "oms_location_id", "issue_date")
    eps = eps.join(docs, "doc_ref", "left")
    cert = earliest_later_certificate(eps.select("oms_location_id", "issue_date"), bronze)
    eps = eps.join(cert, ["oms_location_id", "issue_date"], "left")

    # First batch of the episode landed at or after the certificate: every
    # episode meets only the batches of its own source (one per landing).
    pos = positions.select("source", "pos", "landed_at")
    certified = (
        eps.alias("e")
        .join(
            pos.alias("p"),
            (F.col("e.source") == F.col("p.source"))
            & (F.col("p.pos") >= F.col("e.start_pos"))
            & (F.col("p.pos") <= F.col("e.end_pos"))
            & (F.col("p.landed_at") >= F.col("e.certified_at")),
        )
        .groupBy(F.col("e.source").alias("source"), F.col("e.doc_ref").alias("doc_ref"), F.col("e.start_pos").alias("start_pos"))
        .agg(F.min("p.pos").alias("cert_pos"))
    )
    eps = eps.join(certified, ["source", "doc_ref", "start_pos"], "left")
    eps = eps.withColumn("resolve_pos", F.least("cert_pos", "after_pos"))

    by_pos = positions.select("source", "pos", "ingestion_batch_id", "landed_at")
    start = by_pos.select(
        "source",
        F.col("pos").alias("start_pos"),
        F.col("ingestion_batch_id").alias("start_batch"),
        F.col("landed_at").alias("detected_at"),
    )
    end = by_pos.select(
        "source",
        F.col("pos").alias("resolve_pos"),
        F.col("ingestion_batch_id").alias("resolve_batch"),
        F.col("landed_at").alias("resolved_at"),
    )
    eps = eps.join(start, ["source", "start_pos"]).join(end, ["source", "resolve_pos"], "left")
    eps = eps.join(
        matches.select("oms_location_id", "registry_site_id").where(F.col("oms_location_id").isNotNull()),
        "oms_location_id",
        "left",
    )

    detected = eps.select(
        "*",
        F.lit(DETECTED).alias("event_type"),
        F.col("detected_at").alias("event_timestamp"),
        F.col("start_batch").alias("detected_in_batch_id"),
    )
    resolved = eps.where(F.col("resolve_pos").isNotNull()).select(
        "*",
        F.lit(RESOLVED).alias("event_type"),
        F.col("resolved_at").alias("event_timestamp"),
        F.col("resolve_batch").alias("detected_in_batch_id"),
    )
    events = detected.unionByName(resolved)
    return events.select(
        event_id(F.col("doc_ref")),
        "oms_location_id",
        F.col("doc_ref").alias("source_document_id"),
        "event_type",
        "event_timestamp",
        "detected_in_batch_id",
        "issue_date",
        "registry_site_id",
        "source",
        F.col("start_pos").alias("episode_start"),
        "detected_at",
        "resolved_at",
    )


EVENT_COLUMNS = (
    "event_id",
    "oms_location_id",
    "source_document_id",
    "event_type",
    "event_timestamp",
    "detected_in_batch_id",
    "issue_date",
    "registry_site_id",
)


def reissue_flags(events: DataFrame) -> DataFrame:
    """Detections that follow a resolution at the same site (any report of
    it).  The earliest resolution per site is a partial aggregate, so the join
    carries one row per site."""
    first_resolution = (
        events.where((F.col("event_type") == RESOLVED) & F.col("oms_location_id").isNotNull())
        .groupBy("oms_location_id")
        .agg(F.min("event_timestamp").alias("first_resolved_at"))
    )
    joined = events.join(first_resolution, "oms_location_id", "left")
    reissued = (F.col("event_type") == DETECTED) & (
        F.coalesce(F.col("first_resolved_at") < F.col("event_timestamp"), F.lit(False))
    )
    return joined.select(
        "source_document_id", "detected_in_batch_id", "event_type", "oms_location_id", reissued.alias("is_reissued")
    )


def site_status(events: DataFrame) -> DataFrame:
    """Each site's current compliance picture from the event log."""
    det = F.col("event_type") == DETECTED
    res = F.col("event_type") == RESOLVED
    days = F.datediff(F.to_date("resolved_at"), F.to_date("detected_at"))
    stats = events.where(F.col("oms_location_id").isNotNull()).groupBy("oms_location_id").agg(
        F.sum(F.when(det, 1).otherwise(0)).cast("bigint").alias("total_ncr_count"),
        F.sum(F.when(det & F.col("resolved_at").isNull(), 1).otherwise(0)).cast("bigint").alias("active_ncr_count"),
        F.min(F.when(det, F.col("issue_date"))).alias("first_ncr_date"),
        F.max(F.when(det, F.col("issue_date"))).alias("last_ncr_date"),
        F.to_date(F.max(F.when(res, F.col("event_timestamp")))).alias("last_resolved_date"),
        F.avg(F.when(res, days)).alias("avg_resolution_days"),
        F.first("registry_site_id", ignorenulls=True).alias("registry_site_id"),
    )
    return stats.select(
        "oms_location_id",
        "registry_site_id",
        F.when(F.col("active_ncr_count") > 0, "non_compliant").otherwise("compliant").alias("current_status"),
        "active_ncr_count",
        "total_ncr_count",
        "first_ncr_date",
        "last_ncr_date",
        "last_resolved_date",
        F.col("avg_resolution_days").cast("double").alias("avg_resolution_days"),
    )


def open_episodes(events: DataFrame) -> DataFrame:
    """Detections whose episode has no resolution."""
    return events.where((F.col("event_type") == DETECTED) & F.col("resolved_at").isNull())
