"""Named jobs over a data folder.

Each job takes a ``SparkSession`` and the folder holding the input tables
(one Parquet dataset per table) and returns its result as a DataFrame.  Jobs
that maintain tables also write them, into a fresh run folder under the
warehouse root (see ``sitewatch.session``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch.functions.nulls import normalize_null_tokens
from sitewatch.operators import (
    alerts,
    checks,
    clients,
    curation,
    dispatch,
    exposure,
    folding,
    history,
    latest,
    lifecycle,
    matching,
    places,
    raw,
    registry,
    risk,
    stability,
    survival,
    validate,
    view_history,
    views,
)
from sitewatch.plans import pipeline
from sitewatch.plans.context import History, LandedExports
from sitewatch.schemas import EXPORT_FIELDS, RAW_COLUMNS, RAW_SCHEMA, SOURCE_METADATA_FIELDS
from sitewatch.session import new_run_dir, table_dir
from sitewatch.sources import ingest, storage, workbooks
from sitewatch.sources.releases import Releases
from sitewatch.streaming import monitors
from sitewatch.sources.tables import table_path

DOCUMENT_OUTPUT = (
    "source",
    "source_document_id",
    "document_type",
    "oms_location_id",
    "site_name",
    "country",
    "inspection_date",
    "issue_date",
    "last_updated_date",
)


# --- validation -------------------------------------------------------------


def date_text_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct date text of the raw history with its strict parse."""
    return raw.date_texts(History(spark, base_dir).inputs.export_rows)


def null_token_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows with spreadsheet null tokens turned into NULLs."""
    rows = History(spark, base_dir).inputs.export_rows
    return normalize_null_tokens(rows, EXPORT_FIELDS).select(*RAW_COLUMNS)


def bronze_validate_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw row with its verdict, reasons and typed dates.  Valid rows
    are written to bronze and the rest to the quarantine, both partitioned by
    source and batch (a replayed batch replaces its partitions)."""
    h = History(spark, base_dir)
    # Each output is a map-only pass over the raw history (no shuffle), so
    # recomputing the classification per output costs less than writing a
    # classified copy of every row first.
    classified = h.classified
    target = new_run_dir(spark, "bronze-load")
    storage.replace_batches(validate.bronze_rows(classified).drop("batch_seq"), f"{target}/bronze", classified)
    storage.replace_batches(validate.rejected_rows(classified), f"{target}/rejected", classified)
    return validate.validation_result(classified)


def rejection_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined rows tagged as identification and/or business failures."""
    h = History(spark, base_dir)
    return validate.rejection_category(h.classified.where(~F.col("is_valid")))


def rejection_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined rows per batch and failing flag."""
    h = History(spark, base_dir)
    return validate.rejection_summary(h.classified.where(~F.col("is_valid")))


def batch_duplicate_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of valid rows repeating all seven required fields within a batch."""
    return checks.batch_duplicates(History(spark, base_dir).bronze)


def field_fill_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill rate of every export field per batch."""
    return raw.field_fill_rates(History(spark, base_dir).inputs.export_rows)


def required_field_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """What making each required field optional would recover."""
    return validate.required_field_impact(History(spark, base_dir).classified)


# --- raw history ------------------------------------------------------------


def raw_batch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows loaded per source and batch."""
    h = History(spark, base_dir)
    return raw.raw_batch_counts(h.inputs.export_rows, h.batches)


def raw_schema_widen(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw history read under its current 23-column schema; rows written
    before ``source`` existed read it as NULL and are marked legacy."""
    rows = spark.read.schema(RAW_SCHEMA).parquet(table_path(base_dir, "export_rows"))
    return rows.select(
        "doc_ref",
        "source",
        "ingestion_batch_id",
        "source_file",
        "row_no",
        F.col("source").isNull().alias("legacy"),
    )


def newest_batch_id(h: History, source: str = "eu_register") -> str | None:
    """Id of the batch of ``source`` with the highest sequence that has rows."""
    first = raw.latest_batch_of_source(h.batches, h.inputs.export_rows, source).first()
    return first["ingestion_batch_id"] if first else None


def batch_rows_scan(spark: SparkSession, base_dir: str, batch_id: str | None = None) -> DataFrame:
    """Raw rows of one batch (by default the newest ``eu_register`` batch)."""
    h = History(spark, base_dir)
    batch_id = batch_id or newest_batch_id(h)
    rows = raw.batch_rows(h.inputs.export_rows, h.batches, batch_id)
    return rows.select(
        "doc_ref", "document_type", "oms_location_id", "source", "ingestion_batch_id", "source_file", "row_no"
    )


# --- latest versions --------------------------------------------------------


def latest_sites_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version of every site over all bronze history; the site table
    is overwritten as a whole."""
    return storage.overwrite(latest.latest_sites(History(spark, base_dir).bronze), new_run_dir(spark, "sites"))


def latest_documents_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version of every register document over all bronze history; the
    document table is overwritten as a whole."""
    return storage.overwrite(latest.latest_documents(History(spark, base_dir).bronze), new_run_dir(spark, "documents"))


def multi_source_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents of every feed, keyed by (source, document id)."""
    return latest.latest_documents_per_source(History(spark, base_dir).bronze).select(*DOCUMENT_OUTPUT)


def source_metadata_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current documents with their source-specific fields as JSON."""
    return latest.source_metadata(History(spark, base_dir).bronze, SOURCE_METADATA_FIELDS)


# --- matching ---------------------------------------------------------------


def registry_location_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One registry site per register location id."""
    return matching.registry_lookup(History(spark, base_dir).registry)


def registry_duplicate_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location ids claimed by several registry sites."""
    return matching.registry_duplicate_locations(History(spark, base_dir).registry)


def site_exact_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites linked to the registry by identical location id."""
    h = History(spark, base_dir)
    return matching.exact_matches(h.sites, h.registry)


def name_similarity_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Same-country (site, registry site) pairs with name score of at least 85."""
    h = History(spark, base_dir)
    return matching.name_similarity(h.sites, h.registry, matching.exact_matches(h.sites, h.registry))


def site_best_candidate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best registry candidate per site from the similarity join."""
    h = History(spark, base_dir)
    pairs = matching.name_similarity(h.sites, h.registry, matching.exact_matches(h.sites, h.registry), best=1)
    return matching.best_candidates(pairs)


def site_match_cascade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current site with its registry match; the site table is replaced
    by the matched rows (no earlier match survives) and the match counts are
    written beside it."""
    h = History(spark, base_dir)
    target = new_run_dir(spark, "site-matches")
    sites = storage.overwrite(h.matches, f"{target}/sites")
    storage.overwrite(matching.match_summary(sites), f"{target}/match_counts")
    return sites.select("oms_location_id", "site_name", "country", "registry_site_id", "match_confidence", "match_score")


def match_summary_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites matched exactly, by name, and not at all."""
    return matching.match_summary(History(spark, base_dir).matches)


def match_review_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites matched by name or not at all with their five best candidates."""
    h = History(spark, base_dir)
    return matching.review_queue(h.matches, h.registry)


def match_candidates_by_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry sites at the addresses of unmatched sites, to propose links."""
    h = History(spark, base_dir)
    return places.address_candidates(h.matches, h.registry)


def new_site_screening(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites that first appear in a landed export, screened against all known
    ones; those that may be known are written to a review queue."""
    known = History(spark, base_dir)
    h = History(spark, base_dir, LandedExports(spark, base_dir).rows)
    screened = places.screen_new_sites(h.sites, known.sites, h.registry).checkpoint()
    storage.overwrite(screened.where(F.col("route") == places.REVIEW), new_run_dir(spark, "new-site-reviews"))
    return screened


def apply_review_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches overridden by the latest review decision per site, written with
    all site attributes as a new version of the sites table."""
    h = History(spark, base_dir)
    overridden = matching.apply_decisions(h.matches, h.inputs.review_decisions)
    unchanged = h.matches.drop("registry_site_id", "match_confidence")
    sites = storage.overwrite(unchanged.join(overridden, "oms_location_id"), new_run_dir(spark, "sites"))
    return sites.select(*overridden.columns)


# --- views ------------------------------------------------------------------


def compliance_view_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every registry site with the current documents of its matched sites;
    the view table is overwritten."""
    h = History(spark, base_dir)
    view = views.compliance_view(h.registry, h.matches, h.documents)
    return storage.overwrite(view, new_run_dir(spark, "compliance-view"))


def compliance_view_accepted(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer view restricted to accepted document types."""
    h = History(spark, base_dir)
    return views.compliance_view_accepted(h.registry, h.matches, h.documents, h.inputs.accepted_types)


def compliance_view_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Since when and until when the customer view showed each document."""
    h = History(spark, base_dir)
    return view_history.customer_view_history(h.bronze, h.registry, h.inputs.accepted_types)


def unknown_type_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current documents per document type that is not accepted."""
    h = History(spark, base_dir)
    return views.unknown_types(h.documents, h.inputs.accepted_types)


def registry_next_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """The site registry with the outcome of reviews, written as a new version."""
    h = History(spark, base_dir)
    version = registry.next_registry(h.registry, h.matches, h.inputs.review_decisions)
    return storage.overwrite(version, new_run_dir(spark, "registry"))


def registry_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry sites with the register's current facts about them."""
    h = History(spark, base_dir)
    return views.registry_enrichment(h.registry, h.matches, h.documents, lifecycle.open_episodes(h.events))


def certificate_expiry_watch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry sites whose latest certificate is more than three years old."""
    h = History(spark, base_dir)
    return views.overdue_certificates(h.registry, h.matches, h.documents, h.as_of())


# --- alerts -----------------------------------------------------------------


def ncr_alerts_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert per non-compliance report, raised when it first appears;
    new alerts are appended to the alerts table partitioned by detecting
    batch, and a replay adds nothing."""
    candidates = alerts.first_alerts(History(spark, base_dir).bronze).select(*alerts.ALERT_COLUMNS)
    table = storage.append_new(
        candidates, table_dir(spark, "alerts"), ["source_document_id"], ["detected_in_batch_id"]
    )
    return table.select(*alerts.ALERT_COLUMNS)


def alert_status_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts with notification status and time from the delivery log,
    written as a new version of the alerts table."""
    h = History(spark, base_dir)
    raised = alerts.first_alerts(h.bronze).select(*alerts.ALERT_COLUMNS).checkpoint()
    status = alerts.alert_status(raised, h.inputs.delivery_log)
    unchanged = raised.drop("notification_status", "notified_at")
    table = storage.overwrite(unchanged.join(status, "source_document_id"), new_run_dir(spark, "alerts"))
    return table.select(*status.columns)


def delivery_retry_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts to resend: latest attempt failed or never attempted."""
    h = History(spark, base_dir)
    return alerts.retry_queue(alerts.first_alerts(h.bronze), h.inputs.delivery_log)


def ncr_update_tracking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerted reports updated in the register since their alert."""
    h = History(spark, base_dir)
    return alerts.update_tracking(alerts.first_alerts(h.bronze), h.documents)


def alert_latency_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time from landing to delivery of the alerts of each batch."""
    h = History(spark, base_dir)
    return alerts.alert_latency(alerts.first_alerts(h.bronze), h.batches_with_rows, h.inputs.delivery_log)


# --- lifecycle --------------------------------------------------------------


def batch_snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents new, returned, withdrawn and present per snapshot."""
    h = History(spark, base_dir)
    return lifecycle.snapshot_diff(h.inputs.export_rows, h.positions)


def ncr_lifecycle_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log of non-compliance detections and resolutions; only events not
    yet logged are appended, so a replay adds nothing."""
    events = History(spark, base_dir).events.select(*lifecycle.EVENT_COLUMNS)
    table = storage.append_new(
        events, table_dir(spark, "ncr-events"), ["source_document_id", "detected_in_batch_id", "event_type"]
    )
    return table.select(*lifecycle.EVENT_COLUMNS)


def ncr_reissue_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections following an earlier resolution at the same site."""
    return lifecycle.reissue_flags(History(spark, base_dir).events)


def ncr_site_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's current compliance picture; the status table is
    overwritten."""
    status = lifecycle.site_status(History(spark, base_dir).events)
    return storage.overwrite(status, new_run_dir(spark, "ncr-status"))


def notification_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notifications per event: internal team first, then subscribed clients;
    rows already queued are never queued again."""
    h = History(spark, base_dir)
    rows = clients.notification_outbox(h.events, h.inputs.subscriptions)
    # The id hashes the whole key (recipient included, which is NULL for the
    # internal team), so it identifies a queued row even where the key has a
    # NULL that an equality test would not match.
    return storage.append_new(rows, table_dir(spark, "outbox"), ["notification_id"]).select(*rows.columns)


def notification_dispatch_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queued detection notifications settled against the delivery log; the
    outbox is written anew with their status."""
    h = History(spark, base_dir)
    outbox = clients.notification_outbox(h.events, h.inputs.subscriptions)
    settled = dispatch.dispatch_state(outbox, h.events, h.inputs.delivery_log)
    others = outbox.where(F.col("event_type") != lifecycle.DETECTED)
    table = storage.overwrite(settled.unionByName(others, allowMissingColumns=True), new_run_dir(spark, "outbox"))
    return table.where(F.col("event_type") == lifecycle.DETECTED).select(
        *dispatch.EVENT, *dispatch.RECIPIENT, "attempts", "status", "sent_at", "may_send"
    )


def supply_chain_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indirect alerts to clients following a direct buyer of the site."""
    h = History(spark, base_dir)
    return clients.supply_chain_alerts(h.events, h.inputs.supplier_links, h.inputs.subscriptions)


def supply_chain_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry sites that depend on a supplier with an open report, however
    many links away."""
    h = History(spark, base_dir)
    today = F.to_date(F.lit(h.as_of()))
    valid = (F.col("valid_from") <= today) & (F.col("valid_to").isNull() | (F.col("valid_to") >= today))
    return exposure.supply_exposure(lifecycle.open_episodes(h.events), h.inputs.supplier_links.where(valid))


def client_active_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open reports at the sites each client follows."""
    h = History(spark, base_dir)
    return clients.client_active_alerts(h.events, h.inputs.subscriptions)


def client_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered compliance history of the sites each client follows."""
    h = History(spark, base_dir)
    return clients.client_timeline(h.events, h.inputs.subscriptions)


def client_reinstatement_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each client may have a followed site recommended again."""
    h = History(spark, base_dir)
    return clients.reinstatement_dates(h.events, h.inputs.subscriptions, h.as_of())


# --- history ----------------------------------------------------------------

RETENTION_CUTOFF = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def site_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version history of each site's attributes."""
    return history.site_versions(History(spark, base_dir).bronze)


def document_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sightings and versions of each register document."""
    return history.document_sightings(History(spark, base_dir).bronze)


def late_stale_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents delivered late with an older update date."""
    return history.stale_versions(History(spark, base_dir).bronze)


def withdrawn_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current documents missing from the newest snapshot of their source."""
    h = History(spark, base_dir)
    pres = lifecycle.presence(h.inputs.export_rows, h.positions)
    return history.withdrawn_documents(h.documents, pres, h.positions)


def site_attribute_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites listed under more than one name within one export."""
    return history.name_conflicts(History(spark, base_dir).bronze)


def site_rename_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Renames of sites across exports and whether the registry followed."""
    h = History(spark, base_dir)
    return history.renames_in_registry(history.site_renames(h.bronze), h.matches, h.registry)


def high_water_filter(spark: SparkSession, base_dir: str, batch_id: str | None = None) -> DataFrame:
    """Rows of a batch updated at or after the source's high-water mark (by
    default the newest ``eu_register`` batch)."""
    h = History(spark, base_dir)
    batch_id = batch_id or newest_batch_id(h)
    batch = h.batches.where(F.col("ingestion_batch_id") == batch_id).select("source", "landed_at").first()
    mark = history.high_water_mark(h.bronze, batch["source"], batch["landed_at"]) if batch else None
    return history.high_water_rows(h.bronze, batch_id, mark)


def history_retention(spark: SparkSession, base_dir: str, cutoff: dt.datetime = RETENTION_CUTOFF) -> DataFrame:
    """Bronze history kept after the retention cutoff, written as a new table
    version and read back."""
    h = History(spark, base_dir)
    table = storage.overwrite(history.retained_history(h.bronze, cutoff), new_run_dir(spark, "retained-history"))
    return table.select(*history.ROW_ID, "doc_ref", "oms_location_id", "kept_for")


def incremental_latest_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    """The document state folded batch by batch, each state a release; equal to
    the full rebuild.  Every fold reads the rows of its batch only."""
    h = History(spark, base_dir)
    order = [r["ingestion_batch_id"] for r in h.batches_with_rows.orderBy("landed_at", "ingestion_batch_id").collect()]
    columns = h.bronze.select("doc_ref", *folding.STATE_PAYLOAD)
    by_batch = storage.overwrite_partitions(columns, new_run_dir(spark, "bronze"), "ingestion_batch_id")
    state = folding.DocumentState(Releases(spark, new_run_dir(spark, "document-state")))
    for batch_id in order:
        state.fold(batch_id, by_batch.where(F.col("ingestion_batch_id") == F.lit(batch_id)))
    newest = state.read() if order else folding.fold(None, columns)
    return latest.conform_documents(newest).select(*DOCUMENT_OUTPUT)


# --- risk -------------------------------------------------------------------


def geo_risk_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries with three or more reports issued within 30 days."""
    return risk.geo_risk(risk.current_ncr_documents(History(spark, base_dir).documents))


def compliance_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 0-100 risk-adjusted compliance score per site with report history."""
    h = History(spark, base_dir)
    return risk.compliance_scores(lifecycle.site_status(h.events), h.as_of())


def alternative_suppliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to five ranked alternatives for registry sites with open reports."""
    h = History(spark, base_dir)
    return risk.alternative_suppliers(
        lifecycle.site_status(h.events), h.matches, h.documents, h.events, h.inputs.site_profiles, h.as_of()
    )


def resolution_days_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 90th percentile of days to resolve, per country."""
    h = History(spark, base_dir)
    return risk.resolution_quantiles(h.events, h.documents)


def ncr_resolution_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each open report is to be resolved within six months."""
    h = History(spark, base_dir)
    h.matches = h.sites.withColumn("registry_site_id", F.lit(None).cast("string")).limit(0)  # not needed here
    return survival.resolution_forecast(survival.episode_durations(h.events, h.documents, h.positions))


def approx_distinct_sites_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct sites per batch and country."""
    return risk.approx_distinct_sites(History(spark, base_dir).bronze)


# --- curation -----------------------------------------------------------------


def match_threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall of name matching per threshold against reviews."""
    h = History(spark, base_dir)
    return curation.threshold_sweep(h.sites, h.registry, h.inputs.review_decisions)


def related_site_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of sites linked by organisation, DUNS number or registry site."""
    h = History(spark, base_dir)
    return curation.site_clusters(spark, h.matches)


def incremental_site_matching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches after a first run without the newest batch and a second run
    that re-scores only new or changed sites."""
    h = History(spark, base_dir)
    newest = h.batches_with_rows.orderBy(F.col("landed_at").desc(), F.col("ingestion_batch_id").desc()).first()
    earlier_bronze = h.bronze.where(F.col("ingestion_batch_id") != newest["ingestion_batch_id"]) if newest else h.bronze
    target = new_run_dir(spark, "site-matches")
    first = curation.incremental_matches(spark, latest.latest_sites(earlier_bronze), h.registry, None, target + "/v1")
    second = curation.incremental_matches(spark, h.sites, h.registry, first, target + "/v2")
    return second.select("oms_location_id", "registry_site_id", "match_confidence", "match_score")


# --- workbooks ----------------------------------------------------------------


def workbook_format_sniff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Format of each landed file from its leading bytes."""
    return workbooks.sniff_formats(History(spark, base_dir).inputs.export_files)


def workbook_cells_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of cell text of the first sheet of every zip workbook."""
    files = History(spark, base_dir).inputs.export_files
    return workbooks.sheet_cells(workbooks.decode_workbooks(files)).where(F.col("row_no").isNotNull())


def header_row_detect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header row of each workbook."""
    files = History(spark, base_dir).inputs.export_files
    return workbooks.header_rows(workbooks.sheet_cells(workbooks.decode_workbooks(files)))


def header_conform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data rows of each complete workbook in canonical field order."""
    files = History(spark, base_dir).inputs.export_files
    rows = workbooks.conform_rows(workbooks.sheet_cells(workbooks.decode_workbooks(files)))
    return rows.select("source_file", "row_no", *EXPORT_FIELDS)


def header_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, unexpected and unreadable headers per file."""
    files = History(spark, base_dir).inputs.export_files
    return workbooks.drift_report(workbooks.decode_workbooks(files))


def raw_ingest_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files loaded into a raw history (written partitioned by source
    and batch, with a file error list and rows loaded per batch), read
    back."""
    h = History(spark, base_dir)
    decoded = workbooks.decode_workbooks(h.inputs.export_files).checkpoint()
    rows = ingest.ingest_files(h.inputs.export_files, h.batches, decoded)
    target = new_run_dir(spark, "raw-ingest")
    ingest.append_raw(rows, f"{target}/raw")
    ingest.file_errors(decoded).write.mode("overwrite").parquet(f"{target}/file_errors")
    loaded = spark.read.schema(RAW_SCHEMA).parquet(f"{target}/raw")
    loaded.groupBy("source", "ingestion_batch_id").agg(F.count(F.lit(1)).alias("rows_loaded")).write.mode(
        "overwrite"
    ).parquet(f"{target}/rows_per_batch")
    return loaded.select(*RAW_COLUMNS)


def per_source_ingest_config(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files ingested per source by each source's own configuration."""
    h = History(spark, base_dir)
    return ingest.ingest_with_configs(h.inputs.export_files, h.batches)


# --- whole chain --------------------------------------------------------------


def quality_check_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 26 data checks over the published tables, without stopping."""
    h = History(spark, base_dir)
    # The checks read most tables several times, so each is stored once.
    target = new_run_dir(spark, "checked-tables")
    h.bronze = storage.overwrite(h.bronze, f"{target}/bronze")
    tables = {
        "raw": h.inputs.export_rows,
        "bronze": h.bronze,
        "rejected": storage.overwrite(validate.rejected_rows(h.classified), f"{target}/rejected"),
        "sites": h.matches,
        "documents": h.documents,
        "registry": h.registry,
        "compliance_view": storage.overwrite(
            views.compliance_view(h.registry, h.matches, h.documents), f"{target}/compliance_view"
        ),
        "alerts": storage.overwrite(alerts.first_alerts(h.bronze), f"{target}/alerts"),
    }
    return checks.quality_report(tables)


def full_refresh_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole chain over the history plus the landed exports, into a fresh
    warehouse folder; row count per table."""
    return pipeline.run_pipeline(spark, base_dir, new_run_dir(spark, "full-refresh"))


# --- streaming ----------------------------------------------------------------


def validation_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running valid and rejected counts per batch from the raw stream."""
    return monitors.validation_counts(spark, base_dir, new_run_dir(spark, "validation-counts"))


def ncr_first_seen_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """First sighting of each non-compliance report from the raw stream."""
    return monitors.ncr_first_seen(spark, base_dir, new_run_dir(spark, "ncr-first-seen"))


def document_state_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current document table maintained by upserts from the raw stream."""
    out = monitors.document_state(spark, base_dir, new_run_dir(spark, "document-state-stream"))
    return out.select(*DOCUMENT_OUTPUT)


def geo_risk_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geo-risk signals maintained as reports stream in."""
    return monitors.geo_risk_stream(spark, base_dir, new_run_dir(spark, "geo-risk-stream"))


def landing_stream_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole chain run once per landed export; the resulting alerts."""
    return monitors.landing_monitor(spark, base_dir, new_run_dir(spark, "landing-monitor"))


# --- stability ----------------------------------------------------------------


def stability_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-in-time features and six-month labels per site and cut date."""
    h = History(spark, base_dir)
    cuts = stability.cut_times(h.batches_with_rows)
    return stability.stability_features(h.bronze, h.events, cuts)


def stability_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of a report within six months per site.

    The classifier is trained on cuts before the last eligible one and its
    area under the ROC curve on that last cut is written beside the fitted
    model; the final model, trained on every cut, scores all sites as of the
    newest landing."""
    h = History(spark, base_dir)
    cuts = stability.cut_times(h.batches_with_rows)
    target = new_run_dir(spark, "stability-model")
    features = stability.stability_features(h.bronze, h.events, cuts).checkpoint()
    if features.isEmpty():  # too short a history to learn from
        return stability.unscored(h.bronze)
    if len(cuts) >= 2:
        holdout_model = stability.train(features.where(F.col("cut_at") < F.lit(cuts[-1]).cast("timestamp")))
        auc = stability.holdout_auc(holdout_model, features.where(F.col("cut_at") == F.lit(cuts[-1]).cast("timestamp")))
        spark.createDataFrame([(cuts[-1], auc)], "cut_at timestamp, holdout_auc double").write.mode("overwrite").parquet(
            f"{target}/holdout"
        )
    model = stability.train(features)
    model.write().overwrite().save(f"{target}/model")
    current = stability.stability_features(h.bronze, h.events, [h.as_of()], with_label=False)
    return stability.score(model, current)
