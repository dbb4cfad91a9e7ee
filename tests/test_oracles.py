"""Jobs compared with reference SQL over the small and the odd data folders."""

import os

import pytest

from helpers import assert_same_rows
from sitewatch.plans import jobs, oracles

CASES = [
    (jobs.date_text_parse, oracles.DATE_TEXT_PARSE_SQL),
    (jobs.bronze_validate_load, oracles.VALIDATION_RESULT_SQL),
    (jobs.rejection_summary, oracles.REJECTION_SUMMARY_SQL),
    (jobs.latest_sites_rebuild, oracles.LATEST_SITES_SQL),
    (jobs.latest_documents_rebuild, oracles.LATEST_DOCUMENTS_SQL),
    (jobs.multi_source_documents, oracles.DOCUMENTS_PER_SOURCE_SQL),
    (jobs.unknown_type_monitor, oracles.UNKNOWN_TYPES_SQL),
    (jobs.batch_duplicate_check, oracles.BATCH_DUPLICATES_SQL),
    (jobs.raw_batch_counts, oracles.RAW_BATCH_COUNTS_SQL),
    (jobs.field_fill_rates, oracles.FIELD_FILL_RATES_SQL),
    (jobs.registry_location_lookup, oracles.REGISTRY_LOOKUP_SQL),
    (jobs.registry_duplicate_locations, oracles.REGISTRY_DUPLICATES_SQL),
    (jobs.site_attribute_conflicts, oracles.NAME_CONFLICTS_SQL),
    (jobs.document_version_history, oracles.DOCUMENT_SIGHTINGS_SQL),
    (jobs.late_stale_versions, oracles.STALE_VERSIONS_SQL),
    (jobs.geo_risk_signals, oracles.GEO_RISK_SQL),
    (jobs.incremental_latest_fold, oracles.CURRENT_DOCUMENTS_SQL),
    (jobs.batch_snapshot_diff, oracles.SNAPSHOT_DIFF_SQL),
    (jobs.withdrawn_documents, oracles.WITHDRAWN_SQL),
    (jobs.site_history_scd2, oracles.SITE_VERSIONS_SQL),
    (jobs.ncr_alerts_append, oracles.FIRST_ALERTS_SQL),
    (jobs.high_water_filter, oracles.HIGH_WATER_SQL),
    (jobs.history_retention, oracles.RETENTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    assert_same_rows(job(spark, base), base, sql)
