"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each constant is one SELECT over the input tables registered as views under
their own names.  They state the result declaratively - windows with
``row_number``, plain GROUP BYs - and are compared with the Spark jobs in the
tests.  Jobs whose result depends on name similarity or on order-dependent
state are checked by brute force in the tests instead.
"""

from __future__ import annotations

from sitewatch.functions.dates import ISO_DATE_SHAPE
from sitewatch.functions.nulls import NULL_TOKENS
from sitewatch.schemas import EXPORT_FIELDS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_SHAPE = ISO_DATE_SHAPE.lstrip("^").replace(r"\z", "")


def _date(col: str) -> str:
    """Strict date parse of ``col`` in DuckDB: whole-text ISO shape, a real
    instant (hour 24 excluded), UTC calendar date."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '{_SHAPE}') "
        f"AND (length({col}) = 10 OR substr({col}, 12, 2) <= '23') "
        f"THEN CAST(timezone('UTC', TRY_CAST({col} AS TIMESTAMPTZ)) AS DATE) END)"
    )


_NORMALIZED = ",\n    ".join(f"CASE WHEN r.{f} IN ({_TOKENS}) THEN NULL ELSE r.{f} END AS {f}" for f in EXPORT_FIELDS)

# Classified raw rows and bronze, shared by the statements below.
BRONZE_CTE = f"""
WITH norm AS (
  SELECT
    {_NORMALIZED},
    r.ingestion_batch_id, r.source_file, r.row_no,
    coalesce(b.source, r.source) AS source, b.landed_at AS ingested_at, b.batch_seq
  FROM export_rows r LEFT JOIN export_batches b USING (ingestion_batch_id)
), typed AS (
  SELECT *, {_date('inspection_end_date')} AS insp, {_date('issue_date')} AS iss,
         {_date('last_updated_date')} AS lud
  FROM norm
), judged AS (
  SELECT *, NULLIF(concat_ws(' ',
      CASE WHEN oms_location_id IS NULL THEN 'oms_location_id' END,
      CASE WHEN doc_ref IS NULL THEN 'doc_ref' END,
      CASE WHEN site_name IS NULL THEN 'site_name' END,
      CASE WHEN country IS NULL THEN 'country' END,
      CASE WHEN document_type IS NULL THEN 'document_type' END,
      CASE WHEN inspection_end_date IS NULL THEN 'inspection_end_date_null'
           WHEN insp IS NULL THEN 'inspection_end_date_invalid' END,
      CASE WHEN issue_date IS NULL THEN 'issue_date_null'
           WHEN iss IS NULL THEN 'issue_date_invalid' END), '') AS rejection_reason
  FROM typed
), bronze AS (
  SELECT * FROM judged WHERE rejection_reason IS NULL
)
"""

_WINNER = "lud DESC NULLS LAST, ingested_at DESC, ingestion_batch_id DESC, doc_ref DESC, source_file DESC, row_no DESC"

DATE_TEXT_PARSE_SQL = f"""
SELECT text, {_date('text')} AS parsed FROM (
  SELECT inspection_end_date AS text FROM export_rows UNION
  SELECT issue_date FROM export_rows UNION
  SELECT last_updated_date FROM export_rows) t
WHERE text IS NOT NULL
"""

VALIDATION_RESULT_SQL = (
    BRONZE_CTE
    + """
SELECT source, ingestion_batch_id, source_file, row_no, doc_ref, oms_location_id, document_type,
       rejection_reason IS NULL AS is_valid, rejection_reason,
       insp AS inspection_end_date, iss AS issue_date, lud AS last_updated_date, ingested_at
FROM judged
"""
)

REJECTION_SUMMARY_SQL = (
    BRONZE_CTE
    + """
SELECT source, ingestion_batch_id, flag, count(*)::BIGINT AS rejected_rows
FROM (SELECT source, ingestion_batch_id, unnest(string_split(rejection_reason, ' ')) AS flag
      FROM judged WHERE rejection_reason IS NOT NULL) f
GROUP BY source, ingestion_batch_id, flag
"""
)

LATEST_SITES_SQL = (
    BRONZE_CTE
    + f"""
SELECT oms_location_id, oms_organisation_id, site_name, address_1, address_2, address_3, address_4,
       city, postcode, country, duns_number, site_nca_reference, lud AS last_updated_date,
       CAST(NULL AS VARCHAR) AS registry_site_id, 'unmatched' AS match_confidence
FROM (SELECT *, row_number() OVER (PARTITION BY oms_location_id ORDER BY {_WINNER}) AS rn FROM bronze) w
WHERE rn = 1
"""
)

LATEST_DOCUMENTS_SQL = (
    BRONZE_CTE
    + f"""
SELECT source, doc_ref AS source_document_id, document_type, oms_location_id, site_name, country,
       insp AS inspection_date, iss AS issue_date, lud AS last_updated_date,
       CAST(NULL AS VARCHAR) AS severity, CAST(NULL AS VARCHAR) AS outcome
FROM (SELECT *, row_number() OVER (PARTITION BY doc_ref ORDER BY {_WINNER}) AS rn FROM bronze) w
WHERE rn = 1
"""
)

DOCUMENTS_PER_SOURCE_SQL = (
    BRONZE_CTE
    + f"""
SELECT source, doc_ref AS source_document_id, document_type, oms_location_id, site_name, country,
       insp AS inspection_date, iss AS issue_date, lud AS last_updated_date
FROM (SELECT *, row_number() OVER (PARTITION BY source, doc_ref ORDER BY {_WINNER}) AS rn FROM bronze) w
WHERE rn = 1
"""
)

UNKNOWN_TYPES_SQL = (
    BRONZE_CTE
    + f"""
SELECT document_type, count(*)::BIGINT AS occurrences
FROM (SELECT *, row_number() OVER (PARTITION BY doc_ref ORDER BY {_WINNER}) AS rn FROM bronze) w
WHERE rn = 1 AND document_type NOT IN (SELECT document_type FROM accepted_types)
GROUP BY document_type
"""
)

BATCH_DUPLICATES_SQL = (
    BRONZE_CTE
    + """
SELECT ingestion_batch_id, oms_location_id, doc_ref, site_name, country, document_type,
       insp AS inspection_end_date, iss AS issue_date, count(*)::BIGINT AS duplicate_count
FROM bronze
GROUP BY ingestion_batch_id, oms_location_id, doc_ref, site_name, country, document_type, insp, iss
HAVING count(*) > 1
"""
)

RAW_BATCH_COUNTS_SQL = """
SELECT b.source, r.ingestion_batch_id, b.batch_seq, b.landed_at, count(*)::BIGINT AS rows_loaded
FROM export_rows r LEFT JOIN export_batches b USING (ingestion_batch_id)
GROUP BY b.source, r.ingestion_batch_id, b.batch_seq, b.landed_at
"""

FIELD_FILL_RATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT ingestion_batch_id, '{f}' AS field, count(*)::BIGINT AS rows,
       count(CASE WHEN {f} IN ({_TOKENS}) THEN NULL ELSE {f} END)::BIGINT AS filled,
       count(CASE WHEN {f} IN ({_TOKENS}) THEN NULL ELSE {f} END) / count(*) AS fill_rate
FROM export_rows GROUP BY ingestion_batch_id"""
    for f in EXPORT_FIELDS
)

REGISTRY_LOOKUP_SQL = """
SELECT oms_location_id, min(registry_site_id) AS registry_site_id
FROM registry_sites WHERE oms_location_id IS NOT NULL GROUP BY oms_location_id
"""

REGISTRY_DUPLICATES_SQL = """
SELECT oms_location_id, count(*)::BIGINT AS claims, list_sort(list(registry_site_id)) AS registry_site_ids,
       min(registry_site_id) AS kept_site_id
FROM registry_sites WHERE oms_location_id IS NOT NULL GROUP BY oms_location_id HAVING count(*) > 1
"""

NAME_CONFLICTS_SQL = (
    BRONZE_CTE
    + """
SELECT ingestion_batch_id, oms_location_id, count(DISTINCT site_name)::BIGINT AS name_count,
       list_sort(list(DISTINCT site_name)) AS names
FROM bronze GROUP BY ingestion_batch_id, oms_location_id HAVING count(DISTINCT site_name) > 1
"""
)

DOCUMENT_SIGHTINGS_SQL = (
    BRONZE_CTE
    + """
SELECT doc_ref, count(DISTINCT ingestion_batch_id)::BIGINT AS batches_present,
       count(DISTINCT lud)::BIGINT AS versions, min(ingested_at) AS first_seen_at, max(ingested_at) AS last_seen_at,
       list_sort(list(DISTINCT document_type)) AS document_types
FROM bronze GROUP BY doc_ref
"""
)

STALE_VERSIONS_SQL = (
    BRONZE_CTE
    + """
, per_batch AS (
  SELECT doc_ref, ingestion_batch_id, ingested_at, max(lud) AS batch_last_updated
  FROM bronze WHERE lud IS NOT NULL GROUP BY doc_ref, ingestion_batch_id, ingested_at
)
SELECT a.doc_ref, a.ingestion_batch_id, a.batch_last_updated, max(b.batch_last_updated) AS prior_max_last_updated
FROM per_batch a JOIN per_batch b ON a.doc_ref = b.doc_ref AND b.ingested_at < a.ingested_at
GROUP BY a.doc_ref, a.ingestion_batch_id, a.batch_last_updated
HAVING a.batch_last_updated < max(b.batch_last_updated)
"""
)

GEO_RISK_SQL = (
    BRONZE_CTE
    + f"""
, docs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_ref ORDER BY {_WINNER}) AS rn FROM bronze) w
  WHERE rn = 1 AND document_type = 'GMPNC' AND iss IS NOT NULL
), days AS (SELECT DISTINCT country, iss AS d FROM docs)
SELECT days.country, CAST(days.d - INTERVAL 29 DAY AS DATE) AS window_start, days.d AS window_end,
       count(*)::BIGINT AS ncr_count
FROM days JOIN docs ON docs.country = days.country AND docs.iss BETWEEN days.d - INTERVAL 29 DAY AND days.d
GROUP BY days.country, days.d HAVING count(*) >= 3
"""
)

APPROX_DISTINCT_EXACT_SQL = (
    BRONZE_CTE
    + """
SELECT ingestion_batch_id, country, count(DISTINCT oms_location_id)::DOUBLE AS distinct_sites
FROM bronze GROUP BY ingestion_batch_id, country
"""
)

CURRENT_DOCUMENTS_SQL = (
    BRONZE_CTE
    + f"""
SELECT source, doc_ref AS source_document_id, document_type, oms_location_id, site_name, country,
       insp AS inspection_date, iss AS issue_date, lud AS last_updated_date
FROM (SELECT *, row_number() OVER (PARTITION BY doc_ref ORDER BY {_WINNER}) AS rn FROM bronze) w
WHERE rn = 1
"""
)

# Presence of documents in batches with rows, numbered per source.
_PRESENCE_CTE = f"""
WITH pos AS (
  SELECT b.source, b.ingestion_batch_id, b.batch_seq, b.landed_at,
         row_number() OVER (PARTITION BY b.source ORDER BY b.batch_seq) AS pos
  FROM export_batches b WHERE b.ingestion_batch_id IN (SELECT ingestion_batch_id FROM export_rows)
), pres AS (
  SELECT DISTINCT p.source, p.ingestion_batch_id, p.pos, p.landed_at,
         CASE WHEN r.doc_ref IN ({_TOKENS}) THEN NULL ELSE r.doc_ref END AS doc_ref
  FROM export_rows r JOIN pos p USING (ingestion_batch_id)
  WHERE CASE WHEN r.doc_ref IN ({_TOKENS}) THEN NULL ELSE r.doc_ref END IS NOT NULL
)
"""

SNAPSHOT_DIFF_SQL = (
    _PRESENCE_CTE
    + """
SELECT p.source, p.ingestion_batch_id, p.batch_seq,
  (SELECT count(*) FROM pres c WHERE c.source = p.source AND c.pos = p.pos)::BIGINT AS present_docs,
  (SELECT count(*) FROM pres c WHERE c.source = p.source AND c.pos = p.pos
     AND NOT EXISTS (SELECT 1 FROM pres e WHERE e.source = c.source AND e.doc_ref = c.doc_ref AND e.pos < c.pos))::BIGINT AS new_docs,
  (SELECT count(*) FROM pres c WHERE c.source = p.source AND c.pos = p.pos
     AND NOT EXISTS (SELECT 1 FROM pres e WHERE e.source = c.source AND e.doc_ref = c.doc_ref AND e.pos = c.pos - 1)
     AND EXISTS (SELECT 1 FROM pres e WHERE e.source = c.source AND e.doc_ref = c.doc_ref AND e.pos < c.pos - 1))::BIGINT AS returned_docs,
  (SELECT count(*) FROM pres c WHERE c.source = p.source AND c.pos = p.pos - 1
     AND NOT EXISTS (SELECT 1 FROM pres e WHERE e.source = c.source AND e.doc_ref = c.doc_ref AND e.pos = p.pos))::BIGINT AS removed_docs
FROM pos p
"""
)

WITHDRAWN_SQL = (
    _PRESENCE_CTE
    + BRONZE_CTE.replace("WITH norm AS", ", norm AS")
    + f"""
, docs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_ref ORDER BY {_WINNER}) AS rn FROM bronze) w WHERE rn = 1
), newest AS (SELECT source, max(pos) AS pos FROM pos GROUP BY source)
SELECT d.doc_ref AS source_document_id, d.source, d.document_type,
  (SELECT arg_max(ingestion_batch_id, pos) FROM pres e WHERE e.source = d.source AND e.doc_ref = d.doc_ref) AS last_seen_batch_id,
  (SELECT arg_max(landed_at, pos) FROM pres e WHERE e.source = d.source AND e.doc_ref = d.doc_ref) AS last_seen_at
FROM docs d JOIN newest n ON n.source = d.source
WHERE NOT EXISTS (SELECT 1 FROM pres e WHERE e.source = d.source AND e.doc_ref = d.doc_ref AND e.pos = n.pos)
"""
)

SITE_VERSIONS_SQL = (
    BRONZE_CTE
    + f"""
, reps AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY oms_location_id, ingestion_batch_id ORDER BY {_WINNER}) AS rn FROM bronze
  ) w WHERE rn = 1
), flagged AS (
  SELECT *, lag(ingested_at) OVER s IS NULL
      OR oms_organisation_id IS DISTINCT FROM lag(oms_organisation_id) OVER s
      OR site_name IS DISTINCT FROM lag(site_name) OVER s
      OR address_1 IS DISTINCT FROM lag(address_1) OVER s
      OR city IS DISTINCT FROM lag(city) OVER s
      OR postcode IS DISTINCT FROM lag(postcode) OVER s
      OR country IS DISTINCT FROM lag(country) OVER s AS starts
  FROM reps WINDOW s AS (PARTITION BY oms_location_id ORDER BY ingested_at, ingestion_batch_id)
), versions AS (SELECT * FROM flagged WHERE starts)
SELECT oms_location_id, ingested_at AS valid_from,
  lead(ingested_at) OVER (PARTITION BY oms_location_id ORDER BY ingested_at, ingestion_batch_id) AS valid_to,
  lead(ingested_at) OVER (PARTITION BY oms_location_id ORDER BY ingested_at, ingestion_batch_id) IS NULL AS is_current,
  oms_organisation_id, site_name, address_1, city, postcode, country
FROM versions
"""
)

FIRST_ALERTS_SQL = (
    BRONZE_CTE
    + f"""
, batches AS (SELECT DISTINCT ingestion_batch_id, ingested_at FROM bronze),
states AS (
  SELECT b.ingestion_batch_id AS at_batch, b.ingested_at AS at_time, w.*
  FROM batches b JOIN bronze w ON w.ingested_at <= b.ingested_at
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY at_batch, doc_ref ORDER BY {_WINNER}) AS rn FROM states
), current AS (SELECT * FROM ranked WHERE rn = 1 AND document_type = 'GMPNC'),
first AS (
  SELECT *, row_number() OVER (PARTITION BY doc_ref ORDER BY at_time, at_batch) AS k FROM current
)
SELECT doc_ref AS source_document_id, document_type, oms_location_id, site_name, country,
       insp AS inspection_date, iss AS issue_date, lud AS last_updated_date,
       at_time AS detected_at, at_batch AS detected_in_batch_id, 'pending' AS notification_status,
       CAST(NULL AS TIMESTAMPTZ) AS notified_at
FROM first WHERE k = 1
"""
)

HIGH_WATER_SQL = (
    BRONZE_CTE
    + """
, target AS (
  SELECT b.ingestion_batch_id, b.source, b.landed_at FROM export_batches b
  WHERE b.source = 'eu_register' AND b.ingestion_batch_id IN (SELECT ingestion_batch_id FROM export_rows)
  ORDER BY b.batch_seq DESC LIMIT 1
), mark AS (
  SELECT max(lud) AS mark FROM bronze, target t WHERE bronze.source = t.source AND bronze.ingested_at < t.landed_at
)
SELECT doc_ref, ingestion_batch_id, source_file, row_no, lud AS last_updated_date
FROM bronze, mark
WHERE ingestion_batch_id = (SELECT ingestion_batch_id FROM target)
  AND (mark.mark IS NULL OR lud IS NULL OR lud >= mark.mark)
"""
)

RETENTION_SQL = (
    BRONZE_CTE
    + f"""
, site_win AS (
  SELECT ingestion_batch_id, source_file, row_no, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY oms_location_id ORDER BY {_WINNER}) AS rn FROM bronze) w WHERE rn = 1
), doc_win AS (
  SELECT ingestion_batch_id, source_file, row_no, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_ref ORDER BY {_WINNER}) AS rn FROM bronze) w WHERE rn = 1
), old AS (
  SELECT DISTINCT ingestion_batch_id, source_file, row_no, doc_ref, oms_location_id
  FROM bronze WHERE ingested_at < TIMESTAMPTZ '2025-10-01 00:00:00+00'
)
SELECT ingestion_batch_id, source_file, row_no, doc_ref, oms_location_id, 'recent' AS kept_for
FROM bronze WHERE ingested_at >= TIMESTAMPTZ '2025-10-01 00:00:00+00'
UNION ALL
SELECT o.ingestion_batch_id, o.source_file, o.row_no, o.doc_ref, o.oms_location_id,
       concat_ws(',',
         CASE WHEN EXISTS (SELECT 1 FROM site_win s WHERE s.ingestion_batch_id = o.ingestion_batch_id
                           AND s.source_file = o.source_file AND s.row_no = o.row_no) THEN 'site' END,
         CASE WHEN EXISTS (SELECT 1 FROM doc_win s WHERE s.ingestion_batch_id = o.ingestion_batch_id
                           AND s.source_file = o.source_file AND s.row_no = o.row_no) THEN 'document' END)
FROM old o
WHERE EXISTS (SELECT 1 FROM site_win s WHERE s.ingestion_batch_id = o.ingestion_batch_id
              AND s.source_file = o.source_file AND s.row_no = o.row_no)
   OR EXISTS (SELECT 1 FROM doc_win s WHERE s.ingestion_batch_id = o.ingestion_batch_id
              AND s.source_file = o.source_file AND s.row_no = o.row_no)
"""
)
