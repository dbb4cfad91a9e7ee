"""sitewatch: site-level compliance tables from register exports, on Spark.

The package turns exports of a public register of manufacturing-site
certificates (``GMPC``) and non-compliance reports (``GMPNC``) into an
append-only raw history, validated bronze rows with a quarantine, the latest
version of every site and document, matches against a company's own site
registry, a per-site compliance view, first-seen non-compliance alerts,
data-quality reports, change history, risk analytics and streaming monitors.

Every job is a DataFrame transformation; see ``sitewatch.plans.jobs`` for the
named jobs and ``README.md`` for an overview.
"""

__version__ = "0.1.0"
