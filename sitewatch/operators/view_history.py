"""What the customer view showed at any past moment.

A landing can only change the view through a new winning version of a document
or of a site, so the view is never rebuilt per landing.  Documents and sites
become versions with validity intervals, each distinct site name is matched
once, and the two sides are joined where their intervals overlap.  Windows hold
at most one row per landing of a single document or site.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitewatch.operators import matching, views
from sitewatch.operators.latest import WINNER_ORDER

SHOWN = ("source", "document_type", "inspection_date", "issue_date")


def _changed(columns: Sequence[str], order) -> F.Column:
    same = F.lag(F.lit(True)).over(order).isNotNull()
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(order))
    return ~same


def winner_versions(bronze: DataFrame, key: str, payload: Sequence[str]) -> DataFrame:
    """Versions of the current row of each ``key``: its ``payload`` from
    ``valid_from`` until before ``valid_to`` (NULL: until now).

    The current row after a landing is the greatest in ``WINNER_ORDER`` of all
    that landed so far; a stale delivery changes nothing."""
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(WINNER_ORDER)] + [F.col(c).alias(f"p{i}") for i, c in enumerate(payload)]
    landed = bronze.where(F.col(key).isNotNull() & F.col("ingested_at").isNotNull())
    best = landed.groupBy(key, F.col("ingested_at").alias("valid_from")).agg(F.max(F.struct(*fields)).alias("best"))
    order = Window.partitionBy(key).orderBy("valid_from")
    so_far = best.withColumn("best", F.max("best").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    rows = so_far.select(key, "valid_from", *[F.col(f"best.p{i}").alias(c) for i, c in enumerate(payload)])
    starts = rows.withColumn("starts", _changed(payload, order)).where("starts").drop("starts")
    return starts.withColumn("valid_to", F.lead("valid_from").over(order))


def matched_versions(sites: DataFrame, registry: DataFrame) -> DataFrame:
    """Versions of sites (``oms_location_id``, ``site_name``, ``country``,
    interval) that match a registry site, with its ``registry_site_id``.

    A match by name depends on nothing but name and country, so names that
    sites had at different times are scored once."""
    exact = matching.exact_matches(sites.select("oms_location_id").distinct(), registry)
    exact = exact.select("oms_location_id", "registry_site_id")
    open_sites = sites.join(exact, "oms_location_id", "left_anti")
    names = open_sites.select("country", "site_name").distinct()
    names = names.withColumn("oms_location_id", F.to_json(F.struct("country", "site_name")))
    best = matching.best_candidates(matching.name_similarity(names, registry, exact.limit(0), best=1))
    named = names.join(best.select("oms_location_id", "registry_site_id"), "oms_location_id").drop("oms_location_id")
    return sites.join(exact, "oms_location_id").unionByName(open_sites.join(named, ["country", "site_name"]))


def customer_view_history(bronze: DataFrame, registry: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per registry site, document and unbroken time in which the
    customer view showed it with the same values: from ``shown_from`` until
    before ``shown_to`` (NULL: still shown)."""
    typed = bronze.withColumnRenamed("inspection_end_date", "inspection_date")
    documents = winner_versions(typed, "doc_ref", ["oms_location_id", *SHOWN])
    documents = documents.join(views.accepted_type_list(accepted), "document_type", "left_semi")
    sites = matched_versions(winner_versions(bronze, "oms_location_id", ["site_name", "country"]), registry)
    sites = sites.select("oms_location_id", "registry_site_id", F.col("valid_from").alias("site_from"), F.col("valid_to").alias("site_to"))

    shown = documents.join(sites, "oms_location_id").select(
        "registry_site_id",
        F.col("doc_ref").alias("source_document_id"),
        F.greatest("valid_from", "site_from").alias("shown_from"),
        F.least("valid_to", "site_to").alias("shown_to"),  # NULL only if both are
        *SHOWN,
    )
    shown = shown.where("shown_to is null or shown_from < shown_to")
    # Intervals that meet and show the same are one.
    order = Window.partitionBy("registry_site_id", "source_document_id").orderBy("shown_from")
    apart = ~F.col("shown_from").eqNullSafe(F.lag("shown_to").over(order))
    runs = shown.withColumn("starts", _changed(SHOWN, order) | apart)
    runs = runs.withColumn("run", F.sum(F.col("starts").cast("int")).over(order))
    merged = runs.groupBy("registry_site_id", "source_document_id", "run", *SHOWN).agg(
        F.min("shown_from").alias("shown_from"), F.max(F.struct("shown_from", "shown_to"))["shown_to"].alias("shown_to")
    )
    return merged.select("registry_site_id", "source_document_id", "shown_from", "shown_to", *SHOWN)
