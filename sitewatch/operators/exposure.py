"""Sites that depend on an affected supplier, over any number of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.session import checkpoint_root


def supply_exposure(affected: DataFrame, links: DataFrame) -> DataFrame:
    """``registry_site_id``, ``hops`` and ``nearest_site_id`` of every site that
    a site of ``affected`` (``registry_site_id``) supplies, directly or not.

    ``links`` (``supplier_site_id``, ``buyer_site_id``) are followed one step a
    round, from the sites that the round before reached for the first time, so a
    link is used once and there are as many rounds as the longest way has links.
    Of a site's suppliers only the best one reaches it, by partial aggregation."""
    checkpoint_root(affected.sparkSession)
    links = links.where("supplier_site_id != buyer_site_id").select("supplier_site_id", "buyer_site_id").distinct().checkpoint()
    start = affected.where("registry_site_id is not null").select("registry_site_id").distinct()
    reached = start.select("registry_site_id", F.lit(0).alias("hops"), F.col("registry_site_id").alias("nearest_site_id")).checkpoint()
    newest, hops = reached, 0
    while not newest.isEmpty():
        hops += 1
        buyers = newest.join(links, F.col("registry_site_id") == F.col("supplier_site_id")).groupBy("buyer_site_id")
        buyers = buyers.agg(F.min("nearest_site_id").alias("nearest_site_id"))
        new = buyers.select(F.col("buyer_site_id").alias("registry_site_id"), F.lit(hops).alias("hops"), "nearest_site_id")
        newest = new.join(reached, "registry_site_id", "left_anti").checkpoint()
        reached = reached.union(newest)
    return reached.where("hops > 0")
