"""Connected components of a graph too large for one machine.

Edges are rewritten round by round until every node points straight at the
smallest node of its component: first each node hands its larger neighbours to
its smallest one, then its smaller neighbours.  Paths shorten by a factor each
round, so a chain of a thousand links takes a few rounds, not a thousand.  Both
steps group by partial aggregation and never gather a node's neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.session import checkpoint_root


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return int(row[0]), int(row[1] or 0)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the
    two columns of ``edges`` that is linked to another; pairs with a null and
    loops link nothing."""
    checkpoint_root(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns)
    links = edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    links, before = links.checkpoint(), None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select("low", "high")).toDF("node", "other")
        nearest = both.groupBy("node").agg(F.min("other").alias("least"))
        nearest = nearest.select("node", F.least("node", "least").alias("least"))
        larger = both.where("other > node").join(nearest, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        larger = larger.distinct()
        lowest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(lowest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = smaller.union(lowest).distinct().checkpoint()
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.toDF("node", "component").union(roots)
