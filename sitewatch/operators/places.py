"""Sites that lie at similar addresses, and what that says about them.

Texts are compared in stages, each on distinct values: first the cities of a
country (a number bounded by its geography), then only addresses in similar
cities, then names at similar addresses.  No stage pairs all sites of a country.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from sitewatch.functions.similarity import LENGTH_RATIO_LONG, name_score
from sitewatch.operators.matching import MATCH_THRESHOLD, exact_matches, name_pairs, similar_names

PLACE = ("country", "city", "address")
REVIEW, LINKED, NEW = "review", "linked", "new"


def similar_texts(pairs: DataFrame, a: str, b: str, score: str, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Distinct pairs of the texts in ``a`` and ``b`` that reach ``threshold``."""
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = pairs.select(a, b).distinct().repartition(parts, a, b)
    return distinct.withColumn(score, name_score(F.col(a), F.col(b), threshold)).where(F.col(score) >= threshold)


def rounded(score: Column) -> Column:
    """``score`` rounded to six places the way the scores it is made of are."""
    return F.pandas_udf(lambda values: pd.Series([round(x, 6) for x in values], dtype="float64"), T.DoubleType())(score)


def similar_places(left: DataFrame, right: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Same-country pairs of rows (``id``, ``country``, ``city``, ``address``)
    whose cities and addresses both reach ``threshold``: ``id``, ``other_id``,
    ``address_score``, ``city_score``.  A missing or blank text is like none."""
    stated = " and ".join(f"{c} rlike '(?U)\\\\S'" for c in ("city", "address"))
    left, right = left.where(stated), right.where(stated).select(*(F.col(c).alias(f"other_{c}") for c in ("id", *PLACE)))
    here = left.select("country", F.col("city").alias("site_name"))
    there = right.select(F.col("other_country").alias("country"), F.col("other_city").alias("canonical_name"))
    cities = name_pairs(here, there, max_length_ratio=LENGTH_RATIO_LONG).toDF("country", "city", "other_city")
    scores = similar_texts(cities, "city", "other_city", "city_score", threshold)
    cities = cities.join(scores, ["city", "other_city"])

    # Each city is compared as a whole with all addresses in cities like it.
    area = F.to_json(F.struct("country", "city")).alias("area")
    here = left.select(area, *PLACE).distinct()
    known = right.select(F.col("other_country").alias("country"), "other_city", "other_address").distinct()
    there = known.join(cities, ["country", "other_city"]).select(area, "other_city", "other_address", "city_score")
    scores = similar_names(
        here.select(F.col("area").alias("country"), F.col("address").alias("site_name")),
        there.select(F.col("area").alias("country"), F.col("other_address").alias("canonical_name")),
        threshold,
    ).toDF("area", "address", "other_address", "address_score")
    near = here.join(scores, ["area", "address"]).join(there, ["area", "other_address"]).drop("area")
    others = right.withColumnRenamed("other_country", "country")
    pairs = left.join(near, list(PLACE)).join(others, ["country", "other_city", "other_address"])
    return pairs.select("id", "other_id", "address_score", "city_score")


def registry_places(registry: DataFrame, *more: str) -> DataFrame:
    return registry.select(F.col("registry_site_id").alias("id"), "country", "city", F.col("canonical_address").alias("address"), *more)


def site_places(sites: DataFrame, *more: str) -> DataFrame:
    return sites.select(F.col("oms_location_id").alias("id"), "country", "city", F.col("address_1").alias("address"), *more)


def address_candidates(matches: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry sites at the address of each unmatched site, best first."""
    pairs = similar_places(site_places(matches.where("match_confidence = 'unmatched'")), registry_places(registry))
    scored = pairs.withColumn("score", rounded((F.col("address_score") + F.col("city_score")) / 2))
    best = Window.partitionBy("id").orderBy(F.desc("score"), F.desc("address_score"), "other_id")
    return scored.select(
        F.col("id").alias("oms_location_id"),
        F.row_number().over(best).alias("rank"),
        F.col("other_id").alias("registry_site_id"),
        "address_score",
        "city_score",
        "score",
    )


def screen_new_sites(sites: DataFrame, known_sites: DataFrame, registry: DataFrame) -> DataFrame:
    """Where each site of ``sites`` that ``known_sites`` lack should go: linked by
    its location id, to review if a known site has a similar name and place, or
    on as a new one."""
    new = sites.join(known_sites.select("oms_location_id"), "oms_location_id", "left_anti")
    linked = exact_matches(new, registry).select("oms_location_id", F.col("registry_site_id").alias("linked_id"))
    registered = registry.withColumns({"name": F.col("canonical_name"), "kind": F.lit("registry")})
    listed = known_sites.withColumns({"name": F.col("site_name"), "kind": F.lit("register")})
    known = registry_places(registered, "name", "kind").unionByName(site_places(listed, "name", "kind"))
    # Ids of both kinds in one column; of equally good ones the registry's comes first.
    known = known.withColumn("id", F.struct((F.col("kind") != "registry").alias("later"), "id", "kind"))
    open_sites = new.join(linked, "oms_location_id", "left_anti")
    pairs = similar_places(site_places(open_sites), known)
    pairs = pairs.join(open_sites.select(F.col("oms_location_id").alias("id"), "site_name"), "id")
    pairs = pairs.join(known.select(F.col("id").alias("other_id"), F.col("name").alias("known_name")), "other_id")
    pairs = pairs.where(r"site_name rlike '(?U)\\S' and known_name rlike '(?U)\\S'")
    pairs = pairs.join(similar_texts(pairs, "site_name", "known_name", "name_score"), ["site_name", "known_name"])
    order = F.struct((-F.col("name_score")).alias("n"), (-F.col("address_score")).alias("a"), F.col("other_id").alias("k"))
    best = pairs.groupBy(F.col("id").alias("oms_location_id")).agg(F.min(order).alias("best"))
    out = new.select("oms_location_id").join(linked, "oms_location_id", "left").join(best, "oms_location_id", "left")
    is_linked, is_similar = F.col("linked_id").isNotNull(), F.col("best").isNotNull()
    return out.select(
        "oms_location_id",
        F.when(is_linked, LINKED).when(is_similar, REVIEW).otherwise(NEW).alias("route"),
        F.when(is_linked, "registry").otherwise(F.col("best.k.kind")).alias("known_kind"),
        F.coalesce("linked_id", "best.k.id").alias("known_id"),
        (-F.col("best.n")).alias("name_score"),
        (-F.col("best.a")).alias("address_score"),
    )
