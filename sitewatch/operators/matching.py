"""Linking register sites to the company's site registry.

The cascade tries the cheap exact link first (identical location id through
the registry's lookup), then name similarity within the same country for the
sites still unlinked, and leaves the rest unmatched.

Name similarity is a blocked similarity join.  Both sides are first reduced
to distinct ``(country, name)`` so every name pair is scored once however many
sites share it.  Whole blocks of names are compared at once: a cheap upper bound
of every pair's score decides which pairs are scored exactly.  Where only the
best match of a site counts, its best score so far rules out most other names.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitewatch.functions.name_blocks import Comparison, Names, Patterns
from sitewatch.functions.similarity import name_score
from sitewatch.session import checkpoint_root

MATCH_THRESHOLD = 85.0
DEFAULT_SALTS = 16
#: Names compared at once, and pairs handed on together.
SITE_BLOCK, REGISTRY_BLOCK = 1024, 4096
OUTPUT_ROWS = 100_000


def _non_empty(col: str) -> Column:
    return F.col(col).isNotNull() & (F.length(F.col(col)) > 0)


def registry_lookup(registry: DataFrame) -> DataFrame:
    """One registry site per location id: the smallest registry id (registry
    ids are zero-padded, so text order is registry order)."""
    keyed = registry.where(F.col("oms_location_id").isNotNull())
    return keyed.groupBy("oms_location_id").agg(F.min("registry_site_id").alias("registry_site_id"))


def registry_duplicate_locations(registry: DataFrame) -> DataFrame:
    """Location ids claimed by more than one registry site."""
    keyed = registry.where(F.col("oms_location_id").isNotNull())
    grouped = keyed.groupBy("oms_location_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.array_sort(F.collect_list("registry_site_id")).alias("registry_site_ids"),
        F.min("registry_site_id").alias("kept_site_id"),
    )
    return grouped.where(F.col("claims") > 1)


def exact_matches(sites: DataFrame, registry: DataFrame) -> DataFrame:
    """Sites whose location id is a key of the registry lookup."""
    lookup = registry_lookup(registry)
    return sites.select("oms_location_id").join(lookup, "oms_location_id").select(
        "oms_location_id", "registry_site_id", F.lit("exact").alias("match_confidence")
    )


def scorable_sites(sites: DataFrame) -> DataFrame:
    return sites.where(_non_empty("country") & _non_empty("site_name")).select(
        "oms_location_id", "country", "site_name"
    )


def scorable_registry(registry: DataFrame) -> DataFrame:
    return registry.where(_non_empty("country") & _non_empty("canonical_name")).select(
        "registry_site_id", "country", "canonical_name", "canonical_address"
    )


def name_pairs(
    site_names: DataFrame,
    registry_names: DataFrame,
    salts: int = DEFAULT_SALTS,
    max_length_ratio: float | None = None,
) -> DataFrame:
    """Distinct same-country ``(country, site_name, canonical_name)`` pairs.

    ``site_names`` has columns ``country, site_name``; ``registry_names``
    ``country, canonical_name``.  The join is an equi-join on country plus a
    salt, never a cross join.
    """
    left = site_names.select("country", "site_name").distinct()
    left = left.withColumn("salt", F.pmod(F.xxhash64("site_name"), F.lit(salts)))
    # The names are small but the pairs they produce are many: spread the
    # names over the configured number of partitions first, so the scoring
    # that follows a (size-checked) broadcast join runs in that many tasks
    # instead of the one or two that the names alone would fill.
    parts = int(site_names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = left.repartition(parts, "country", "salt", "site_name")
    right = registry_names.select("country", "canonical_name").distinct()
    right = right.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    pairs = left.join(right, ["country", "salt"]).drop("salt")
    if max_length_ratio is not None:
        la, lb = F.length("site_name"), F.length("canonical_name")
        pairs = pairs.where(F.greatest(la, lb) <= F.lit(max_length_ratio) * F.least(la, lb))
    return pairs


def similar_names(
    site_names: DataFrame, registry_names: DataFrame, threshold: float = MATCH_THRESHOLD, best: int = 0
) -> DataFrame:
    """Distinct same-country pairs whose names score at least ``threshold``:
    ``country``, ``site_name``, ``canonical_name``, ``score``.  With ``best``,
    pairs that cannot be among the ``best`` of their site name may be missing."""
    left = site_names.select("country", F.col("site_name").alias("name")).distinct()
    right = registry_names.select("country", F.col("canonical_name").alias("name")).distinct()
    pairs = _met_blocks(left, right.withColumn("id", F.lit("")))

    def compare(batches):
        current, patterns, floors = None, None, None
        for batch in batches:
            for at in range(batch.num_rows):
                country, block, names, others = (batch.column(c)[at].as_py() for c in ("country", "left", "names", "others"))
                if current != (country, block):
                    current, patterns, floors = (country, block), Patterns(names), np.full(len(names), float(threshold))
                i, j, score, floors = Comparison(patterns, Names(others)).reaching(floors, best)
                for a in range(0, len(i), OUTPUT_ROWS):
                    rows, columns = i[a : a + OUTPUT_ROWS], j[a : a + OUTPUT_ROWS]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([country] * len(rows), pa.string()),
                            pa.array(names, pa.string()).take(pa.array(rows)),
                            pa.array(others, pa.string()).take(pa.array(columns)),
                            pa.array(score[a : a + OUTPUT_ROWS]),
                        ],
                        ["country", "site_name", "canonical_name", "score"],
                    )

    return pairs.mapInArrow(compare, "country string, site_name string, canonical_name string, score double")


def nearest_names(site_names: DataFrame, registry: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """For every distinct site name the registry site of its country whose name
    scores highest and at least ``threshold``; the smallest id wins a tie:
    ``country``, ``site_name``, ``registry_site_id``, ``score``."""
    left = site_names.select("country", F.col("site_name").alias("name")).distinct()
    right = registry.groupBy("country", F.col("canonical_name").alias("name")).agg(F.min("registry_site_id").alias("id"))

    def compare(batches):
        current, patterns, floors = None, None, None
        for batch in batches:
            for at in range(batch.num_rows):
                country, block, names, others, ids = (
                    batch.column(c)[at].as_py() for c in ("country", "left", "names", "others", "ids")
                )
                if current != (country, block):
                    current, patterns, floors = (country, block), Patterns(names), np.full(len(names), float(threshold))
                found, floors = Comparison(patterns, Names(others)).nearest(floors)
                rows = np.flatnonzero(found >= 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([country] * len(rows), pa.string()),
                        pa.array(names, pa.string()).take(pa.array(rows)),
                        pa.array(ids, pa.string()).take(pa.array(found[rows])),
                        pa.array(floors[rows]),
                    ],
                    ["country", "site_name", "registry_site_id", "score"],
                )

    # At most one row per name and block of registry names is left.
    found = _met_blocks(left, right).mapInArrow(compare, "country string, site_name string, registry_site_id string, score double")
    order = F.struct((-F.col("score")).alias("neg"), "registry_site_id")
    first = found.groupBy("country", "site_name").agg(F.min(order).alias("b"))
    return first.select("country", "site_name", F.col("b.registry_site_id"), (-F.col("b.neg")).alias("score"))


def _met_blocks(left: DataFrame, right: DataFrame) -> DataFrame:
    """Names (``country``, ``name``, right ones with ``id``) dealt into blocks
    within their country.  Every left block meets all right ones, so a large
    country spreads over many tasks and none holds more than two blocks."""
    parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = _name_blocks(left, SITE_BLOCK, "left", F.collect_list("name").alias("names"))
    # Sites in the order of their ids: of equal scores the first one wins.
    ordered = F.sort_array(F.collect_list(F.struct("id", "name")))
    right = _name_blocks(right, REGISTRY_BLOCK, "right", ordered["name"].alias("others"), ordered["id"].alias("ids"))
    # A task keeps what it prepared for a block of site names while that meets the others.
    # Dealt by a hash of their own: by the columns the blocks are grouped by, adaptive
    # execution would take the few small rows for little work and put them into one task.
    pairs = left.join(right, "country").repartition(parts, F.xxhash64("country", "left"))
    return pairs.sortWithinPartitions("country", "left", "right")


def _name_blocks(names: DataFrame, size: int, block: str, *lists: Column) -> DataFrame:
    """``lists`` of about ``size`` names of a country each."""
    blocks = names.groupBy("country").agg(F.ceil(F.count(F.lit(1)) / size).alias("blocks"))
    dealt = names.join(F.broadcast(blocks), "country").withColumn(block, F.pmod(F.xxhash64("name"), "blocks"))
    return dealt.groupBy("country", block).agg(*lists)


def name_similarity(
    sites: DataFrame, registry: DataFrame, exact: DataFrame, threshold: float = MATCH_THRESHOLD, best: int = 0
) -> DataFrame:
    """Every same-country pair of an exactly-unmatched site and a registry
    site scoring at least ``threshold``: ``oms_location_id``,
    ``registry_site_id``, ``score`` (rounded to six places).  With ``best``,
    only those of each site's ``best`` names and their equals are sure to be
    there; a ``best`` of 1 gives each site one pair, that of the smallest id."""
    open_sites = scorable_sites(sites.join(exact.select("oms_location_id"), "oms_location_id", "left_anti"))
    reg = scorable_registry(registry)
    if best == 1:
        nearest = nearest_names(open_sites, reg, threshold)
        return nearest.join(open_sites, ["country", "site_name"]).select("oms_location_id", "registry_site_id", "score")
    kept = similar_names(open_sites, reg, threshold, best)
    with_sites = kept.join(open_sites, ["country", "site_name"])
    with_registry = with_sites.join(reg.select("registry_site_id", "country", "canonical_name"), ["country", "canonical_name"])
    return with_registry.select("oms_location_id", "registry_site_id", "score")


def best_candidates(pairs: DataFrame) -> DataFrame:
    """Per site, the highest-scoring pair; the smallest registry id wins a tie.

    ``min`` over ``(-score, registry_site_id)`` is an aggregate with a partial
    step, so a site with many candidates never gathers them in one task."""
    best = pairs.groupBy("oms_location_id").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), F.col("registry_site_id").alias("rid"))).alias("b")
    )
    return best.select(
        "oms_location_id",
        F.col("b.rid").alias("registry_site_id"),
        (-F.col("b.neg")).alias("score"),
        F.lit("fuzzy").alias("match_confidence"),
    )


def match_cascade(sites: DataFrame, registry: DataFrame) -> DataFrame:
    """Every site with its match: exact, else best fuzzy, else unmatched.

    The site's stored registry id and confidence are replaced, so a match
    from an earlier run never survives.  Adds ``match_score`` (NULL unless
    fuzzy)."""
    exact = exact_matches(sites, registry)
    fuzzy = best_candidates(name_similarity(sites, registry, exact, best=1))
    base = sites.drop("registry_site_id", "match_confidence", "match_score")
    e = exact.select("oms_location_id", F.col("registry_site_id").alias("exact_id"))
    f = fuzzy.select("oms_location_id", F.col("registry_site_id").alias("fuzzy_id"), F.col("score").alias("fuzzy_score"))
    joined = base.join(e, "oms_location_id", "left").join(f, "oms_location_id", "left")
    confidence = (
        F.when(F.col("exact_id").isNotNull(), "exact").when(F.col("fuzzy_id").isNotNull(), "fuzzy").otherwise("unmatched")
    )
    return joined.select(
        *base.columns,
        F.coalesce("exact_id", "fuzzy_id").alias("registry_site_id"),
        confidence.alias("match_confidence"),
        F.when(F.col("exact_id").isNull(), F.col("fuzzy_score")).alias("match_score"),
    )


def updated_matches(sites: DataFrame, registry: DataFrame, earlier: DataFrame) -> DataFrame:
    """What ``match_cascade`` gives for ``sites``, matching only those anew that
    ``earlier`` matches against the same registry lack or that have another name
    or country since: a site's match depends on nothing else."""
    found = ("registry_site_id", "match_confidence", "match_score")
    known = earlier.select("oms_location_id", *(F.col(c).alias(f"_{c}") for c in ("site_name", "country")), *found)
    unchanged = F.col("site_name").eqNullSafe(F.col("_site_name")) & F.col("country").eqNullSafe(F.col("_country"))
    kept = sites.drop(*found).join(known, "oms_location_id").where(unchanged).drop("_site_name", "_country")
    return kept.unionByName(match_cascade(sites.join(kept.select("oms_location_id"), "oms_location_id", "left_anti"), registry))


def match_summary(matches: DataFrame) -> DataFrame:
    """One row: sites matched exactly, by name, and not at all (zeros when
    there are no sites)."""
    conf = F.col("match_confidence")
    return matches.agg(
        F.coalesce(F.sum(F.when(conf == "exact", 1).otherwise(0)), F.lit(0)).cast("bigint").alias("exact"),
        F.coalesce(F.sum(F.when(conf == "fuzzy", 1).otherwise(0)), F.lit(0)).cast("bigint").alias("fuzzy"),
        F.coalesce(F.sum(F.when(conf == "unmatched", 1).otherwise(0)), F.lit(0)).cast("bigint").alias("unmatched"),
    )


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """Per site, its latest review decision (by time, then largest id), with
    the decision word trimmed and lower-cased."""
    latest = decisions.groupBy("oms_location_id").agg(
        F.max(F.struct("decided_at", "decision_id", "decision", "registry_site_id")).alias("d")
    )
    return latest.select(
        "oms_location_id",
        F.lower(F.trim(F.col("d.decision"))).alias("decision"),
        F.col("d.registry_site_id").alias("decision_site_id"),
    )


def apply_decisions(matches: DataFrame, decisions: DataFrame) -> DataFrame:
    """Let the latest review decision per site override the automatic match."""
    latest = latest_decisions(decisions)
    joined = matches.select("oms_location_id", "registry_site_id", "match_confidence").join(
        latest, "oms_location_id", "left"
    )
    d = F.col("decision")
    separated = (d == "separate") & (F.col("registry_site_id") == F.col("decision_site_id"))
    registry_id = (
        F.when(d == "merge", F.col("decision_site_id"))
        .when(d == "link", F.col("decision_site_id"))
        .when(separated, F.lit(None).cast("string"))
        .otherwise(F.col("registry_site_id"))
    )
    confidence = (
        F.when(d == "merge", "manual")
        .when(d == "link", "linked")
        .when(separated, "unmatched")
        .otherwise(F.col("match_confidence"))
    )
    return joined.select(
        "oms_location_id", registry_id.alias("registry_site_id"), confidence.alias("match_confidence"), "decision"
    )


def _spread(df: DataFrame, *cols: str) -> DataFrame:
    """Spread rows about to be scored in Python over the configured number of
    partitions (an explicit count, which adaptive execution keeps)."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *cols)


def exact_name_scores(pairs: DataFrame) -> DataFrame:
    """Name scores of the distinct (site_name, canonical_name) pairs in
    ``pairs``, each pair scored once."""
    distinct = _spread(pairs.select("site_name", "canonical_name").distinct(), "site_name", "canonical_name")
    return distinct.withColumn("name_score", name_score(F.col("site_name"), F.col("canonical_name")))


def review_queue(sites: DataFrame, registry: DataFrame, k: int = 5) -> DataFrame:
    """Sites matched by name or not at all, each with its ``k`` best
    same-country registry candidates by name score, then address score, then
    registry id.

    Names are compared by blocks, which leave out only pairs that cannot be
    among the ``k`` best of a site.  The address score only breaks ties among
    candidates tied with or above the ``k``-th best name score, so it is
    computed for those alone."""
    queued = sites.where(F.col("match_confidence").isin("fuzzy", "unmatched"))
    open_sites = queued.where(_non_empty("country") & _non_empty("site_name")).select(
        "oms_location_id", "country", "site_name", "address_1", "match_confidence"
    )
    reg = scorable_registry(registry)
    by_name = Window.partitionBy("country", "site_name").orderBy(F.col("name_score").desc())
    names = similar_names(open_sites, reg, -1.0, best=k).withColumnRenamed("score", "name_score")
    names = names.withColumn("name_rank", F.rank().over(by_name)).where(F.col("name_rank") <= k)
    # Registry sites may share a name, so fewer names may do.
    ranked = names.join(reg, ["country", "canonical_name"]).withColumn("name_rank", F.rank().over(by_name))
    # Read twice below; written once to the shared checkpoint folder.
    checkpoint_root(sites.sparkSession)
    contenders = ranked.where(F.col("name_rank") <= k).join(open_sites, ["country", "site_name"]).checkpoint()

    addr_ok = _non_empty("address_1") & _non_empty("canonical_address")
    addresses = contenders.where(addr_ok).select(
        F.coalesce("address_1", F.lit("")).alias("site_name"),
        F.coalesce("canonical_address", F.lit("")).alias("canonical_name"),
    )
    address_scores = exact_name_scores(addresses).select(
        F.col("site_name").alias("a1"), F.col("canonical_name").alias("ca"), F.col("name_score").alias("addr")
    )
    with_addr = contenders.join(
        address_scores,
        (F.coalesce(F.col("address_1"), F.lit("")) == F.col("a1"))
        & (F.coalesce(F.col("canonical_address"), F.lit("")) == F.col("ca")),
        "left",
    ).withColumn("address_score", F.when(addr_ok, F.col("addr")))
    order = Window.partitionBy("oms_location_id").orderBy(
        F.col("name_score").desc(), F.col("address_score").desc_nulls_last(), F.col("registry_site_id").asc()
    )
    ranked = with_addr.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        "oms_location_id",
        F.col("rank").cast("int").alias("rank"),
        "registry_site_id",
        "name_score",
        "address_score",
        "match_confidence",
    )
