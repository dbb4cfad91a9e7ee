"""Mixing sources to target weights by hash thresholds.

A document is taken when the hash of its id lies under its source's
threshold.  The threshold is found without sorting: sizes are summed by source
and hash bucket, the bucket in which the budget runs out is cut into finer
buckets, and only that bucket is summed again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitewatch.llm.tables import lookup_side, stored
from sitewatch.operators.sequence import sequence_within

HASH_BITS = 60
BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    stretches = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "w")
    return F.length(F.regexp_replace(stretches, r"[\x20\x09-\x0D]+", "")).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per source (``source_key``, ``source_size``).

    Sources in the order of their key get the ``weights`` in turn and divide
    ``share`` of all sizes by them.  A source stops at ``most`` times its size
    and the others divide the rest by weight, until none is above."""
    turn = F.array(*[F.lit(float(w)) for w in weights])[(F.col("turn") - 1) % len(weights)]
    ranked = sequence_within(sizes.withColumn("all", F.lit(0)), "all", [F.col("source_key")], "turn")
    ranked = stored(ranked.select("source_key", "source_size", turn.alias("weight")), "sources")
    total = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        at_most = F.col("source_size") * F.lit(float(most))
        capped = F.col("weight") * F.lit(level) >= at_most
        row = ranked.agg(
            F.sum(F.when(capped, at_most).otherwise(0.0)),
            F.sum(F.when(~capped, F.col("weight")).otherwise(0.0)),
            F.count_if(capped),
        ).first()
        if row[2] == full or not row[1]:
            break
        full, level = row[2], max(level, (total - row[0]) / row[1])
    return ranked.withColumn("target", F.when(capped, at_most).otherwise(F.col("weight") * F.lit(level)))


def source_key(source: Column) -> Column:
    """Orders like the source by code point, with null after all others."""
    return F.when(source.isNull(), "1").otherwise(F.concat(F.lit("0"), source))


def place(key: Column) -> Column:
    """Where a document's key falls between 0 and 2^60."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - HASH_BITS)


def source_thresholds(narrow: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """Per source of ``narrow`` (``source_key``, ``size``, ``h``): its size,
    its target, and what the mix takes: every document ``whole`` times, and
    once more where ``h`` lies below ``threshold``."""
    sizes = narrow.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("whole", F.least(whole, F.lit(most)).cast("int"))
    state = state.withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
    state = stored(state.withColumn("prefix", F.lit(0).cast("bigint")), "mix-budgets")
    left = HASH_BITS
    while left > 0:
        inside = narrow.join(lookup_side(state.select("source_key", "prefix")), "source_key")
        inside = inside.where(F.shiftright("h", left) == F.col("prefix"))
        left -= BUCKET_BITS
        buckets = inside.groupBy("source_key", F.shiftright("h", left).alias("bucket")).agg(
            F.sum("size").alias("n"), F.count(F.lit(1)).alias("rows")
        )
        upto = Window.partitionBy("source_key").orderBy("bucket")
        buckets = buckets.withColumn("upto", F.sum("n").over(upto))
        # The first bucket that the budget does not cover whole.
        cut = buckets.join(lookup_side(state.select("source_key", "budget")), "source_key").where("upto > budget")
        cut = cut.groupBy("source_key").agg(F.min(F.struct("bucket", "upto", "n", "rows")).alias("cut"))
        kept = ["source_key", "source_size", "target", "whole"]
        state = stored(
            state.join(cut, "source_key", "left").select(
                *kept,
                # With nothing to cut (an empty source) no document is below 0.
                F.coalesce("cut.bucket", F.lit(0)).alias("prefix"),
                F.coalesce(F.col("budget") - (F.col("cut.upto") - F.col("cut.n")), F.lit(0.0)).alias("budget"),
                F.coalesce("cut.n", F.lit(0)).alias("boundary"),
                F.coalesce("cut.rows", F.lit(0)).alias("rows"),
            ),
            "mix-budgets",
        )
        if (state.agg(F.max("rows")).first()[0] or 0) <= 1:
            break
    # The boundary now holds one document; it is taken if that comes nearer.
    nearer = F.when((F.col("boundary") > 0) & (F.col("budget") * 2 >= F.col("boundary")), 1).otherwise(0)
    return stored(state.select(*kept, F.shiftleft(F.col("prefix") + nearer, left).alias("threshold")), "mix-thresholds")


def copies(most: int) -> Column:
    """How often the mix takes a document, empty ones included."""
    return F.least(F.col("whole") + (F.col("h") < F.col("threshold")).cast("int"), F.lit(most))


def sized(docs: DataFrame, key: Column, text_col: str, source_col: str) -> DataFrame:
    columns = {"source_key": source_key(F.col(source_col)), "size": word_count(F.col(text_col)), "h": place(key)}
    return stored(docs.select(key.alias("key"), *[c.alias(n) for n, c in columns.items()]), "document-sizes")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    most: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` in words, ``source_size``,
    ``target`` and ``copies``, how often the mix takes it (0 to ``most``).

    The hash depends on the id alone, so reruns agree and repeated rows are
    taken or left together.  Rows without a source form one source, the last;
    null texts have no words.  A source's words miss its target by at most half
    of the document on which its budget runs out."""
    narrow = sized(docs, F.col(id_col), text_col, source_col)
    mixed = narrow.join(lookup_side(source_thresholds(narrow, weights, share, most)), "source_key")
    return mixed.select(F.col("key").alias("doc_id"), "size", "source_size", "target", copies(most).alias("copies"))


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0), share: float = 1.5, most: int = 2, id_col: str = "doc_id"
) -> DataFrame:
    """``docs`` (with ``text`` and ``source``) as the mix takes them: a row
    for each time, columns unchanged."""
    key = F.xxhash64(id_col, "text")
    taken = source_thresholds(sized(docs, key, "text", "source"), weights, share, most)
    rows = docs.select(F.struct("*").alias("row"), source_key(F.col("source")).alias("source_key"), place(key).alias("h"))
    mixed = rows.join(lookup_side(taken), "source_key").where(copies(most) > 0)
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), copies(most)))).select("row.*")
