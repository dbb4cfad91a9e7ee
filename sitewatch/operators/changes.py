"""What differs between two versions of a keyed table.

Rows are dealt to buckets by key, and each bucket has a digest.  Buckets with
equal digests are skipped; only rows of the others are joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


def with_buckets(rows: DataFrame, keys: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """``rows`` with the bucket that their keys fall into."""
    return rows.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))


def bucket_digests(rows: DataFrame) -> DataFrame:
    """Rows and the sum of their 64-bit hashes per bucket, whatever their order."""
    columns = [c for c in rows.columns if c != "bucket"]
    # A NULL leaves xxhash64 as it is, so where they are is hashed too.
    missing = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns))
    row = F.xxhash64(*columns, missing).cast("decimal(20,0)")
    return rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum(row).alias("digest"))


def keyed_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of two versions (with ``bucket``, unique by ``keys``) that only one
    of them has or whose other columns differ.  ``change`` is ``added``,
    ``removed`` or ``changed``; the columns are those after, of removed rows
    those before."""
    values = [c for c in after.columns if c not in (*keys, "bucket")]
    old, new = bucket_digests(before), bucket_digests(after)
    same = old.join(new, ["bucket", "n", "digest"]).select("bucket")

    def side(rows: DataFrame, name: str) -> DataFrame:
        rest = rows.join(F.broadcast(same), "bucket", "left_anti")  # at most one row per bucket
        return rest.select(*keys, F.struct(*values).alias(name))

    both = side(before, "old").join(side(after, "new"), list(keys), "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differ = ~F.col("old").eqNullSafe(F.col("new"))
    row = F.coalesce("new", "old")
    return both.where(differ).select(*keys, change.alias("change"), *(row[v].alias(v) for v in values))
