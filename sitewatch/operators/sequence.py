"""Numbering rows 1.. within a group in a given order, without putting a
whole group in one task.

A window partitioned by the group would send every row of a group to one
task, so one group holding a large share of the rows becomes one long task.
Instead the rows are range-partitioned on (group, order columns), which cuts
a large group into several partitions, and checkpointed so the partitioning
is fixed.  Rows are counted per (group, partition); a running sum over those
counts (at most one row per partition a group spans) gives each partition's
offset; rows are then numbered within their partition and the offset added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitewatch.session import checkpoint_root


def sequence_within(
    df: DataFrame, group: str, order: Sequence[Column], name: str = "seq", partitions: int | None = None
) -> DataFrame:
    """``df`` with column ``name``: 1.. within each ``group`` value in the
    ascending order of the value expressions ``order`` (negate a numeric
    expression for a descending key)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [f"_o{i}" for i in range(len(order))]
    keyed = df.select("*", *[c.alias(k) for c, k in zip(order, keys)])
    ranged = keyed.repartitionByRange(parts, group, *keys).sortWithinPartitions(group, *keys)
    placed = ranged.withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = placed.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(group, "_part").orderBy(*keys)
    numbered = placed.withColumn("_local", F.row_number().over(local)).join(offsets, [group, "_part"])
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_part", "_local", "_offset", *keys
    )
