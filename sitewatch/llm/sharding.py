"""Rendezvous hashing of records over weighted shards.

Every shard draws a number for a record from a hash of the record's key and
the shard; the shard with the smallest -ln(draw) / weight takes it.  Draws of
the other shards do not change when one more shard joins, so a record either
stays or moves to the new shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewatch.operators.sequence import sequence_within


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) of ``key``; shards of weight 0 take nothing.  Null
    is a key like any other."""
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a weight above 0")

    def distance(shard: int) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(draw) / F.lit(float(weights[shard]))).alias("d"), F.lit(shard).alias("shard"))

    choices = [distance(i) for i, w in enumerate(weights) if w > 0]
    return (F.least(*choices) if len(choices) > 1 else choices[0])["shard"]


def assign_shards(
    docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text and 8 for the record's
    frame), ``text_crc32``, ``shard``, ``slot`` (from 0 within the shard, by
    id) and ``grown_shard``, the shard if one more of average weight joined.

    Repeated rows share their shard and get slots of their own.  Null texts
    have no bytes.  Slots are counted over range partitions, so no task holds
    a whole shard."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    grown = [*weights, sum(weights) / len(weights)]
    placed = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        rendezvous_shard(F.col(id_col), weights).alias("shard"),
        rendezvous_shard(F.col(id_col), grown).alias("grown_shard"),
    )
    numbered = sequence_within(placed, "shard", [F.col("doc_id"), F.col("text_crc32")], "slot")
    return numbered.withColumn("slot", F.col("slot") - 1)
