"""Tables that an operator stores between its steps, and joins with a side
of a known number of rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch.session import new_run_dir, ship_package

#: Up to this many narrow rows (tens of bytes each) are sent to every executor.
BROADCAST_ROWS = 200_000
#: Bits that a key filter spends on a key, and the base-2 logarithm of its largest size (64 MB).
FILTER_BITS = 16
LARGEST_FILTER = 29
#: A key filter is a row per 1024 words of 64 bits.
CHUNK_WORDS = 1024


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps
    neither repeat its work nor depend on the executors that did it."""
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def lookup_side(df: DataFrame) -> DataFrame:
    """``df`` (stored, with narrow rows) for the smaller side of a join of
    narrow rows: sent to every executor while it has at most
    ``BROADCAST_ROWS`` rows, shuffled beyond."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def key_filter(keys: DataFrame, count: int) -> tuple[DataFrame, Callable[[Column], Column]]:
    """A bit per hash of the one column of ``keys``, and the condition that the
    bit of a column's value is set.  It holds for every key and, while the
    filter can grow with ``count``, for about one other value in sixteen."""
    log_bits = min(LARGEST_FILTER, max(16, (FILTER_BITS * count).bit_length()))

    def place(key: Column) -> tuple[Column, Column, Column]:
        bit = F.shiftrightunsigned(F.xxhash64(key), 64 - log_bits)
        word = F.shiftright(bit, 6)
        return F.floor(word / CHUNK_WORDS), (word % CHUNK_WORDS).cast("int"), (bit % 64).cast("int")

    chunk, word, bit = place(F.col(keys.columns[0]))
    one = F.expr("shiftleft(1L, bit)")
    set_bits = keys.select(chunk.alias("chunk"), word.alias("word"), bit.alias("bit")).select("chunk", "word", one.alias("bits"))
    number = F.col("id")
    unset = keys.sparkSession.range((1 << log_bits) // 64).select(
        F.floor(number / CHUNK_WORDS).alias("chunk"), (number % CHUNK_WORDS).cast("int").alias("word"), F.lit(0).cast("bigint").alias("bits")
    )
    words = set_bits.unionByName(unset).groupBy("chunk", "word").agg(F.bit_or("bits").alias("bits"))
    ordered = F.sort_array(F.collect_list(F.struct("word", "bits")))
    chunks = words.groupBy(F.col("chunk").alias("filter_chunk")).agg(ordered["bits"].alias("filter_bits"))

    def is_set(key: Column) -> Column:
        chunk, word, bit = place(key)
        return (F.col("filter_chunk") == chunk) & (F.getbit(F.get("filter_bits", word), bit) == 1)

    return chunks, is_set


def looked_up(rows: DataFrame, found: DataFrame, key: str, how: str) -> DataFrame:
    """``rows`` (wide, such as whole texts) joined with ``found`` (stored, with
    narrow rows) on the column ``key``; ``how`` is ``left``, ``left_semi`` or
    ``left_anti``.

    Beyond ``BROADCAST_ROWS`` a filter of the keys goes to every executor
    instead, and only rows that pass it are shuffled."""
    count = found.count()
    if count <= BROADCAST_ROWS:
        return rows.join(F.broadcast(found), key, how)
    chunks, is_set = key_filter(found.select(key), count)
    chunks = F.broadcast(stored(chunks, "key-filter"))
    likely = rows.join(chunks, is_set(F.col(key)), "left_semi").join(found, key, how)
    if how == "left_semi":
        return likely
    rest = rows.join(chunks, is_set(F.col(key)), "left_anti")
    return likely.unionByName(rest, allowMissingColumns=True)
