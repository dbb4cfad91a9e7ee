"""Table writes used by the jobs: whole-table overwrites, dynamic partition
overwrites and idempotent appends.

Every write goes through Spark's commit protocol, so a task lost mid-write is
retried and a failed job leaves no half-written table behind.  Tables are
read back after writing, so what a job returns is what was stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitewatch.session import checkpoint_root


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet.
    With ``schema`` a table without rows can be read too."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException:
        return None


def overwrite(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Replace only the partitions of ``path`` present in ``df`` (a replayed
    batch replaces its own partitions) and read the table back."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


BATCH = ("source", "ingestion_batch_id")


def replace_batches(df: DataFrame, path: str, covered: DataFrame) -> DataFrame:
    """Replace every batch of ``covered`` by its rows in ``df`` and read the
    table back.

    Each batch also gets one row without ``row_no``, which readers leave out:
    it makes a batch that has no rows any more replace what it had before."""
    batches = covered.select(*BATCH).distinct()
    written = overwrite_partitions(df.unionByName(batches, allowMissingColumns=True), path, *BATCH)
    return written.where(F.col("row_no").isNotNull())


def append_new(df: DataFrame, path: str, keys: Sequence[str], partition_cols: Sequence[str] = ()) -> DataFrame:
    """Append the rows of ``df`` whose ``keys`` are not in the table yet, and
    read the table back: appending the same rows twice adds nothing.

    The new rows are checkpointed before the append, so the anti join against
    the table is evaluated before any file of the table changes."""
    spark = df.sparkSession
    existing = read_if_exists(spark, path, df.schema)
    fresh = df if existing is None else df.join(existing.select(*keys).distinct(), list(keys), "left_anti")
    checkpoint_root(spark)
    fresh = fresh.checkpoint()
    writer = fresh.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
