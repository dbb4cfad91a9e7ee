"""Reading the input tables.

Every table is one Parquet dataset named after the table under a base folder.
Reads are lazy: column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "export_rows",
    "export_files",
    "export_batches",
    "accepted_types",
    "registry_sites",
    "site_profiles",
    "subscriptions",
    "supplier_links",
    "review_decisions",
    "delivery_log",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The input table ``name`` under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


@dataclass
class Inputs:
    """Lazy handles on the input tables of one data folder; ``landed`` are raw
    rows of newly landed exports, which follow those of ``export_rows``."""

    spark: SparkSession
    base_dir: str
    landed: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def export_rows(self) -> DataFrame:
        loaded = self.table("export_rows")
        return loaded if self.landed is None else loaded.unionByName(self.landed)

    @property
    def export_files(self) -> DataFrame:
        return self.table("export_files")

    @property
    def export_batches(self) -> DataFrame:
        return self.table("export_batches")

    @property
    def accepted_types(self) -> DataFrame:
        return self.table("accepted_types")

    @property
    def registry_sites(self) -> DataFrame:
        return self.table("registry_sites")

    @property
    def site_profiles(self) -> DataFrame:
        return self.table("site_profiles")

    @property
    def subscriptions(self) -> DataFrame:
        return self.table("subscriptions")

    @property
    def supplier_links(self) -> DataFrame:
        return self.table("supplier_links")

    @property
    def review_decisions(self) -> DataFrame:
        return self.table("review_decisions")

    @property
    def delivery_log(self) -> DataFrame:
        return self.table("delivery_log")


# Schema of the accepted document types seed, kept as a headed CSV by the
# business.
ACCEPTED_TYPES_SCHEMA = "document_type string, added_at date, added_by string"


def read_seed_csv(spark: SparkSession, path: str, schema: str = ACCEPTED_TYPES_SCHEMA) -> DataFrame:
    """A headed CSV seed read with a declared schema (never inferred)."""
    return spark.read.option("header", "true").schema(schema).csv(path)
