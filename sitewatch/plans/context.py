"""Shared building blocks of the named jobs.

``History`` derives, lazily and once per job, the frames most jobs start
from: the classified raw rows, bronze, the site and document tables and the
registry.  Nothing is computed until a job's result is acted on.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch.operators import latest, lifecycle, matching, validate
from sitewatch.schemas import NON_COMPLIANCE
from sitewatch.session import checkpoint_root, configure
from sitewatch.sources import ingest, workbooks
from sitewatch.sources.tables import Inputs


class History:
    """Frames derived from the raw history of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str, landed: DataFrame | None = None):
        configure(spark)
        self.spark = spark
        self.inputs = Inputs(spark, base_dir, landed)

    @cached_property
    def batches(self) -> DataFrame:
        return self.inputs.export_batches

    @cached_property
    def classified(self) -> DataFrame:
        return validate.classify_rows(self.inputs.export_rows, self.batches)

    @cached_property
    def bronze(self) -> DataFrame:
        return validate.bronze_rows(self.classified)

    @cached_property
    def sites(self) -> DataFrame:
        """The site table, materialized once: it is one row per site, and
        matching reads it in several branches that would otherwise each
        rescan and re-aggregate the whole history."""
        checkpoint_root(self.spark)
        return latest.latest_sites(self.bronze).checkpoint()

    @cached_property
    def documents(self) -> DataFrame:
        """The document table, materialized once (one row per document)."""
        checkpoint_root(self.spark)
        return latest.latest_documents(self.bronze).checkpoint()

    @cached_property
    def registry(self) -> DataFrame:
        return self.inputs.registry_sites

    @cached_property
    def matches(self) -> DataFrame:
        """Sites matched to the registry (exact, then by name, else none).

        Checkpointed to the shared checkpoint folder: many jobs read the
        matches more than once, and the name scoring behind them is the most
        expensive step, so it runs once and survives lost executors."""
        checkpoint_root(self.spark)
        return matching.match_cascade(self.sites, self.registry).checkpoint()

    def reuse_matches(self, earlier: History) -> None:
        """Take over the matches of a shorter history of the same data folder."""
        checkpoint_root(self.spark)
        self.matches = matching.updated_matches(self.sites, self.registry, earlier.matches).checkpoint()

    @cached_property
    def events(self) -> DataFrame:
        """The non-compliance event log with episode bookkeeping
        (checkpointed: small, and read several times by most jobs)."""
        checkpoint_root(self.spark)
        matches = self.__dict__.get("matches")
        if matches is None:  # only sites with a report need their registry site
            reported = self.inputs.export_rows.where(F.col("document_type") == NON_COMPLIANCE)
            sites = self.sites.join(reported.select("oms_location_id").distinct(), "oms_location_id", "left_semi")
            matches = matching.match_cascade(sites.checkpoint(), self.registry).checkpoint()
        return lifecycle.episode_events(
            self.inputs.export_rows, self.batches, self.bronze, self.documents, matches
        ).checkpoint()

    @cached_property
    def positions(self) -> DataFrame:
        return lifecycle.batch_positions(self.batches, self.inputs.export_rows)

    @cached_property
    def batches_with_rows(self) -> DataFrame:
        """Batches that have rows in the raw history."""
        present = self.inputs.export_rows.select("ingestion_batch_id").distinct()
        return self.batches.join(present, "ingestion_batch_id", "left_semi")

    def as_of(self):
        """The latest landing time of batches with rows (one value)."""
        return self.batches_with_rows.agg(F.max("landed_at")).first()[0]


class LandedExports:
    """The exports that have landed as files and are not loaded yet."""

    def __init__(self, spark: SparkSession, base_dir: str):
        configure(spark)
        checkpoint_root(spark)
        inputs = Inputs(spark, base_dir)
        self.decoded = workbooks.decode_workbooks(inputs.export_files).checkpoint()
        self.rows = ingest.ingest_files(inputs.export_files, inputs.export_batches, self.decoded).checkpoint()
        errors = ingest.file_errors(self.decoded)
        self.errors = workbooks.attach_batches(errors, inputs.export_batches, "path").checkpoint()
