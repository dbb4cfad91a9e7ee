"""Taking a further register into the common tables by its configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch.operators import latest, validate, views
from sitewatch.plans.context import History
from sitewatch.schemas import DOCUMENT_COLUMNS
from sitewatch.session import checkpoint_root, configure, table_dir
from sitewatch.sources import ingest, workbooks
from sitewatch.sources.releases import Releases

#: Columns that a register of its own may lack.
OPTIONAL = ("severity", "outcome")


def onboard_source(
    spark: SparkSession, base_dir: str, files: DataFrame, batches: DataFrame, config: ingest.SourceConfig
) -> DataFrame:
    """Ingest ``files`` (``path``, ``content``) of the register that ``config``
    describes, as the exports listed in ``batches``, beside the registers known
    so far.  The documents of all of them, the compliance view and the rejected
    rows of the new one are published together; returns its documents."""
    configure(spark)
    checkpoint_root(spark)
    decoded = workbooks.decode_workbooks(files).checkpoint()
    rows = ingest.ingest_with_configs(files, batches, [config], decoded).checkpoint()
    h = History(spark, base_dir, rows)
    h.batches = h.inputs.export_batches.unionByName(batches)

    documents = latest.latest_documents_per_source(h.bronze).checkpoint()
    rejected = validate.rejected_rows(validate.classify_rows(rows, batches))
    releases = Releases(spark, table_dir(spark, "registers"))
    releases.publish(
        {
            "documents": documents,
            "compliance_view": views.compliance_view(h.registry, h.matches, documents),
            "rejected": {config.source: rejected},
        },
        growing=["rejected"],
    )
    columns = [c for c in DOCUMENT_COLUMNS if c not in OPTIONAL]
    return releases.read()["documents"].where(F.col("source") == config.source).select(*columns)
