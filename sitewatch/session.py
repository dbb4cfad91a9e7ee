"""Spark session settings the jobs rely on, and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC dates, adaptive execution with skew
# splitting, Arrow for the few Python steps.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.mergeSchema": "false",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "sitewatch",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings in ``REQUIRED_CONF``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``REQUIRED_CONF`` to an existing session (runtime settings only)
    and make the package importable on executors."""
    for key, value in REQUIRED_CONF.items():
        if key == "spark.sql.adaptive.enabled" or spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of a local session
    (``addPyFile`` of a zip of the package, once per application).

    On a cluster the package is shipped at submit time (``--py-files`` or an
    installed wheel), so nothing is built here."""
    app_id = spark.sparkContext.applicationId
    if app_id in _SHIPPED or not (spark.sparkContext.master or "").startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="sitewatch-pkg-"), "sitewatch.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(package_dir))
                    zf.write(full, rel)
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app_id)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this is set by the cluster and read from the session.  Only
    when nothing is set (a local test) is a private temporary folder made.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not (spark.sparkContext.master or "").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="sitewatch-checkpoint-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``sitewatch.warehouse.dir`` wins when set; otherwise a ``sitewatch``
    folder beside the checkpoints, which every executor can reach.
    """
    configured = spark.conf.get("sitewatch.warehouse.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/sitewatch-warehouse"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables, never shared with another run."""
    return f"{warehouse_root(spark)}/{label}-{uuid.uuid4().hex}"


def table_dir(spark: SparkSession, name: str) -> str:
    """Where a table that grows from run to run is kept: under
    ``sitewatch.warehouse.dir`` if that is set, else in a fresh folder."""
    configured = spark.conf.get("sitewatch.warehouse.dir", None)
    return f"{configured.rstrip('/')}/{name}" if configured else new_run_dir(spark, name)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can read a local path."""
    return path[len("file:") :] if path.startswith("file:") else path


def is_local(path: str) -> bool:
    return path.startswith("file:") or os.path.isabs(path)
