"""From raw documents to packed training sequences, stage by stage.

Toxic documents go, then exact copies, then near copies; the rest is mixed by
source and packed.  Every stage takes what the one before it kept.  Rows are
told apart by a hash of id and text, so repeated ids do no harm.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch.llm.exact_dedup import without_exact_copies
from sitewatch.llm.mixing import mixed_documents
from sitewatch.llm.ngram_join import near_copy_groups
from sitewatch.llm.packing import pack_documents
from sitewatch.llm.queries import TOXIC_FROM
from sitewatch.llm.tables import looked_up, lookup_side, read, stored
from sitewatch.llm.toxicity import fit_toxicity, score_toxicity


def row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("key")


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in ``keys`` (column ``key``)."""
    rows = docs.select(F.struct("*").alias("row"), row_key())
    return looked_up(rows, keys, "key", "left_anti").select("row.*")


def keyed(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(), "doc_id", "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = fit_toxicity(docs, read(spark, sf_dir, "labels"))
    scored = score_toxicity(keyed(docs), model, id_col="key").where(F.col("score") >= TOXIC_FROM)
    return without(docs, stored(scored.select(F.col("doc_id").alias("key")).distinct(), "toxic-documents"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = near_copy_groups(keyed(docs), id_col="key").select(F.col("doc_id").alias("key"), "component_id")
    grouped = groups.where("component_id != key").select("component_id").distinct()
    members = stored(groups.join(grouped, "component_id", "left_semi"), "near-copy-members")
    ids = docs.select(row_key(), "doc_id").join(lookup_side(members), "key")
    first = ids.groupBy("component_id").agg(F.min(F.struct("doc_id", "key"))["key"].alias("first"))
    dropped = members.join(first, "component_id").where("key != first").select("key")
    return without(docs, stored(dropped.distinct(), "near-copies-dropped"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("ngram_join", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is stored."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
