"""Jobs over the tables of a data folder, one per operator.

Each takes ``(spark, folder)`` and returns one narrow row per input row (or
pair, or piece), so that results can be joined back by id.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewatch.llm.exact_dedup import mark_exact_copies
from sitewatch.llm.licenses import scan_licenses
from sitewatch.llm.lm_scoring import score_texts
from sitewatch.llm.mixing import mix_sources
from sitewatch.llm.ngram_join import near_copy_groups
from sitewatch.llm.packing import pack_documents
from sitewatch.llm.sharding import assign_shards
from sitewatch.llm.tables import read
from sitewatch.llm.topk import top_inner_products
from sitewatch.llm.toxicity import fit_toxicity, score_toxicity
from sitewatch.llm.vector_copies import near_vectors
from sitewatch.llm.warc import archive_round_trip

SHARDS = 24
TOXIC_FROM = 0.7


def id_fold(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts of the table a document belongs to."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    marked = mark_exact_copies(read(spark, folder, "documents"))
    return marked.select(F.col("row.doc_id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out of learning."""
    docs = read(spark, folder, "documents")
    held_out = id_fold(F.col("doc_id"), 3) == 1
    model = fit_toxicity(docs, read(spark, folder, "labels").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best other vectors for every fiftieth vector."""
    return top_inner_products(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, and its shard if one more joined."""
    placed = assign_shards(read(spark, folder, "documents"), [1.0] * SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences that documents consist of or state in a line."""
    return scan_licenses(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every token piece of every document with its place in a sequence."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read(spark, folder, "documents"), path)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mixed = mix_sources(read(spark, folder, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives, as read back from them."""
    found = archive_round_trip(read(spark, folder, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word runs."""
    return near_copy_groups(read(spark, folder, "documents"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a seventh of the ids is held out of
    training."""
    docs = read(spark, folder, "documents")
    held_out = id_fold(F.col("doc_id"), 7) == 2
    scored = score_texts(docs, ~held_out)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors that are near copies of each other."""
    return near_vectors(read(spark, folder, "embeddings"), least=0.95)
