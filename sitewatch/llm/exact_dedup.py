"""Exact copies by counting quotient filters.

A fingerprint of 64 bits splits into a quotient (its leading bits) and a
remainder.  A filter keeps, per quotient, a run of sorted remainders with
their counts.  Every partition builds its own filter; runs of one quotient
merge without loss by merging their sorted remainders and adding counts.  Only
texts whose fingerprint counts more than one are then compared byte by byte.

A filter holds one entry per distinct fingerprint, so a text that fills a
third of the table adds one entry per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewatch.llm.tables import looked_up, stored

RUN_SCHEMA = "quotient int, remainders binary, counts binary"
#: A partition passes its filter on and starts another after this many fingerprints.
FILTER_ROWS = 2_000_000


def normalised(text: Column) -> Column:
    """Text with each stretch of white space as one blank; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def merge_runs(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values with the sum of their counts."""
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, int)
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


def filter_runs(fingerprints: np.ndarray, quotient_bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The filter of some fingerprints: quotient, sorted remainders, counts."""
    values, counts = merge_runs(fingerprints.astype(np.uint64), np.ones(len(fingerprints), np.int64))
    remainder_bits = np.uint64(64 - quotient_bits)
    quotients = (values >> remainder_bits).astype(np.int64)
    remainders = values & ((np.uint64(1) << remainder_bits) - np.uint64(1))
    starts = np.flatnonzero(np.concatenate(([True], quotients[1:] != quotients[:-1]))) if len(values) else []
    for a, b in zip(starts, [*starts[1:], len(values)]):
        yield int(quotients[a]), remainders[a:b], counts[a:b]


def repeated_fingerprints(fingerprints: DataFrame, quotient_bits: int | None = None) -> DataFrame:
    """Fingerprints (one long column) that occur more than once, with their
    count.  Quotients grow with the session's shuffle partitions, which keeps
    the runs of one quotient small."""
    spark = fingerprints.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = quotient_bits or min(30, max(6, (4 * parts - 1).bit_length()))

    def build(batches):
        waiting, rows = [], 0

        def passed_on():
            runs = list(filter_runs(np.concatenate(waiting), bits))
            q, r, c = zip(*runs)
            return pa.RecordBatch.from_arrays(
                [pa.array(q, pa.int32()), pa.array([x.tobytes() for x in r]), pa.array([x.tobytes() for x in c])],
                ["quotient", "remainders", "counts"],
            )

        for batch in batches:
            if batch.num_rows:
                waiting.append(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
                rows += batch.num_rows
            if rows >= FILTER_ROWS:
                yield passed_on()
                waiting, rows = [], 0
        if rows:
            yield passed_on()

    def merge(runs: pa.Table) -> pa.Table:
        quotient = np.uint64(runs["quotient"][0].as_py())
        remainders = np.frombuffer(b"".join(runs["remainders"].to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(runs["counts"].to_pylist()), np.int64)
        remainders, counts = merge_runs(remainders, counts)
        more = counts > 1
        values = (quotient << np.uint64(64 - bits)) | remainders[more]
        return pa.table({"fingerprint": values.view(np.int64), "copies": counts[more]})

    runs = fingerprints.mapInArrow(build, RUN_SCHEMA)
    return runs.groupBy("quotient").applyInArrow(merge, "fingerprint bigint, copies bigint")


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``row`` (the input row as a struct, so no column
    name can clash), ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical after :func:`normalised`; of equal
    texts the one with the smallest id stays.  Null and empty texts are equal
    to each other.  Rows that repeat an id and its text are all marked as kept
    together; :func:`without_exact_copies` leaves one of them."""
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("norm"))
    fingerprint = F.xxhash64("norm")
    repeated = stored(repeated_fingerprints(rows.select(fingerprint.alias("fingerprint"))), "repeated-fingerprints")
    texts = rows.select("id", "norm", fingerprint.alias("fingerprint"))
    suspects = looked_up(texts, repeated.select("fingerprint"), "fingerprint", "left_semi")
    # Grouping by the text itself compares bytes; each task sends a text once.
    groups = suspects.groupBy("norm").agg(F.min("id").alias("keep"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = stored(groups.select(F.sha2("norm", 256).alias("text_sha256"), "keep", "n"), "exact-copies")
    hashed = rows.select("row", "id", F.sha2("norm", 256).alias("text_sha256"))
    marked = looked_up(hashed, groups, "text_sha256", "left")
    keep = F.coalesce("keep", "id")
    return marked.select(
        "row",
        keep.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    marked = mark_exact_copies(docs, id_col, text_col).where("kept")
    single = marked.where("group_size = 1").select("row.*")
    first = marked.where("group_size > 1").dropDuplicates(["text_sha256"]).select("row.*")
    return single.unionByName(first)
