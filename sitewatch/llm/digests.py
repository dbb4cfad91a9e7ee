"""SHA-256 of texts that lie in pieces over several rows."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame


def joined_digests(pieces: DataFrame, separator: str) -> DataFrame:
    """``id`` and ``sha256`` of the non-empty pieces (``id``, ``piece``,
    ``text``) of each id, joined in the order of ``piece``.

    The digest of one text cannot be computed in parallel: its pieces pass
    through one task, which holds one of them at a time."""

    def digest(batches):
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        keys, found = [], []
        for key, own in groupby(rows, key=lambda r: r[0]):
            total, first = hashlib.sha256(), True
            for _, text in own:
                total.update(text.encode() if first else (separator + text).encode())
                first = False
            keys.append(key)
            found.append(total.hexdigest())
            if len(found) == 10_000:
                yield pa.RecordBatch.from_pydict({"id": keys, "sha256": found})
                keys, found = [], []
        if found:
            yield pa.RecordBatch.from_pydict({"id": keys, "sha256": found})

    ordered = pieces.where("text != ''").repartition("id").sortWithinPartitions("id", "piece")
    return ordered.select("id", "text").mapInArrow(digest, f"id {pieces.schema['id'].dataType.simpleString()}, sha256 string")
