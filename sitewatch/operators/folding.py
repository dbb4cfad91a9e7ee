"""Incremental maintenance of the document state.

The state is the winner per document of all rows so far.  A winner is a ``max``
over a total order, which is associative and commutative, so batches can be
folded one at a time, in groups or all at once, in any order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from sitewatch.operators.latest import DOCUMENT_PAYLOAD, latest_by_key
from sitewatch.sources.releases import Releases

# Columns a stored state row carries: the document fields and the ordering
# columns of the winner.
STATE_PAYLOAD = (*DOCUMENT_PAYLOAD, "ingested_at", "ingestion_batch_id", "source_file", "row_no")
DOCUMENTS = "documents"


def fold(state: DataFrame | None, batch_rows: DataFrame) -> DataFrame:
    """The state after folding ``batch_rows`` (valid bronze rows) into it."""
    rows = batch_rows.select("doc_ref", *STATE_PAYLOAD)
    combined = rows if state is None else state.select("doc_ref", *STATE_PAYLOAD).unionByName(rows)
    return latest_by_key(combined, ["doc_ref"], STATE_PAYLOAD)


class DocumentState:
    """A document state that is never rewritten as a whole for one batch.

    Folding a batch stores only the batch's own winners, as one more part.
    Whenever ``merge_at`` parts of a level have gathered, they become one part
    of the next level; a row is thus rewritten as often as the number of
    batches has digits to that base, and readers merge few parts.  Every fold is
    a release of its own, so earlier states stay readable.

    Folding a batch again replaces it while its part is not merged, and changes
    nothing afterwards unless its rows are newer."""

    def __init__(self, releases: Releases, merge_at: int = 4):
        self.releases, self.merge_at = releases, merge_at

    def fold(self, batch_id: str, batch_rows: DataFrame) -> int:
        """Fold the valid rows of a batch; returns the number of the release."""
        release = self.releases.publish({DOCUMENTS: {f"0/{batch_id}": fold(None, batch_rows)}}, [DOCUMENTS])
        level = 0
        while len(parts := self._parts(level)) >= self.merge_at:
            merged = fold(None, self.releases.read(parts=parts)[DOCUMENTS])
            level += 1
            release = self.releases.publish({DOCUMENTS: {f"{level}/{uuid.uuid4().hex}": merged}}, [DOCUMENTS], dropped=parts)
        return release

    def _parts(self, level: int) -> list[str]:
        return [part for part in self.releases.parts(DOCUMENTS) if part.startswith(f"{level}/")]

    def read(self, release: int | None = None) -> DataFrame | None:
        """The state at a release, by default the newest; None before the first."""
        tables = self.releases.read(release)
        return fold(None, tables[DOCUMENTS]) if tables else None
