"""Strict parsing of export date text.

Exports carry dates as ISO dates, ISO timestamps with or without a zone, and
a long tail of invalid forms (day-first dates, bare years, spreadsheet
serials, words, padded text).  Only real ISO dates and instants are accepted;
the result is the UTC calendar date of the instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text shape of an accepted date: YYYY-MM-DD, optionally a space or T
# and HH:MM, optional :SS with an optional fraction, then an optional zone.
# \z anchors at the very end (Java's $ would also accept a trailing newline).
ISO_DATE_SHAPE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)

# A time given to the minute, which the timestamp cast only reads when seconds
# are spelled out before a zone.
_MINUTE_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}:[0-9]{2})?\z"
# Characters of such a text without a zone, in UTC and with an offset.
_MINUTE_LENGTHS = (16, 17, 22)


def parse_export_date(text: Column | str) -> Column:
    """Return the UTC date of ``text``, or NULL when it is not a real ISO date.

    The shape check runs first because a bare ``try_cast`` is lenient: it reads
    ``2026``, ``2026-4-7`` and padded text.  The cast then rejects dates and
    times that do not exist (``02-30``, hour 24).  Requires the session time
    zone to be UTC, which ``sitewatch.session`` sets.
    """
    col = F.col(text) if isinstance(text, str) else text
    to_the_minute = F.length(col).isin(*_MINUTE_LENGTHS)
    with_seconds = F.when(to_the_minute, F.regexp_replace(col, _MINUTE_TIME, "$1:00$2")).otherwise(col)
    instant = with_seconds.try_cast("timestamp")
    return F.when(col.rlike(ISO_DATE_SHAPE), F.to_date(instant))
