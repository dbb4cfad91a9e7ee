"""Licence texts found by the digest of their canonical form.

A text is brought into canonical form (lower case, copyright lines removed,
equivalent spellings unified, punctuation and white space as single blanks) and
hashed; equal digests mean the same licence.  No text is compared in part: a
whole document or one whole line of it is a known text or is not.

Short notices are listed here, and the BSD licences are put together from their
clauses; a holder named within them makes no difference.  Other full licences and the headers they propose for
source files are in ``license_digests.csv``: the licence, the digest of the
canonical form, and a word that every text of that form contains.
"""

from __future__ import annotations

import csv
import re
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as the same word in licence texts.
EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "non commercial": "noncommercial",
    "sub license": "sublicense",
    "copyright holder": "copyright owner",
    "copyright holders": "copyright owners",
    "merchantibility": "merchantability",
    "acknowledgement": "acknowledgment",
    "favour": "favor",
    "organisation": "organization",
    "v 2 0": "version 2 0",
    "v 3": "version 3",
    "https": "http",
}

_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, "
    "TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE "
    "SOFTWARE."
)

#: Licence id and a text that stands for it: short notices and two full licences.
KNOWN_LICENSES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Released under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    (
        "MIT",
        "MIT License Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
        "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software. " + _DISCLAIMER,
    ),
    (
        "ISC",
        "ISC License Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
        "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
        "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR "
        "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION "
        "WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ),
]


_BSD_INTRO = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:"
)
_BSD_CLAUSES = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution.",
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the copyright holder.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.",
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)


def bsd_texts() -> list[tuple[str, str]]:
    """The BSD licences under their usual titles, with clauses marked by
    numbers, letters or signs."""
    texts = []
    for n, adjectives in ((2, ("Simplified ", "FreeBSD ")), (3, ("New ", "Modified ", "Revised ")), (4, ("Original ",))):
        clauses = [c for i, c in enumerate(_BSD_CLAUSES) if i < 2 or n == 4 or (n == 3 and i == 3)]
        titles = ["", "BSD License", f"BSD {n}-Clause License", f"{n}-Clause BSD License", f"BSD-{n}-Clause"]
        titles += [f"{a}BSD License".replace("FreeBSD BSD", "FreeBSD") for a in adjectives]
        titles += [f"BSD {n}-Clause {a}License" for a in adjectives]
        for title in dict.fromkeys([*titles, *(f"The {t}" for t in titles if t)]):
            for marks in ("****", "1234", "abcd"):
                listed = " ".join(f"{mark} {clause}" for mark, clause in zip(marks, clauses))
                texts.append((f"BSD-{n}-Clause", f"{title} {_BSD_INTRO} {listed} {_BSD_DISCLAIMER}"))
    return texts


#: Where BSD licences name their holder, in canonical form, and the words that stand for any holder.
HOLDER_CLAUSES = {
    r"\bneither the names? of .{1,200}? nor the names of (?:(?:its|their|other|the|any) )*contributors may\b": (
        "neither the name of the copyright owner nor the names of its contributors may"
    ),
    r"\bthis product includes software developed by .{1,200}? (?=(?:4 |d )?neither the name\b)": (
        "this product includes software developed by the copyright owner "
    ),
    r"\bthis software is provided by .{1,200}? as is and any express\b": (
        "this software is provided by the copyright owners and contributors as is and any express"
    ),
    r"\bin no event shall .{1,200}? be liable for any direct\b": (
        "in no event shall the copyright owner or contributors be liable for any direct"
    ),
}

#: A line that says whose copyright it is.  Without a year it must name someone:
#: licences have lines that begin with "(c)" as a list does, or "copyright notice".
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n©(]*(?:"
    r"(?i:copyright|\(c\)|©)[^\n]*\d{4}[^\n]*"
    r"|(?i:copyright)\s*(?:(?i:\(c\)|by\b)|[©:\[<{])[^\n]*"
    r"|©[^\n]*"
    r"|Copyright[ \t]+(?!(?i:licen[cs]e|holder|owner|notice|law|act|and|statement|interest|disclaimer)s?\b)\p{Lu}[^\n]*"
    r"|(?i:all rights reserved)[^\p{L}\p{N}\n]*"
    r")$"
)


def canonical(text: Column) -> Column:
    """The canonical form of a licence text, whoever holds the copyright; null
    stays null."""
    plain = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " "))
    words = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    each = [(rf"\b{word}\b", same) for word, same in EQUIVALENT_SPELLINGS.items()] + list(HOLDER_CLAUSES.items())
    return reduce(lambda out, pair: F.regexp_replace(out, *pair), each, words)


def anchor(text: str) -> str:
    """The longest word of a known text, in all its equivalent spellings (a
    pattern): every text equal to it contains one of them.  Empty if there is
    none."""
    pairs = EQUIVALENT_SPELLINGS.items()
    unsure = {w for pair in pairs if " " in "".join(pair) for side in pair for w in side.split()} | {"copyright"}
    word = max((w for w in re.findall(r"[a-z]+", text.lower()) if w not in unsure), key=lambda w: (len(w), w), default="")
    same = EQUIVALENT_SPELLINGS.get(word, word)
    return "|".join(sorted({word, same} | {spelling for spelling, target in pairs if target == same}))


def anchor_pattern(anchors: set[str]) -> str:
    """A pattern that every text with one of the anchors contains."""
    return "" if "" in anchors else "|".join(sorted(anchors))


def listed_digests() -> list[tuple[str, str, str]]:
    """Licence, digest and anchor of full licences and file headers."""
    with resources.files(__package__).joinpath("license_digests.csv").open(encoding="utf-8", newline="") as file:
        return [(r["license"], r["digest"], r["anchor"]) for r in csv.DictReader(file)]


def known_digests(spark: SparkSession, known: list[tuple[str, str]], listed: list[tuple[str, str, str]] = ()) -> DataFrame:
    """``digest`` and ``license`` of the known texts and the listed digests,
    one row per digest."""
    texts = spark.createDataFrame(known, "license string, text string")
    digests = texts.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "license")
    more = spark.createDataFrame([(digest, name) for name, digest, _ in listed], "digest string, license string")
    return digests.union(more).groupBy("digest").agg(F.min("license").alias("license"))


def scan_licenses(
    docs: DataFrame, known: list[tuple[str, str]] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``license`` (of the entire text, or
    null) and ``notices`` (sorted ids of the licences that whole lines state).

    Null and empty texts have neither.  Repeated rows share their notices.
    ``known`` (licence and text) replaces the known licences.  Their number does
    not depend on the documents, so their digests are broadcast."""
    listed = [] if known else listed_digests()
    known = known or KNOWN_LICENSES + bsd_texts()
    digests = F.broadcast(known_digests(docs.sparkSession, known, listed))
    pattern = anchor_pattern({anchor(text) for _, text in known} | {word for _, _, word in listed})
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # Texts without any anchor equal no known one and need no canonical form.
    hopeful = F.lower("text").rlike(pattern)
    lines = rows.where(hopeful).select("doc_id", F.explode(F.split("text", r"[\r\n]+")).alias("line"))
    stated = lines.where(F.lower("line").rlike(pattern)).select("doc_id", F.sha2(canonical(F.col("line")), 256).alias("digest")).join(digests, "digest")
    notices = stated.groupBy("doc_id").agg(F.sort_array(F.collect_set("license")).alias("notices"))
    entire = F.when(hopeful, F.sha2(canonical(F.col("text")), 256))
    whole = rows.select("doc_id", entire.alias("digest")).join(digests, "digest", "left")
    none = F.array().cast("array<string>")
    return (
        whole.select("doc_id", "license")
        .join(notices.withColumnRenamed("doc_id", "noticed"), F.col("doc_id").eqNullSafe(F.col("noticed")), "left")
        .select("doc_id", "license", F.coalesce("notices", none).alias("notices"))
    )
