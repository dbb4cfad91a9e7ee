"""Toxic passages as maximum-scoring segments of a text.

Every word carries the log-odds of appearing in toxic rather than clean text,
estimated from labelled documents with Dirichlet priors.  Inflected and
compound words share the evidence of their common beginnings: the longest known
beginning of a word gives its score.  One pass over a text finds all maximal
segments of positive total.  A segment counts by how far it exceeds what the
best segment of a clean text of that length reaches by chance (the
extreme-value correction ln n), and a logistic curve turns the sum over a
document's segments into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.llm.text import NOT_ALPHANUMERIC, Slice, slices, words
from sitewatch.session import checkpoint_root

#: The model learns from at most this many labelled documents.
LABELLED_ROWS = 30_000
#: Log-likelihood ratio from which a beginning counts as evidence; with millions
#: of candidates chance alone hardly reaches it.
LEAST_EVIDENCE = 27.0
SHORTEST, LONGEST = 4, 12
#: What each word without known log-odds costs a segment.
GAP = 0.02
WORD_END = "$"
SCORE_SCHEMA = "doc_id bigint, passages array<struct<start:int,end:int,score:double>>, n_words int, excess double"


class ToxicityModel(NamedTuple):
    terms: dict[bytes, float]  # beginning of a word, or a word and WORD_END, to log-odds
    slope: float
    offset: float


def segments(positions: Sequence[int], scores: Sequence[float], gap: float = GAP) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first and last position, total) of a
    sequence in which only ``positions`` have a score and all others cost
    ``gap``.  Each segment knows the last one that starts from a lower total,
    which makes the search linear in the number of positions."""
    found: list[list[float]] = []  # first, last, total before, total after, last segment with a lower total before
    total, seen = 0.0, -1
    for at, score in zip(positions, scores):
        total -= gap * (at - seen - 1)
        seen = at
        before, total = total, total + score
        if score <= 0:
            continue
        now = [at, at, before, total]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= now[2]:
                j = found[j][4]
            if j < 0 or found[j][3] >= now[3]:
                found.append([*now, j])
                break
            now = [found[j][0], now[1], found[j][2], now[3]]
            del found[j:]
    return [(int(a), int(b), right - left) for a, b, left, right, _ in found]


def word_scores(part: Slice, terms: dict[bytes, float]) -> tuple:
    """Words of a slice, and index and score of those with a known beginning."""
    at = words(part, NOT_ALPHANUMERIC)
    codes = np.zeros(len(part.data) + SHORTEST, np.uint32)
    codes[: len(part.data)] = part.data
    first = sum(codes[at.start + k] << np.uint32(8 * k) for k in range(SHORTEST)) if len(at.start) else at.start
    known = np.array(sorted({int.from_bytes(t[:SHORTEST].ljust(SHORTEST, b"$"), "little") for t in terms}), np.uint32)
    # A word shorter than the shortest beginning is known only as a whole.
    maybe = np.isin(first, known) | (at.end - at.start < SHORTEST) if len(at.start) else np.zeros(0, bool)
    raw, index, score = part.data.tobytes(), [], []
    longest = max(map(len, terms), default=0)
    for i in np.flatnonzero(maybe).tolist():
        word = raw[at.start[i] : at.end[i]] + b"$"
        for n in range(min(len(word), longest), 0, -1):
            value = terms.get(word[:n])
            if value is not None:
                index.append(i)
                score.append(value)
                break
    return at, np.array(index, int), np.array(score)


def find_passages(docs: DataFrame, terms: dict[bytes, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its significant toxic passages (byte offsets in the UTF-8
    text), its number of words, and ``excess``: the sum over the passages of
    their score beyond ln(words).  Null and empty texts have none."""
    terms = docs.sparkSession.sparkContext.broadcast(terms)
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("passages", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))),
            ("n_words", pa.int32()),
            ("excess", pa.float64()),
        ]
    )

    def score(batches):
        for batch in batches:
            ids = batch.column(0)
            for part in slices(batch.column(1)):
                n = len(part.bounds) - 1
                at, index, value = word_scores(part, terms.value)
                counts = np.bincount(at.row, minlength=n)
                before = np.concatenate(([0], np.cumsum(counts)))
                cuts = np.searchsorted(at.row[index], np.arange(n + 1))
                passages, excess = [[] for _ in range(n)], np.zeros(n)
                for row in np.flatnonzero(np.diff(cuts)).tolist():
                    mine = slice(cuts[row], cuts[row + 1])
                    chance = math.log(counts[row])
                    for a, b, total in segments((index[mine] - before[row]).tolist(), value[mine].tolist()):
                        if total > chance:
                            start, end = at.start[before[row] + a], at.end[before[row] + b]
                            base = part.bounds[row]
                            passages[row].append({"start": start - base, "end": end - base, "score": total})
                            excess[row] += total - chance
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(part.first, n), pa.array(passages, schema.field(1).type), pa.array(counts, pa.int32()), pa.array(excess)],
                    schema=schema,
                )

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(score, SCORE_SCHEMA)


def learn_terms(labelled: DataFrame) -> dict[bytes, float]:
    """Log-odds of word beginnings from rows (``text``, ``toxic`` 0 or 1).
    Each document counts a beginning once."""
    texts = labelled.select("toxic", F.split(F.coalesce("text", F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").alias("words"))
    upper = "".join(map(chr, range(65, 91)))
    word = F.translate("word", upper, upper.lower())
    used = texts.select("toxic", F.explode(F.array_distinct("words")).alias("word")).where("word != ''")
    used = used.groupBy(word.alias("word")).agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    length = F.length("word")
    starts = F.transform(
        F.sequence(F.lit(SHORTEST), F.least(length, F.lit(LONGEST))), lambda n: F.substring("word", F.lit(1), n)
    )
    terms = F.concat(F.array(F.concat("word", F.lit(WORD_END))), F.when(length >= SHORTEST, starts).otherwise(F.array()))
    counts = used.select(F.explode(terms).alias("term"), "a", "b").groupBy("term").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return {}
    rate = toxic / (toxic + clean)
    a, b, n = F.col("a"), F.col("b"), F.col("a") + F.col("b")
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    evidence = 2 * (part(a, n * rate) + part(b, n * (1 - rate)))
    odds = F.log((a + rate) / toxic) - F.log((b + 1 - rate) / clean)
    best = counts.select("term", evidence.alias("evidence"), odds.alias("odds")).where(F.col("evidence") >= LEAST_EVIDENCE)
    rows = best.collect()  # bounded by the words of the labelled sample
    return {r["term"].encode(): float(r["odds"]) for r in rows}


def logistic_curve(excess: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the probability of label 1, by Newton's method with
    a slight pull to the middle that keeps separable cases finite."""
    slope, offset = 1.0, -2.0
    x = np.column_stack([excess, np.ones_like(excess)])
    w = np.array([slope, offset])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - toxic) + 0.01 * w
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        w = w - np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(w[0], 0.0)), float(w[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = LABELLED_ROWS, id_col: str = "doc_id") -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic``) and the texts of ``docs``.

    At most ``limit`` labelled documents are used, picked by a hash of their
    id; copies of a text count once.  Three quarters give the log-odds, the
    rest the curve.  Without labels of both kinds the score is constant."""
    usable = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(limit)
    texts = docs.select(F.col(id_col).alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
    checkpoint_root(docs.sparkSession)
    sample = texts.withColumn("h", F.xxhash64("text")).dropDuplicates(["h"]).checkpoint()
    tuning = F.pmod("h", F.lit(4)) == 0
    terms = learn_terms(sample.where(~tuning))
    scored = find_passages(sample.where(tuning), terms).select("doc_id", "excess")
    rows = scored.join(F.broadcast(chosen), "doc_id").select("excess", "toxic").toPandas()
    if rows["toxic"].nunique() < 2:
        return ToxicityModel(terms, 1.0, -2.0)
    return ToxicityModel(terms, *logistic_curve(np.log1p(rows["excess"].to_numpy()), rows["toxic"].to_numpy()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``passages`` of every document."""
    found = find_passages(docs, model.terms, id_col, text_col)
    level = F.lit(model.slope) * F.log1p("excess") + F.lit(model.offset)
    return found.select("doc_id", (1 / (1 + F.exp(-level))).alias("score"), "passages")
