"""Weighted name similarity (0 to 100) for linking register sites to the
registry.

The score combines several views of two names, each built on the indel
similarity ``ratio(x, y) = 200 * LCS(x, y) / (|x| + |y|)`` over characters,
where LCS is the longest common subsequence:

* ``token_sort``: ``ratio`` of the white-space tokens sorted and re-joined;
* ``token_set``: with sorted shared tokens ``I`` and sorted remainders ``A``,
  ``B``, the best ``ratio`` of ``(I, I+A)``, ``(I, I+B)``, ``(I+A, I+B)``;
  100 when one non-empty token set contains the other;
* ``partial``: the best ``ratio`` of the shorter string against every window
  of the longer one of the same length, plus the shorter windows that
  overhang either end;
* ``partial_token``: 100 when a token is shared, else the better ``partial``
  of the sorted token strings and of the sorted distinct token strings.

With ``r`` the longer length over the shorter, the score is
``max(ratio, .95 token_sort, .95 token_set)`` for ``r < 1.5``,
``max(ratio, .9 partial, .855 partial_token)`` for ``1.5 <= r <= 8`` and
``max(ratio, .6 partial, .57 partial_token)`` above.  Case, punctuation and
spaces count.

LCS uses the bit-parallel algorithm of Hyyrö (2004): one pass over the text
with a few word operations per character.  Given a cut-off the scorer skips
work that cannot lift a pair above it (bounded by character-count overlap), so
pairs far below the cut-off cost a few set operations.

The functions here are per-pair helpers; Spark distributes the pairs and
calls them through the Arrow-batched UDFs at the end of the module.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Pairs whose longer/shorter length ratio exceeds this cannot reach any
# cut-off above 200 / (1 + 8) * 1, 60 or 57; see ``max_possible_score``.
LENGTH_RATIO_PARTIAL = 1.5
LENGTH_RATIO_LONG = 8.0


def _masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    bit = 1
    for ch in pattern:
        masks[ch] = masks.get(ch, 0) | bit
        bit <<= 1
    return masks


_known_masks = lru_cache(maxsize=4096)(_masks)


def _lcs_with(masks: dict[str, int], n: int, text: str) -> int:
    """LCS length of the pattern behind ``masks`` (length ``n``) and ``text``."""
    if n == 0 or not text:
        return 0
    full = (1 << n) - 1
    v = full
    get = masks.get
    for ch in text:
        m = get(ch)
        if m:
            u = v & m
            v = ((v + u) | (v - u)) & full
    return n - v.bit_count()


def lcs(a: str, b: str) -> int:
    """Length of the longest common subsequence of ``a`` and ``b``.

    The shorter one is scanned; the masks of a long name serve all it meets."""
    if len(a) < len(b):
        a, b = b, a
    return _lcs_with(_known_masks(a), len(a), b)


def ratio(a: str, b: str) -> float:
    total = len(a) + len(b)
    if total == 0:
        return 0.0
    return 200.0 * lcs(a, b) / total


def partial_ratio(a: str, b: str, floor: float = 0.0) -> float:
    """Best ``ratio`` of the shorter string against windows of the longer.

    With ``floor``, the result is exact when above it; windows that cannot
    beat the best value so far (or the floor) are skipped."""
    if not a or not b:
        return 0.0
    if len(a) == len(b):
        return max(_partial(a, b, floor), _partial(b, a, floor))
    if len(a) > len(b):
        a, b = b, a
    return _partial(a, b, floor)


def _partial(short: str, long: str, floor: float = 0.0) -> float:
    n, m = len(short), len(long)
    masks = _masks(short)
    full = (1 << n) - 1
    best = 0.0
    # Windows overhanging the start are the prefixes of the longer string:
    # one scan gives the LCS of every prefix.
    v = full
    for k in range(1, min(n, m + 1)):
        mk = masks.get(long[k - 1])
        if mk:
            u = v & mk
            v = ((v + u) | (v - u)) & full
        score = 200.0 * (n - v.bit_count()) / (n + k)
        if score > best:
            best = score
    # Windows overhanging the end are suffixes: scan the reversed strings.
    rmasks = _masks(short[::-1])
    v = full
    rev = long[::-1]
    for k in range(1, min(n, m + 1)):
        mk = rmasks.get(rev[k - 1])
        if mk:
            u = v & mk
            v = ((v + u) | (v - u)) & full
        score = 200.0 * (n - v.bit_count()) / (n + k)
        if score > best:
            best = score
    if best >= 100.0:
        return 100.0
    # Full-length windows.  The window's character overlap with the shorter
    # string, kept up to date as the window slides, bounds its LCS; a window
    # whose bound cannot beat the best so far (or the floor) is skipped.
    need = dict(Counter(short))
    have: dict[str, int] = {}
    overlap = 0
    for ch in long[:n]:
        c = have.get(ch, 0)
        if c < need.get(ch, 0):
            overlap += 1
        have[ch] = c + 1
    for start in range(0, m - n + 1):
        if start:
            out_ch, in_ch = long[start - 1], long[start + n - 1]
            c = have[out_ch]
            if c <= need.get(out_ch, 0):
                overlap -= 1
            have[out_ch] = c - 1
            c = have.get(in_ch, 0)
            if c < need.get(in_ch, 0):
                overlap += 1
            have[in_ch] = c + 1
        bound = 100.0 * overlap / n
        if bound <= best or bound <= floor:
            continue
        score = 100.0 * _lcs_with(masks, n, long[start : start + n]) / n
        if score > best:
            best = score
            if best >= 100.0:
                return 100.0
    return best


def _tokens(s: str) -> list[str]:
    return s.split()


def token_sort_ratio(a: str, b: str) -> float:
    return ratio(" ".join(sorted(_tokens(a))), " ".join(sorted(_tokens(b))))


def _join(*parts: str) -> str:
    return " ".join(p for p in parts if p)


def token_set_ratio(a: str, b: str) -> float:
    ta, tb = set(_tokens(a)), set(_tokens(b))
    shared = ta & tb
    if shared and (not (ta - tb) or not (tb - ta)):
        return 100.0
    inter = " ".join(sorted(shared))
    rest_a = " ".join(sorted(ta - tb))
    rest_b = " ".join(sorted(tb - ta))
    with_a, with_b = _join(inter, rest_a), _join(inter, rest_b)
    return max(ratio(inter, with_a), ratio(inter, with_b), ratio(with_a, with_b))


def partial_token_ratio(a: str, b: str) -> float:
    ta, tb = _tokens(a), _tokens(b)
    if set(ta) & set(tb):
        return 100.0
    sorted_a, sorted_b = " ".join(sorted(ta)), " ".join(sorted(tb))
    distinct_a, distinct_b = " ".join(sorted(set(ta))), " ".join(sorted(set(tb)))
    return max(partial_ratio(sorted_a, sorted_b), partial_ratio(distinct_a, distinct_b))


def _partial_bound(a: str, b: str, common: int | None = None) -> float:
    """Upper bound of ``partial_ratio(a, b)``: no window has more in common
    with the shorter string than the longer string has (``common``, if known)."""
    n, common = min(len(a), len(b)), lcs(a, b) if common is None else common
    return 200.0 * common / (n + common) if common else 0.0


def weighted_ratio(a: str | None, b: str | None, cutoff: float = 0.0) -> float:
    """The weighted similarity of ``a`` and ``b``.

    Exact whenever the result is at least ``cutoff``; below it the returned
    value is only guaranteed to be below ``cutoff`` too.  0 for an empty or
    missing string.
    """
    if not a or not b:
        return 0.0
    la, lb = len(a), len(b)
    r = max(la, lb) / min(la, lb)
    common = lcs(a, b)
    base = 200.0 * common / (la + lb)
    if r < LENGTH_RATIO_PARTIAL:
        if base >= 100.0:
            return 100.0
        return max(base, 0.95 * token_sort_ratio(a, b), 0.95 * token_set_ratio(a, b))
    scale = 0.9 if r <= LENGTH_RATIO_LONG else 0.6
    token_scale = 0.95 * scale
    best = base
    shared = bool(set(_tokens(a)) & set(_tokens(b)))
    if shared:
        best = max(best, 100.0 * token_scale)
        # partial only matters when it can beat what is already known.
        if scale * _partial_bound(a, b, common) > best:
            best = max(best, scale * partial_ratio(a, b, best / scale))
        return best
    ta, tb = _tokens(a), _tokens(b)
    sorted_a, sorted_b = " ".join(sorted(ta)), " ".join(sorted(tb))
    distinct_a, distinct_b = " ".join(sorted(set(ta))), " ".join(sorted(set(tb)))
    direct_bound = scale * _partial_bound(a, b, common)
    sorted_bound = token_scale * _partial_bound(sorted_a, sorted_b)
    distinct_bound = token_scale * _partial_bound(distinct_a, distinct_b)
    # Far below the cut-off: stop at the bound (kept clear of the cut-off so
    # rounding cannot lift it).
    if cutoff > 0.0 and max(base, direct_bound, sorted_bound, distinct_bound) < cutoff - 1e-6:
        return max(base, direct_bound, sorted_bound, distinct_bound)
    if direct_bound > best:
        best = max(best, scale * partial_ratio(a, b, best / scale))
    if sorted_bound > best:
        best = max(best, token_scale * partial_ratio(sorted_a, sorted_b, best / token_scale))
    if distinct_bound > best:
        best = max(best, token_scale * partial_ratio(distinct_a, distinct_b, best / token_scale))
    return best


def score_pairs(left: pd.Series, right: pd.Series, cutoff: float = 0.0) -> pd.Series:
    """``weighted_ratio`` over aligned Series, rounded to six places.  With a
    cut-off, pairs whose cheap bound is below it skip the exact score (their
    value is then the bound, still below the cut-off)."""
    a_list, b_list = left.tolist(), right.tolist()
    if cutoff > 0.0:
        return _score_with_cutoffs(a_list, b_list, [cutoff] * len(a_list))
    scores: dict[tuple[str, str], float] = {}
    out = []
    for a, b in zip(a_list, b_list):
        key = (a, b)
        s = scores.get(key)
        if s is None:
            s = round(weighted_ratio(a, b), 6)
            scores[key] = s
        out.append(s)
    return pd.Series(out, dtype="float64")


# Characters are counted in this many buckets (code point modulo the count);
# merging characters can only raise a multiset overlap, so bucketed overlaps
# remain upper bounds of the true ones.
_BUCKETS = 256


def _bucket_counts(texts: list[str]) -> np.ndarray:
    counts = np.zeros((len(texts), _BUCKETS), dtype=np.int16)
    for row, text in enumerate(texts):
        if text:
            codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32) % _BUCKETS
            counts[row] = np.bincount(codes, minlength=_BUCKETS)
    return counts


class _Batch:
    """Per-name features of one batch of pairs, as arrays indexed by name
    code, and the pairs' character overlaps."""

    def __init__(self, a_list: list, b_list: list):
        codes_a, uniq_a = pd.factorize(pd.Series(a_list, dtype="object").fillna(""))
        codes_b, uniq_b = pd.factorize(pd.Series(b_list, dtype="object").fillna(""))
        self.codes_a, self.codes_b = codes_a, codes_b
        names_a, names_b = list(uniq_a), list(uniq_b)
        tok_a = [t.split() for t in names_a]
        tok_b = [t.split() for t in names_b]
        self.dtok_a = [frozenset(t) for t in tok_a]
        self.dtok_b = [frozenset(t) for t in tok_b]

        def per_name(names, toks, dtoks):
            return (
                np.array([len(n) for n in names], dtype=np.float64),
                np.array([len(t) for t in toks], dtype=np.float64),
                np.array([sum(map(len, t)) + max(len(t) - 1, 0) for t in toks], dtype=np.float64),
                np.array([len(d) for d in dtoks], dtype=np.float64),
                np.array([sum(map(len, d)) + max(len(d) - 1, 0) for d in dtoks], dtype=np.float64),
            )

        self.fa = per_name(names_a, tok_a, self.dtok_a)
        self.fb = per_name(names_b, tok_b, self.dtok_b)
        chars_a, chars_b = _bucket_counts(names_a), _bucket_counts(names_b)
        ns_a = _bucket_counts(["".join(t) for t in tok_a])
        ns_b = _bucket_counts(["".join(t) for t in tok_b])
        n = len(a_list)
        self.ov = np.zeros(n, dtype=np.int64)
        self.ov_ns = np.zeros(n, dtype=np.int64)
        # One left name meets many right names: compare it with all at once.
        order = np.argsort(codes_a, kind="stable")
        bounds = np.flatnonzero(np.diff(codes_a[order])) + 1
        for group in np.split(order, bounds):
            if len(group) == 0:
                continue
            left = codes_a[group[0]]
            right = codes_b[group]
            self.ov[group] = np.minimum(chars_a[left], chars_b[right]).sum(axis=1)
            self.ov_ns[group] = np.minimum(ns_a[left], ns_b[right]).sum(axis=1)

    def shared_tokens(self) -> np.ndarray:
        da, db = self.dtok_a, self.dtok_b
        return np.fromiter(
            (not da[x].isdisjoint(db[y]) for x, y in zip(self.codes_a.tolist(), self.codes_b.tolist())),
            dtype=bool,
            count=len(self.codes_a),
        )

    def bound_without_shared_tokens(self) -> np.ndarray:
        """The score bound of every pair, valid for pairs sharing no token
        (the same formulas as ``score_bound`` with an empty intersection)."""
        la, nta, lsa, nda, lda = (x[self.codes_a] for x in self.fa)
        lb, ntb, lsb, ndb, ldb = (x[self.codes_b] for x in self.fb)
        ov, ov_ns = self.ov.astype(np.float64), self.ov_ns.astype(np.float64)
        lo, hi = np.minimum(la, lb), np.maximum(la, lb)

        def ratio_ub(o, x, y):
            total = x + y
            return np.where(total > 0, 200.0 * np.minimum(np.minimum(o, x), y) / np.maximum(total, 1.0), 0.0)

        def partial_ub(o, x, y):
            m = np.minimum(x, y)
            o = np.minimum(o, m)
            return np.where((m > 0) & (o > 0), 200.0 * o / np.maximum(m + o, 1.0), 0.0)

        sort_ov = ov_ns + np.maximum(np.minimum(nta, ntb) - 1, 0)
        distinct_ov = ov_ns + np.maximum(np.minimum(nda, ndb) - 1, 0)
        base = ratio_ub(ov, la, lb)
        near = np.maximum(base, 0.95 * np.maximum(ratio_ub(sort_ov, lsa, lsb), ratio_ub(distinct_ov, lda, ldb)))
        scale = np.where(hi <= LENGTH_RATIO_LONG * lo, 0.9, 0.6)
        ptok = np.maximum(partial_ub(sort_ov, lsa, lsb), partial_ub(distinct_ov, lda, ldb))
        other = np.maximum(base, scale * np.maximum(partial_ub(ov, la, lb), 0.95 * ptok))
        bound = np.where(hi < LENGTH_RATIO_PARTIAL * lo, near, other)
        return np.where(lo == 0, 0.0, bound) + 1e-6


def _score_with_cutoffs(a_list, b_list, cutoffs) -> pd.Series:
    """Scores exact where they reach the pair's cut-off.  Pairs sharing no
    token are bounded for the whole batch with array operations; the rest,
    and those whose bound reaches the cut-off, go through the per-pair
    bound and then the exact score."""
    n = len(a_list)
    cuts = np.nan_to_num(np.asarray(pd.to_numeric(pd.Series(cutoffs), errors="coerce"), dtype=np.float64), nan=0.0)
    out = np.zeros(n, dtype=np.float64)
    todo = np.arange(n)
    batch = None
    if n and (cuts > 0).any():
        batch = _Batch(a_list, b_list)
        bound = batch.bound_without_shared_tokens()
        empty = np.array([not a or not b for a, b in zip(a_list, b_list)], dtype=bool)
        pruned = (cuts > 0) & ~empty & ~batch.shared_tokens() & (bound < cuts - 1e-6)
        out[pruned] = bound[pruned]
        todo = np.flatnonzero(~pruned)
    features = _FeatureCache()
    scores: dict[tuple[str, str, float], float] = {}
    for i in todo.tolist():
        a, b, c = a_list[i], b_list[i], float(cuts[i])
        key = (a, b, c)
        s = scores.get(key)
        if s is None:
            if c > 0.0 and a and b:
                if batch is not None:
                    bound_i = score_bound(features[a], features[b], int(batch.ov[i]), int(batch.ov_ns[i]))
                else:
                    bound_i = score_bound(features[a], features[b])
                if bound_i < c - 1e-6:
                    s = bound_i
            if s is None:
                s = round(weighted_ratio(a, b, max(c, 0.0)), 6)
            scores[key] = s
        out[i] = s
    return pd.Series(out, dtype="float64")


def _make_udf(cutoff: float):
    def scorer(left: pd.Series, right: pd.Series) -> pd.Series:
        return score_pairs(left, right, cutoff)

    # Marked non-deterministic so a filter on the score does not evaluate the
    # UDF a second time.
    return F.pandas_udf(scorer, T.DoubleType()).asNondeterministic()


def name_score(left: Column, right: Column, cutoff: float = 0.0) -> Column:
    """Column of ``weighted_ratio(left, right)`` rounded to six places, exact
    for scores at or above ``cutoff``."""
    return _make_udf(float(cutoff))(left, right)


def score_pairs_at_least(left: pd.Series, right: pd.Series, cutoffs: pd.Series) -> pd.Series:
    """Like ``score_pairs`` with a cut-off per pair."""
    return _score_with_cutoffs(left.tolist(), right.tolist(), cutoffs.tolist())


def name_score_at_least(left: Column, right: Column, cutoff: Column) -> Column:
    """Column of the name score, exact where it reaches the per-row
    ``cutoff``; below it, some value below the cut-off."""

    def scorer(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
        return score_pairs_at_least(a, b, c)

    return F.pandas_udf(scorer, T.DoubleType()).asNondeterministic()(left, right, cutoff)


# --- upper bounds from per-name features --------------------------------------
#
# LCS never exceeds the multiset overlap of the two strings' characters, and a
# string derived from a name's tokens (sorted, or distinct and sorted) holds a
# sub-multiset of the name's non-space characters plus its joining spaces.
# Each component of the score is bounded that way, and token containment
# (which scores 100) is tested exactly.  Features are computed once per name
# and cached for the batch, so a pair costs a few small set operations.


class NameFeatures:
    """What the bound needs to know about one name."""

    __slots__ = ("name", "length", "_chars", "_chars_ns", "ntok", "len_sorted", "dtok", "len_distinct")

    def __init__(self, name: str):
        tokens = name.split()
        self.name = name
        self.length = len(name)
        self._chars = None
        self._chars_ns = None
        self.ntok = len(tokens)
        self.len_sorted = sum(map(len, tokens)) + max(len(tokens) - 1, 0)
        self.dtok = frozenset(tokens)
        self.len_distinct = sum(map(len, self.dtok)) + max(len(self.dtok) - 1, 0)

    @property
    def chars(self) -> Counter:
        if self._chars is None:
            self._chars = Counter(self.name)
        return self._chars

    @property
    def chars_ns(self) -> Counter:
        if self._chars_ns is None:
            self._chars_ns = Counter("".join(self.name.split()))
        return self._chars_ns


def _multiset_overlap(ca: Counter, cb: Counter) -> int:
    if len(ca) > len(cb):
        ca, cb = cb, ca
    total = 0
    for ch, k in ca.items():
        other = cb.get(ch)
        if other:
            total += k if k < other else other
    return total


def _ratio_ub(overlap: int, la: int, lb: int) -> float:
    return 200.0 * min(overlap, la, lb) / (la + lb) if la + lb else 0.0


def _partial_ub(overlap: int, la: int, lb: int) -> float:
    n = min(la, lb)
    ov = min(overlap, n)
    return 200.0 * ov / (n + ov) if n and ov else 0.0


def score_bound(fa: NameFeatures, fb: NameFeatures, ov: int | None = None, ov_ns: int | None = None) -> float:
    """An upper bound of ``weighted_ratio`` of the two names.  ``ov`` and
    ``ov_ns`` may be given as upper bounds of the character overlap of the
    names and of their non-space characters."""
    la, lb = fa.length, fb.length
    lo, hi = min(la, lb), max(la, lb)
    if lo == 0:
        return 0.0
    if ov is None:
        ov = _multiset_overlap(fa.chars, fb.chars)
    if ov_ns is None:
        ov_ns = _multiset_overlap(fa.chars_ns, fb.chars_ns)
    ratio_ub = _ratio_ub(ov, la, lb)
    sort_ov = ov_ns + max(min(fa.ntok, fb.ntok) - 1, 0)
    inter = fa.dtok & fb.dtok
    if hi < LENGTH_RATIO_PARTIAL * lo:
        tsort_ub = _ratio_ub(sort_ov, fa.len_sorted, fb.len_sorted)
        rest_a, rest_b = fa.dtok - inter, fb.dtok - inter
        if inter and (not rest_a or not rest_b):
            tset_ub = 100.0
        else:
            # I+A holds every distinct token of a, so its length is known.
            li = sum(map(len, inter)) + max(len(inter) - 1, 0)
            lia = fa.len_distinct
            lib = fb.len_distinct
            r_ia = 200.0 * li / (li + lia) if li else 0.0
            r_ib = 200.0 * li / (li + lib) if li else 0.0
            spaces = max(min(len(inter) + len(rest_a), len(inter) + len(rest_b)) - 1, 0)
            tset_ub = max(r_ia, r_ib, _ratio_ub(ov_ns + spaces, lia, lib))
        return max(ratio_ub, 0.95 * tsort_ub, 0.95 * tset_ub) + 1e-6
    scale = 0.9 if hi <= LENGTH_RATIO_LONG * lo else 0.6
    partial_ub = _partial_ub(ov, la, lb)
    if inter:
        ptok_ub = 100.0
    else:
        distinct_ov = ov_ns + max(min(len(fa.dtok), len(fb.dtok)) - 1, 0)
        ptok_ub = max(
            _partial_ub(sort_ov, fa.len_sorted, fb.len_sorted),
            _partial_ub(distinct_ov, fa.len_distinct, fb.len_distinct),
        )
    return max(ratio_ub, scale * partial_ub, 0.95 * scale * ptok_ub) + 1e-6


class _FeatureCache(dict):
    def __missing__(self, name: str) -> NameFeatures:
        value = NameFeatures(name)
        self[name] = value
        return value


def bound_pairs(left: pd.Series, right: pd.Series) -> pd.Series:
    """``score_bound`` over aligned Series (0 for a missing name)."""
    cache = _FeatureCache()
    out = [
        score_bound(cache[a], cache[b]) if a and b else 0.0 for a, b in zip(left.tolist(), right.tolist())
    ]
    return pd.Series(out, dtype="float64")


def name_bound(left: Column, right: Column) -> Column:
    """Column of an upper bound of the name score, from cheap features."""

    def bounder(a: pd.Series, b: pd.Series) -> pd.Series:
        return bound_pairs(a, b)

    return F.pandas_udf(bounder, T.DoubleType()).asNondeterministic()(left, right)
