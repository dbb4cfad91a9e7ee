"""Name similarity of many pairs at once.

Scores are those of ``sitewatch.functions.similarity``.  A block of names holds
its characters and tokens as arrays.  One matrix product counts the characters
that every two names have in common and another their shared tokens, which
bounds all scores of two blocks.  Only pairs whose bound reaches what is asked
are scored, with the bit-parallel LCS running over all of them side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from sitewatch.functions.similarity import LENGTH_RATIO_LONG, LENGTH_RATIO_PARTIAL, weighted_ratio

#: Characters of a pattern, one bit each.  Longer names are scored one by one.
WORD_BITS = 64
#: Pairs that go through the LCS together (their state stays in the cache).
SIDE_BY_SIDE = 1 << 15
#: Cells of the bound matrix computed at once.
TILE_CELLS = 1 << 21
#: Bounds are computed in single precision.
SLACK = 1e-2
#: Scores of names that share a token and differ in length, by much and by very much.
SHARED, SHARED_LONG = 85.5, 57.0
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def _ones(n: np.ndarray) -> np.ndarray:
    """Words with the first ``n`` bits set."""
    return np.where(n >= WORD_BITS, _ALL, (np.uint64(1) << np.minimum(n, WORD_BITS - 1).astype(np.uint64)) - np.uint64(1))


def _points(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all texts, the text of each and its place there."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(texts)), lengths)
    return points, row, np.arange(len(points)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


class Names:
    """Distinct names and the strings that their scores compare: the name, its
    sorted tokens, and its sorted distinct tokens, each after a blank."""

    def __init__(self, names: list[str]):
        self.names = names
        tokens = [n.split() for n in names]
        self.tokens = [sorted(set(t)) for t in tokens]
        self.forms = [names, [" ".join(sorted(t)) for t in tokens], ["".join(" " + w for w in t) for t in self.tokens]]
        self.lengths = [np.fromiter(map(len, f), np.int64, len(names)) for f in self.forms]
        self.lengths[2] = np.maximum(self.lengths[2] - 1, 0)
        self.long = np.maximum(self.lengths[0], self.lengths[2] + 1) > WORD_BITS
        # Characters of the name and the blanks that join its tokens.
        self.all_chars = [n if len(n) == k else n + " " * len(t) for n, k, t in zip(names, self.lengths[1].tolist(), tokens)]

    @cached_property
    def token_places(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per distinct token: its name, and first and last place (exclusive)
        in the third form."""
        count = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))
        size = np.fromiter((len(w) + 1 for t in self.tokens for w in t), np.int64, int(count.sum()))
        row, end = np.repeat(np.arange(len(count)), count), np.cumsum(size)
        before = np.concatenate(([0], end))[np.cumsum(count) - count]
        return row, end - size - before[row], end - before[row]

    @cached_property
    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Name and hash of all distinct pairs of characters that stand side by
        side in a token."""
        points, row, _ = _points(self.forms[2])
        inside = (points[1:] != 0x20) & (points[:-1] != 0x20) & (row[1:] == row[:-1])
        pair = (points[:-1] * np.uint32(40503) + points[1:] * np.uint32(157)) & np.uint32(0xFFFF)
        both = np.unique((row[1:][inside] << 16) | pair[inside])
        return both >> 16, both & 0xFFFF

    def windows_bound(self, shorter: Names, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Upper bounds of what windows of names ``i`` add to their scores with
        the ``shorter`` names ``j``.  A character that only one side has breaks
        up two pairs of neighbours at most."""
        (own, pair), (row, other) = self.neighbours, shorter.neighbours
        gone = np.zeros(len(i))
        for name in np.unique(i):
            there = np.zeros(1 << 16, bool)
            there[pair[own == name]] = True
            missing = np.bincount(row[~there[other]], minlength=len(shorter.names))
            gone[i == name] = missing[j[i == name]]
        # Sorted or distinct tokens may be the longer string of the shorter name.
        alike = np.all([a[i] >= b[j] for a, b in zip(self.lengths, shorter.lengths)], axis=0)
        return np.where(alike, 90 * (1 - gone / (4 * np.maximum(shorter.lengths[0][j], 1))), 100)


class Patterns(Names):
    """Names that others are compared with."""

    def __init__(self, names: list[str]):
        super().__init__(names)
        points, row, _ = _points(self.all_chars)
        self.alphabet = np.unique(points)
        self.width = len(self.alphabet) + 1
        self.masks = []
        for form in self.forms:
            points, row, place = _points(form)
            mask = np.zeros(len(names) * self.width, np.uint64)
            short = place < WORD_BITS
            np.bitwise_or.at(mask, row[short] * self.width + self.codes(points[short]), np.uint64(1) << place[short].astype(np.uint64))
            self.masks.append(mask)
        self.vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for t in self.tokens for w in t))}
        self.unit_cells = self.char_units(self.all_chars)
        self.units = np.unique(self.unit_cells[1])

    def codes(self, points: np.ndarray) -> np.ndarray:
        """Numbers of the characters; 0 for one that no pattern has."""
        at = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1) if len(self.alphabet) else np.zeros(len(points), np.int64)
        return np.where(self.alphabet[at] == points, at + 1, 0) if len(self.alphabet) else at

    def char_units(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Text and unit of every character: its first ``a`` is one unit, its
        second ``a`` another, so common units count common characters."""
        points, row, _ = _points(texts)
        code = self.codes(points)
        row, code = row[code > 0], code[code > 0]
        order = np.argsort(row * self.width + code, kind="stable")
        row, code = row[order], code[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
        start = np.flatnonzero(new)
        return row, code * (1 << 20) + np.arange(len(row)) - np.repeat(start, np.diff(np.append(start, len(row))))

    def unit_matrix(self, n: int, cells: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        row, unit = cells
        matrix = np.zeros((n, len(self.units) + 1), np.float32)
        at = np.searchsorted(self.units, unit)
        known = at < len(self.units)
        known[known] = self.units[at[known]] == unit[known]
        matrix[row[known], at[known]] = 1
        return matrix


class Comparison:
    """The scores of ``left`` names with ``right`` ones."""

    def __init__(self, left: Patterns, right: Names):
        self.left, self.right = left, right
        self.texts = []
        for form in right.forms:
            points, row, place = _points(form)
            text = np.zeros((WORD_BITS, len(right.names)), np.int64)
            short = place < WORD_BITS
            text[place[short], row[short]] = left.codes(points[short])
            self.texts.append(text)
        self.left_words = self._words(left)
        self.right_words = self._words(right)

    def _words(self, names: Names) -> tuple[np.ndarray, np.ndarray]:
        """Per name its tokens that the patterns have (-1: none) and their bits."""
        row, first, last = names.token_places
        word = self._known_words(names)
        inside = (word >= 0) & (last <= WORD_BITS)
        row, first, last, word = row[inside], first[inside], last[inside], word[inside]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        most = int(place.max(initial=-1)) + 1
        words, bits = np.full((most, len(names.names)), -1), np.zeros((most, len(names.names)), np.uint64)
        words[place, row] = word
        bits[place, row] = _ones(last) ^ _ones(first)
        return words, bits

    def _known_words(self, names: Names) -> np.ndarray:
        """Numbers of all tokens of ``names``; -1 for one that no pattern has."""
        vocabulary = self.left.vocabulary
        return np.fromiter((vocabulary.get(w, -1) for t in names.tokens for w in t), np.int64, len(names.token_places[0]))

    def token_matrices(self) -> tuple[np.ndarray, np.ndarray]:
        """Which names hold which of the tokens that both sides have.  The left
        ones are weighted so that a product less 1 is the length of the shared
        tokens joined by blanks, -1 if there are none."""
        both = {w for t in self.right.tokens for w in t if w in self.left.vocabulary}
        column = {w: k for k, w in enumerate(both)}
        matrices = []
        for names, weight in ((self.left, lambda w: len(w) + 1), (self.right, lambda w: 1)):
            matrix = np.zeros((len(names.names), len(column)), np.float32)
            cells = [(row, column[w], weight(w)) for row, t in enumerate(names.tokens) for w in t if w in column]
            if cells:
                rows, columns, weights = np.array(cells).T
                matrix[rows, columns] = weights
            matrices.append(matrix)
        return matrices[0], matrices[1]

    def bounds(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Upper bounds of all scores, some rows (left names) at a time."""
        left, right = self.left, self.right
        there = left.unit_matrix(len(right.names), left.char_units(right.all_chars))
        here = left.unit_matrix(len(left.names), left.unit_cells)
        # The shortest string that stands for a name; of a blank one, itself.
        (la_, da_), (lb, db) = (
            (x.lengths[0].astype(np.float32), np.where(x.lengths[2] > 0, x.lengths[2], x.lengths[0]).astype(np.float32))
            for x in (left, right)
        )
        own_tokens, tokens = self.token_matrices()
        step = max(1, TILE_CELLS // max(1, len(right.names)))
        for a in range(0, len(left.names), step):
            rows = slice(a, min(a + step, len(left.names)))
            la, da = la_[rows, None], da_[rows, None]
            common = here[rows] @ there.T
            shared = own_tokens[rows] @ tokens.T - 1
            least = np.minimum(da, db)
            common_most = np.minimum(common, least)
            ratio = common * np.maximum(200 / np.maximum(la + lb, 1), 190 / np.maximum(da + db, 1))
            token = np.maximum(shared, 0)
            near = np.maximum(ratio, 190 * token / np.maximum(token + least, 1))
            far = np.maximum(180 * common_most / np.maximum(least + common_most, 1), 85.5 * (shared >= 0))
            lo, hi = np.minimum(la, lb), np.maximum(la, lb)
            far = np.where(hi <= LENGTH_RATIO_LONG * lo, far, far / 1.5)
            bound = np.where(hi < LENGTH_RATIO_PARTIAL * lo, near, np.maximum(far, ratio))
            yield rows, np.where(lo > 0, bound, -1)

    def lcs(self, form: int, i: np.ndarray, j: np.ndarray, keep=None) -> np.ndarray:
        masks, text, width = self.left.masks[form], self.texts[form], self.left.width
        longest = self.right.lengths[form] + (form == 2)
        out = np.empty(len(i), np.int64)
        for a in range(0, len(i), SIDE_BY_SIDE):
            part = slice(a, a + SIDE_BY_SIDE)
            at, other = i[part] * width, j[part]
            v = np.full(len(at), _ALL)
            for t in range(min(WORD_BITS, int(longest[other].max(initial=0)))):
                m = masks[at + text[t][other]]
                if keep is not None:
                    m = m & keep[0][part] & (np.uint64(0) - ((keep[1][part] >> np.uint64(t)) & np.uint64(1)))
                u = v & m
                v = (v + u) | (v - u)
            out[part] = np.bitwise_count(~v)
        return out

    def rest_lcs(self, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length of the shared tokens (-1: none) and the LCS of the others."""
        (words, bits), (other_words, other_bits) = self.left_words, self.right_words
        gone, other_gone = np.zeros(len(i), np.uint64), np.zeros(len(i), np.uint64)
        there = [w[j] for w in other_words]
        for k in range(len(words)):
            word = words[k][i]
            for o, other in enumerate(there):
                same = np.flatnonzero((word == other) & (word >= 0))
                gone[same] |= bits[k][i[same]]
                other_gone[same] |= other_bits[o][j[same]]
        return np.bitwise_count(gone).astype(np.int64) - 1, self.lcs(2, i, j, (~gone, ~other_gone))

    def partial(self, form: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The ``partial`` scores: all windows of the longer strings are
        compared with the shorter ones side by side."""
        best, step = np.zeros(len(i)), SIDE_BY_SIDE // (2 * WORD_BITS)
        for a in range(0, len(i), step):
            best[a : a + step] = self._windows(form, i[a : a + step], j[a : a + step])
        return best

    def _windows(self, form: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        la, lb, blank = self.left.lengths[form][i], self.right.lengths[form][j], int(form == 2)
        windows, best = np.maximum(la + lb - 1, 0), np.zeros(len(i))
        pair = np.repeat(np.arange(len(i)), windows)
        end = np.arange(len(pair)) - np.repeat(np.cumsum(windows) - windows, windows) + 1
        n, m = np.minimum(la, lb)[pair], np.maximum(la, lb)[pair]
        first, last = np.minimum(np.maximum(end - n, 0), m), np.minimum(end, m)
        whole, window = _ones(n + blank) ^ _ones(np.full(len(n), blank)), _ones(last + blank) ^ _ones(first + blank)
        # Of equally long strings either may give the windows.
        for left_slides in (la >= lb, la > lb) if (la == lb).any() else (la > lb,):
            slides = left_slides[pair]
            common = self.lcs(form, i[pair], j[pair], (np.where(slides, window, whole), np.where(slides, whole, window)))
            np.maximum.at(best, pair, 200.0 * common / np.maximum(n + last - first, 1))
        return best

    def scores(self, i: np.ndarray, j: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """Scores of the pairs, rounded to six places; exact where at least the
        pair's floor, otherwise some value below it."""
        left, right = self.left, self.right
        (la, sa, da), (lb, sb, db) = ([x[i] for x in left.lengths], [x[j] for x in right.lengths])
        lo, hi = np.minimum(la, lb), np.maximum(la, lb)
        plain = ~(left.long[i] | right.long[j]) & (lo > 0)
        score, single = np.zeros(len(i)), (lo > 0) & ~plain
        near = np.flatnonzero(plain & (hi < LENGTH_RATIO_PARTIAL * lo))
        if len(near):
            a, b = i[near], j[near]
            base = 200.0 * self.lcs(0, a, b) / (la + lb)[near]
            ordered = 200.0 * self.lcs(1, a, b) / np.maximum((sa + sb)[near], 1)
            inter, rest = self.rest_lcs(a, b)
            da_, db_, held = da[near], db[near], np.maximum(inter, 0)
            union = 200.0 * np.where(da_ + db_ > 0, inter + rest, 0) / np.maximum(da_ + db_, 1)
            for d in (da_, db_):
                union = np.maximum(union, 200.0 * held / np.maximum(held + d, 1))
            score[near] = np.maximum(base, np.maximum(0.95 * ordered, 0.95 * union))
        far = np.flatnonzero(plain & (hi >= LENGTH_RATIO_PARTIAL * lo))
        if len(far):
            a, b = i[far], j[far]
            scale = np.where(hi[far] <= LENGTH_RATIO_LONG * lo[far], 0.9, 0.6)
            base = 200.0 * self.lcs(0, a, b) / (la + lb)[far]
            (words, _), (other_words, _) = self.left_words, self.right_words
            shares = np.zeros(len(far), bool)
            for k in range(len(words)):
                word = words[k][a]
                for other in other_words:
                    shares |= (word == other[b]) & (word >= 0)
            known = np.where(shares, np.maximum(base, 100.0 * (0.95 * scale)), base)
            for form, weight in enumerate((scale, 0.95 * scale, 0.95 * scale)):
                # A window has no more in common with the shorter string than the longer string has.
                open_ = np.flatnonzero(~shares) if form else np.arange(len(far))
                x, y = a[open_], b[open_]
                shorter = np.minimum(left.lengths[form][x], right.lengths[form][y])
                common = self.lcs(form, x, y) - (form == 2)
                most = weight[open_] * 200.0 * common / np.maximum(shorter + common, 1)
                better = (most > known[open_]) & (most >= floors[far[open_]] - 1e-6)
                open_, x, y = open_[better], x[better], y[better]
                known[open_] = np.maximum(known[open_], weight[open_] * self.partial(form, x, y))
            score[far] = known
        for at in np.flatnonzero(single).tolist():
            score[at] = weighted_ratio(left.names[i[at]], right.names[j[at]], max(float(floors[at]), 0.0))
        values, which = np.unique(score, return_inverse=True)
        return np.array([round(x, 6) for x in values.tolist()])[which] if len(values) else score

    def reaching(self, floors: np.ndarray, best: int = 0) -> tuple[np.ndarray, ...]:
        """Pairs (left, right, score) that reach the floor of their left name.
        With ``best``, floors rise to the score of as many good candidates, so
        that only pairs at least as good as the ``best``-th are sure to be
        there; the floors then reached come last."""
        found, floors = [], floors.astype(np.float64).copy()
        for rows, bound in self.bounds():
            n = len(bound)
            if 0 < best <= bound.shape[1] and n:
                top = np.argpartition(-bound, best - 1, axis=1)[:, :best]
                i, j = np.repeat(np.arange(n), best) + rows.start, top.ravel()
                tried = self.scores(i, j, np.repeat(floors[rows], best)).reshape(n, best)
                floors[rows] = np.maximum(floors[rows], tried.min(axis=1))
            i, j = np.nonzero(bound >= (floors[rows, None] - SLACK).astype(np.float32))
            i += rows.start
            score = self.scores(i, j, floors[i])
            if best == 1:
                np.maximum.at(floors, i, score)
            kept = score >= floors[i]
            found.append((i[kept], j[kept], score[kept]))
        found = found or [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        return *(np.concatenate(c) for c in zip(*found)), floors

    def nearest(self, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each left name the right one that scores highest, of equals the
        first, and its score; -1 where none reaches the floor."""
        left, right = self.left, self.right
        nearest, highest = np.full(len(floors), -1), floors.astype(np.float64).copy()
        if not len(right.names) or not len(floors):
            return nearest, highest

        def improve(i: np.ndarray, j: np.ndarray, score: np.ndarray) -> None:
            order = np.lexsort((j, -score, i))
            i, at = np.unique(i[order], return_index=True)
            j, score = j[order][at], score[order][at]
            better = (score > highest[i]) | ((score == highest[i]) & ((nearest[i] < 0) | (j < nearest[i])))
            nearest[i[better]], highest[i[better]] = j[better], score[better]

        if floors.min() <= SHARED_LONG:
            improve(*self.reaching(floors, 1)[:3])
            return nearest, highest
        # Most names share a token with a much longer or shorter one, which needs no LCS.
        first = self.first_sharing()
        sharing = np.flatnonzero(first >= 0)
        improve(sharing, first[sharing], np.full(len(sharing), SHARED))
        there = left.unit_matrix(len(right.names), left.char_units(right.all_chars)).T
        here = left.unit_matrix(len(left.names), left.unit_cells)
        da, db = (np.where(x.lengths[2] > 0, x.lengths[2], x.lengths[0]).astype(np.float32) for x in (left, right))
        step = max(1, TILE_CELLS // len(right.names))
        for a in range(0, len(floors), step):
            rows = np.arange(a, min(a + step, len(floors)))
            common = here[rows] @ there
            likely = (common - db / 2).argmax(axis=1)
            improve(rows, likely, self.scores(rows, likely, highest[rows]))
            floor = highest[rows] - SLACK
            # No score is reached with fewer common characters than this share of the shorter name.
            share = (floor / np.maximum(190 - floor, 100)).astype(np.float32)
            i, j = np.nonzero(common >= np.minimum((share * da[rows])[:, None], share[:, None] * db))
            common, i = common[i, j], i + a
            open_ = self.may_reach(i, j, common, highest[i] - SLACK)
            i, j = i[open_], j[open_]
            improve(i, j, self.scores(i, j, highest[i]))
        return nearest, highest

    def first_sharing(self) -> np.ndarray:
        """For each left name the first right one that has a token of it and
        is so much longer or shorter that this makes the score ``SHARED``."""
        left, right = self.left, self.right
        lengths, column = np.unique(right.lengths[0], return_inverse=True)
        none = len(right.names)
        table = np.full((len(left.vocabulary) + 1, len(lengths)), none)
        row, word = right.token_places[0], self._known_words(right)
        np.minimum.at(table, (word, column[row]), row)
        table[-1] = none  # tokens that no pattern has
        first, row, word = np.full(len(left.names), none), left.token_places[0], self._known_words(left)
        for length in np.unique(left.lengths[0]):
            lo, hi = np.minimum(lengths, length), np.maximum(lengths, length)
            far = (hi >= LENGTH_RATIO_PARTIAL * lo) & (hi <= LENGTH_RATIO_LONG * lo)
            own = left.lengths[0][row] == length
            np.minimum.at(first, row[own], table[:, far].min(axis=1, initial=none)[word[own]])
        return np.where(first < none, first, -1)

    def may_reach(self, i: np.ndarray, j: np.ndarray, common: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """Which pairs with so many common characters may score their floor,
        leaving aside what ``first_sharing`` finds."""
        left, right = self.left, self.right
        (la, da), (lb, db) = ((x.lengths[0][k], np.where(x.lengths[2] > 0, x.lengths[2], x.lengths[0])[k]) for x, k in ((left, i), (right, j)))
        lo, hi, least = np.minimum(la, lb), np.maximum(la, lb), np.minimum(da, db)
        far, most = hi >= LENGTH_RATIO_PARTIAL * lo, np.minimum(common, least)
        reach = common * np.maximum(200 / np.maximum(la + lb, 1), 190 / np.maximum(da + db, 1)) >= floors
        reach |= far & (180 * most / np.maximum(least + most, 1) >= floors)
        # A name all but contained in another of like length.
        rest = np.flatnonzero(~reach & ~far)
        shared = self.shared_length(i[rest], j[rest])
        reach[rest] = 190 * shared / np.maximum(shared + least[rest], 1) >= floors[rest]
        single = np.flatnonzero(reach & far & (left.long[i] | right.long[j]))
        for longer, shorter, k, s in ((left, right, i, j), (right, left, j, i)):
            at = single[longer.lengths[0][k[single]] > shorter.lengths[0][s[single]]]
            reach[at] = longer.windows_bound(shorter, k[at], s[at]) >= floors[at]
        return reach & (lo > 0)

    def shared_length(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the shared tokens joined by blanks, or more for long names."""
        (words, bits), (other_words, _) = self.left_words, self.right_words
        total = np.zeros(len(i), np.int64)
        for word, bit in zip(words, bits):
            word, size = word[i], np.bitwise_count(bit).astype(np.int64)[i]
            for other in other_words:
                total += size * ((word == other[j]) & (word >= 0))
        long = self.left.long[i] | self.right.long[j]
        return np.where(long, np.minimum(self.left.lengths[2][i], self.right.lengths[2][j]), np.maximum(total - 1, 0))
