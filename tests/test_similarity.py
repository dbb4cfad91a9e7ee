import random

from hypothesis import given, settings
from hypothesis import strategies as st

from sitewatch.functions import similarity as S


def lcs_table(a, b):
    dp = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, ca in enumerate(a):
        for j, cb in enumerate(b):
            dp[i + 1][j + 1] = dp[i][j] + 1 if ca == cb else max(dp[i][j + 1], dp[i + 1][j])
    return dp[-1][-1]


def ratio_naive(a, b):
    return 200.0 * lcs_table(a, b) / (len(a) + len(b)) if (a or b) else 0.0


def partial_naive(a, b):
    def one_way(s, t):
        n, m = len(s), len(t)
        windows = [t[i : i + n] for i in range(m - n + 1)]
        windows += [t[:k] for k in range(1, n)] + [t[m - k :] for k in range(1, n)]
        return max(ratio_naive(s, w) for w in windows)

    if len(a) == len(b):
        return max(one_way(a, b), one_way(b, a))
    return one_way(a, b) if len(a) < len(b) else one_way(b, a)


def weighted_ratio_naive(a, b):
    """The weighted score written directly from its definition."""
    if not a or not b:
        return 0.0
    ta, tb = a.split(), b.split()
    r = max(len(a), len(b)) / min(len(a), len(b))
    base = ratio_naive(a, b)
    tsort = ratio_naive(" ".join(sorted(ta)), " ".join(sorted(tb)))
    sa, sb = set(ta), set(tb)
    inter = " ".join(sorted(sa & sb))
    ra, rb = " ".join(sorted(sa - sb)), " ".join(sorted(sb - sa))
    ia = " ".join(x for x in (inter, ra) if x)
    ib = " ".join(x for x in (inter, rb) if x)
    if (sa & sb) and (not sa - sb or not sb - sa):
        tset = 100.0
    else:
        tset = max(ratio_naive(inter, ia), ratio_naive(inter, ib), ratio_naive(ia, ib))
    if sa & sb:
        ptok = 100.0
    else:
        ptok = max(
            partial_naive(" ".join(sorted(ta)), " ".join(sorted(tb))),
            partial_naive(" ".join(sorted(sa)), " ".join(sorted(sb))),
        )
    if r < 1.5:
        return max(base, 0.95 * tsort, 0.95 * tset)
    scale = 0.9 if r <= 8 else 0.6
    return max(base, scale * partial_naive(a, b), scale * 0.95 * ptok)


def test_hand_checked_scores():
    assert S.weighted_ratio("Boreal Nordic Manufacturing", "Boreal Nordic Manufacturing AB") == 95.0
    assert S.weighted_ratio("Acme GmbH", "Rhein Arzneimittel GmbH") == 85.5
    assert S.weighted_ratio("Acme GmbH", "Isar Biotech Werke GmbH") == 85.5
    assert S.weighted_ratio("LIFFEY STERILE SOLUTIONS LTD", "Liffey Sterile Solutions Ltd") == 25.0
    assert S.weighted_ratio("", "x") == 0.0
    assert S.weighted_ratio(None, "x") == 0.0


names = st.text(alphabet="abcAB .-", min_size=0, max_size=24)


@settings(max_examples=400, deadline=None)
@given(names, names)
def test_scorer_equals_definition(a, b):
    assert abs(S.weighted_ratio(a, b) - weighted_ratio_naive(a, b)) < 1e-9


@settings(max_examples=400, deadline=None)
@given(names, names)
def test_cutoff_is_exact_above_it(a, b):
    full = S.weighted_ratio(a, b)
    cut = S.weighted_ratio(a, b, 85.0)
    if full >= 85.0:
        assert abs(full - cut) < 1e-9
    else:
        assert cut < 85.0


def test_lcs_and_partial_random():
    rng = random.Random(7)
    for _ in range(500):
        a = "".join(rng.choice("abcd e") for _ in range(rng.randint(1, 20)))
        b = "".join(rng.choice("abcd e") for _ in range(rng.randint(1, 20)))
        assert S.lcs(a, b) == lcs_table(a, b)
        assert abs(S.partial_ratio(a, b) - partial_naive(a, b)) < 1e-9


def test_long_names_over_one_word():
    a = "Z" * 70 + " Pharma"
    b = "Z" * 69 + "Y Pharma GmbH"
    assert abs(S.weighted_ratio(a, b) - weighted_ratio_naive(a, b)) < 1e-9


@settings(max_examples=400, deadline=None)
@given(names, names)
def test_bound_never_underestimates(a, b):
    if a and b:
        assert S.score_bound(S.NameFeatures(a), S.NameFeatures(b)) >= S.weighted_ratio(a, b) - 1e-9


def test_per_row_cutoff_is_exact_above_it():
    import pandas as pd

    left = pd.Series(["Acme GmbH", "Boreal Nordic Manufacturing", "x"])
    right = pd.Series(["Rhein Arzneimittel GmbH", "Boreal Nordic Manufacturing AB", "y"])
    out = S.score_pairs_at_least(left, right, pd.Series([80.0, 99.0, 50.0])).tolist()
    assert out[0] == 85.5
    assert out[1] < 99.0
    assert out[2] < 50.0
