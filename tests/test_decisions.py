import itertools
import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow import presets
from furrow.functions import probability as prob
from furrow.operators import decisions


def test_probability_examples(spark):
    df = spark.createDataFrame([(0.5, 0.3, 0.2, 0.6, 0.7)], "pl double, pm double, ph double, qm double, qh double")
    c = df.select(*prob.adjacent_pair_coupling("qm", "qh")).first()
    assert [round(x, 6) for x in c] == [0.3125, 0.140625, 0.546875]
    lm = df.select(*prob.low_medium_view(["pl", "pm", "ph"], "qm")).first()
    mh = df.select(*prob.medium_high_view(["pl", "pm", "ph"], "qh")).first()
    assert [round(x, 6) for x in lm] == [0.32, 0.48, 0.2]
    assert [round(x, 6) for x in mh] == [0.5, 0.15, 0.35]
    views = df.select(*[c.alias(f"lm{i}") for i, c in enumerate(prob.low_medium_view(["pl", "pm", "ph"], "qm"))],
                      *[c.alias(f"mh{i}") for i, c in enumerate(prob.medium_high_view(["pl", "pm", "ph"], "qh"))],
                      "pl", "pm", "ph")
    b = views.select(*prob.weighted_blend([["pl", "pm", "ph"], ["lm0", "lm1", "lm2"], ["mh0", "mh1", "mh2"]],
                                          [0.84, 0.10, 0.06])).first()
    assert [round(x, 6) for x in b] == [0.482, 0.309, 0.209]


def test_shift_and_argmax(spark):
    df = spark.createDataFrame([(0.482, 0.309, 0.209), (0.4, 0.4, 0.2)], "a double, b double, c double")
    rows = df.select(*decisions.shifted_probabilities(("a", "b", "c"), 0.0, 0.3),
                     prob.argmax_label(["a", "b", "c"]).alias("plain")).collect()
    assert [round(x, 6) for x in rows[0][:3]] == [0.370769, 0.237692, 0.391538]
    shifted = df.select(prob.argmax_label(prob.class_shift(["a", "b", "c"], [0, 0, 0.3])).alias("l")).collect()
    assert shifted[0]["l"] == "High"
    assert rows[1]["plain"] == "Low"


def _made_up_scores(n=400):
    # Made-up probability rows with a deterministic spread of labels.
    out = []
    for i in range(n):
        a, b, c = (i * 37 % 101) + 1, (i * 53 % 97) + 1, (i * 29 % 31) + 1
        s = a + b + c
        y = presets.LABELS[(i * 7 + i // 5) % 3]
        out.append((y, a / s, b / s, c / s, (i % 13) / 13, (i % 7) / 7))
    return out


def _ba(pairs):
    support, hits = {}, {}
    for y, p in pairs:
        support[y] = support.get(y, 0) + 1
        hits[y] = hits.get(y, 0) + (y == p)
    rec = [Fraction(hits[k], support[k]) for k in support]
    return sum(rec) / len(rec)


def _argmax(v):
    top = max(v)
    for lab, x in zip(presets.LABELS, v):
        if top - x <= 1e-12:
            return lab


def _norm(v):
    f = [max(x, 1e-9) for x in v]
    s = f[0] + f[1] + f[2]
    return [x / s for x in f]


def test_tune_class_shift_matches_brute_force(spark):
    data = _made_up_scores()
    df = spark.createDataFrame(data, "y string, p_low double, p_medium double, p_high double, qm double, qh double")
    got = decisions.tune_class_shift(df).first()
    coarse = [float(s) for s in presets.SHIFT_COARSE]

    def score(s):
        return _ba([(y, _argmax(_norm([a, b, c + s]))) for y, a, b, c, _, _ in data])

    best = max(range(len(coarse)), key=lambda k: (score(coarse[k]), -k))
    c = coarse[best]
    fine = [c + float(j) for j in presets.SHIFT_FINE_STEPS]
    fbest = max(range(len(fine)), key=lambda k: (score(fine[k]), -k))
    expect = fine[fbest] if score(fine[fbest]) > score(c) else c
    assert got["coarse_shift"] == pytest.approx(c)
    assert got["high_shift"] == pytest.approx(expect)
    assert got["balanced_accuracy"] == pytest.approx(float(max(score(c), score(fine[fbest]))))


def test_tune_ordinal_matches_brute_force(spark):
    data = _made_up_scores(300)
    df = spark.createDataFrame([(y, 1 - a, c) for y, a, b, c, _, _ in data], "y string, p_not_low double, p_high double")
    got = decisions.tune_ordinal_thresholds(df).first()

    def label(n, h, t1, t2):
        return "High" if n >= t1 and h >= t2 else ("Medium" if n >= t1 else "Low")

    def score(t1, t2):
        return _ba([(y, label(1 - a, c, t1, t2)) for y, a, b, c, _, _ in data])

    grid = list(itertools.product([float(x) for x in presets.ORDINAL_COARSE_NOT_LOW],
                                  [float(x) for x in presets.ORDINAL_COARSE_HIGH]))
    scores = [score(*g) for g in grid]
    k = max(range(len(grid)), key=lambda i: (scores[i], -i))
    assert got["balanced_accuracy"] >= float(scores[k]) - 1e-12
    if got["stage"] == "coarse":
        assert (got["t_not_low"], got["t_high"]) == pytest.approx(grid[k])


def test_tune_blend_weights_on_grid(spark):
    data = _made_up_scores(200)
    df = spark.createDataFrame(data, "y string, p_low double, p_medium double, p_high double, q_medium double, "
                                     "q_high double")
    scored = df.select("y", "p_low", "p_medium", "p_high", *decisions.specialist_view_columns())
    got = decisions.tune_blend_weights(scored).first()
    assert got["w_base"] + got["w_low_medium"] + got["w_medium_high"] == pytest.approx(1.0)
    assert got["w_low_medium"] >= 0 and got["w_medium_high"] >= 0
    assert got["w_low_medium"] + got["w_medium_high"] <= 0.2 + 1e-9
    # The coarse stage alone can never beat the chosen blend.
    plain = decisions.tune_class_shift(scored.withColumn("y", F.col("y"))).first()
    assert got["balanced_accuracy"] >= plain["balanced_accuracy"] - 1e-12


def _rule(a, b, c, s):
    """The decision rule in plain floats: argmax of norm(a, b, c + s) with the tie tolerance, or None."""
    if a is None or b is None or c is None:
        return None
    f = [x if math.isnan(x) else max(x, 1e-9) for x in (a, b, c + s)]
    total = f[0] + f[1] + f[2]
    q = [x / total for x in f]
    if any(math.isnan(x) for x in q):
        return None
    top = max(q)
    for lab, x in zip(presets.LABELS, q):
        if top - x <= 1e-12:
            return lab
    return None


def _odd_rows():
    # Made-up probabilities: random rows plus exact ties, ties inside and just outside the 1e-12 tolerance,
    # entries under the 1e-9 floor, negative entries, NULL, NaN, infinity and labels outside the classes.
    rng = random.Random(7)
    rows = []
    for _ in range(150):
        rows.append((rng.choice(presets.LABELS), rng.random(), rng.random(), rng.random() * 0.6))
    for x in (0.2, 0.3333333333333333, 0.45):
        rows += [("Low", x, x, x), ("Medium", x, x, x - 0.1), ("High", x, x + 3e-13, x - 0.02),
                 ("Medium", x, x + 5e-12, x), ("High", x + 2e-13, x, x - 0.5), ("Low", x, x + 1e-12, 0.0)]
    rows += [("High", 0.0, 0.0, 0.0), ("Low", 1e-12, 0.0, -0.3), ("Medium", -0.2, 0.4, 0.1),
             ("High", 0.3, 0.3, -1.0), ("Low", None, 0.2, 0.1), ("High", 0.2, float("nan"), 0.1),
             ("Medium", float("inf"), 0.2, 0.1), ("Other", 0.2, 0.3, 0.1), (None, 0.2, 0.3, 0.1)]
    # Rows whose High entry meets another entry exactly at a grid shift.
    for k in (-25, -3, 0, 7, 24):
        s = float(Fraction(k, 50))
        rows += [("High", 0.4, 0.1, 0.4 - s), ("Low", 0.1, 0.4, 0.4 - s)]
    return rows


def test_shift_counts_match_the_rule_everywhere(spark):
    rows = _odd_rows()
    df = spark.createDataFrame(rows, "y string, a double, b double, c double")
    coarse = list(presets.SHIFT_COARSE)
    fine = [Fraction(1, 10) + j for j in presets.SHIFT_FINE_STEPS]
    weights = [(Fraction(0), Fraction(0)), (Fraction(1, 10), Fraction(1, 25)), (Fraction(9, 50), Fraction(0))]

    def base_of(wl, wm):
        # A stand-in blend whose views are the rows' own entries reordered.
        return [(1 - wl - wm) * F.col("a") + wl * F.col("b") + wm * F.col("c"),
                (1 - wl - wm) * F.col("b") + wl * F.col("c") + wm * F.col("a"),
                (1 - wl - wm) * F.col("c") + wl * F.col("a") + wm * F.col("b")]

    def mix(w, a, b, c):
        if a is None or b is None or c is None:
            return None, None, None
        wl, wm = float(w[0]), float(w[1])
        wb = 1 - wl - wm
        return wb * a + wl * b + wm * c, wb * b + wl * c + wm * a, wb * c + wl * a + wm * b

    for shifts in (coarse, fine):
        groups = [(wl, wm, shifts) for wl, wm in weights]
        got = decisions._shift_counts(df, "y", groups, base_of, presets.LABELS)
        for g, w in enumerate(weights):
            for k, s in enumerate(shifts):
                expect = {}
                for lab in presets.LABELS:
                    members = [r for r in rows if r[0] == lab]
                    if members:
                        hits = sum(_rule(*mix(w, *r[1:]), float(s)) == lab for r in members)
                        expect[lab] = (len(members), hits)
                assert got[(g, k)] == expect, (g, k, float(s))


def test_hits_of_a_whole_batch_follow_the_rule():
    rows = [r for r in _odd_rows() if r[0] in presets.LABELS and None not in r]
    truth = np.array([presets.LABELS.index(r[0]) for r in rows])
    values = [np.array([r[i] for r in rows]) for i in (1, 2, 3)]
    with np.errstate(all="ignore"):
        steps = decisions._hit_steps(truth, values, (-25, 1, 50), 76)
    for k, hits in enumerate(steps.cumsum(axis=1)[:, :76].T):
        assert list(hits) == [sum(r[0] == lab == _rule(*r[1:], (k - 25) / 50) for r in rows) for lab in presets.LABELS]
