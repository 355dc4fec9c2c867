"""Decision rules over class probabilities and the searches that tune them.

Every search maximises balanced accuracy over a fixed grid of candidates
(the grid does not grow with the data), without pairing each row with each
candidate.  For a High-class shift s, the rule's label of one row changes at
no more than four points along the grid, found from closed forms and checked
against the rule itself; a row therefore contributes a few +1/-1 events per
weight pair, and summing events per (candidate group, class, grid index)
gives every candidate's hits by a running sum.  The ordinal search reduces
each row to the grid cell its two probabilities fall into and scores the
candidates from cumulative sums over the cell counts.  Only those bounded
tables reach the driver, where candidates are compared as exact fractions,
ties going to the earlier candidate and coarse stages beating fine ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import presets
from furrow.operators.features import ordered_code
from furrow.session import compiled_stage_limit
from furrow.functions.probability import (
    argmax_label,
    class_shift,
    low_medium_view,
    medium_high_view,
    normalize,
    ordinal_label,
)

P_COLS = ("p_low", "p_medium", "p_high")


def _score(counts: dict[int, dict[str, tuple[int, int]]], cand: int, labels: Sequence[str]) -> Fraction:
    """Exact balanced accuracy of one candidate from its (support, hits) per class."""
    per = counts.get(cand, {})
    recalls = [Fraction(h, s) for lab in labels for (s, h) in [per.get(lab, (0, 0))] if s > 0]
    return sum(recalls, Fraction(0)) / len(recalls) if recalls else Fraction(0)


def _best(candidates: Sequence[int], counts, labels) -> tuple[int, Fraction]:
    best, best_score = None, None
    for c in candidates:
        s = _score(counts, c, labels)
        if best_score is None or s > best_score:
            best, best_score = c, s
    return best, best_score


def shifted_label(p: Sequence, shift, labels: Sequence[str] = presets.LABELS):
    """Argmax label of norm(pL, pM, pH + shift)."""
    return argmax_label(normalize([p[0], p[1], F.col(p[2]) + shift if isinstance(p[2], str) else p[2] + shift]),
                        labels)


def _index_estimate(threshold: np.ndarray, start: float, step: float, n: int, first_at_or_above: bool) -> np.ndarray:
    """Grid index of ``threshold`` on the arithmetic grid start + i * step, clamped to 0..n."""
    place = np.clip((threshold - start) / step, -1.0, n + 1.0)
    return np.clip(np.ceil(place) if first_at_or_above else np.floor(place) + 1, 0, n)


def _switches(a: np.ndarray, b: np.ndarray, c: np.ndarray, grid: tuple[int, int, int], n: int) -> list[np.ndarray]:
    """Where each comparison of the rule switches along the grid, for rows of finite values: kA, kB, kC, kD.

    With q = norm(a, b, c + s), q_High rises and q_Low, q_Medium fall as s grows, so each comparison switches once:
    Low is predicted on [kA, kB) and Medium, where Low is not, on [kC, kD); High elsewhere.  The closed-form index is
    off by at most one (rounding only matters within ~1e-15 of a grid point, and grid points are at least 1/500
    apart); the comparison itself, made on both sides of it, makes the index exact for the rule as computed in
    floating point.
    """
    tol, floor, (m0, dm, den) = presets.TIE_TOLERANCE, presets.PROBABILITY_FLOOR, grid
    a, b = np.maximum(a, floor), np.maximum(b, floor)
    both = a + b

    # Only x = max(c + s, floor) moves with s, and each comparison switches where x crosses a closed form:
    #   q_j - q_i <= tol with j, i in {Low, Medium}:  x >= (q_j's entry - q_i's entry) / tol - a - b
    #   q_High - q_i <= tol:                          x <= (q_i's entry + tol (a + b)) / (1 - tol)
    def rising(own, other):
        diff = other - own
        x = diff / tol - a - b
        estimate = np.where((diff <= 0) | (x <= floor), 0, _index_estimate(x - c, m0 / den, dm / den, n, True))
        return exact(estimate, lambda total, high: other / total - own / total <= tol)

    def falling(own):
        x = (own + tol * both) / (1 - tol)
        estimate = np.where(x < floor, 0, _index_estimate(x - c, m0 / den, dm / den, n, False))
        return exact(estimate, lambda total, high: high / total - own / total > tol)

    def exact(k, holds):
        def at(place):
            high = np.maximum(c + (m0 + place * dm) / den, floor)
            return holds(both + high, high)

        return (k + np.where((k > 0) & at(k - 1), -1, (k < n) & ~at(k))).astype(np.int64)

    return [rising(a, b), falling(a), rising(b, a), falling(b)]


def _hit_steps(truth: np.ndarray, values: Sequence[np.ndarray], grid: tuple[int, int, int], n: int) -> np.ndarray:
    """For each class ``n`` + 1 steps whose running sum is the number of hits at each of the grid's shifts.

    The grid is given in whole numbers: shift k is (m0 + k dm) / den, which division rounds to exactly the double
    nearest the grid's fraction.  A row's hits are at most three intervals of the grid.  Rows with a value that is not
    a finite number of moderate size apply the rule at every grid point instead; a missing value never hits.
    """
    steps = np.zeros((3, n + 1), np.int64)
    regular = np.all([np.abs(v) < 1e150 for v in values], axis=0)
    for row in np.flatnonzero(~regular & ~np.isnan(values).any(axis=0)):
        a, b, c = (v[row] for v in values)
        f = np.stack([np.full(n, a), np.full(n, b), c + (grid[0] + np.arange(n) * grid[1]) / grid[2]])
        f = np.maximum(f, presets.PROBABILITY_FLOOR)
        q = f / f.sum(axis=0)
        near = q.max(axis=0) - q <= presets.TIE_TOLERANCE
        hit = near[truth[row]] & ~near[: truth[row]].any(axis=0)
        steps[truth[row]] += np.diff(hit.astype(int), prepend=0, append=0)
    if not regular.all():
        truth, values = truth[regular], [v[regular] for v in values]
    ka, kb, kc, kd = _switches(*values, grid, n)

    def add(to, start, end, sign):
        """Count for the classes ``to``, by ``sign``, the rows whose interval from ``start`` to ``end`` isn't empty."""
        filled = start < end
        for k, d in ((start, 1), (end, -1)):
            found = np.bincount(truth[filled] * (n + 1) + k[filled], minlength=steps.size).reshape(steps.shape)
            for label, s in zip(to, sign):
                steps[label] += d * s * found[label]

    add((0, 2), ka, kb, (1, -1))
    add((1, 2), kc, kd, (1, -1))
    add((1, 2), np.maximum(ka, kc), np.minimum(kb, kd), (-1, 1))
    everywhere = np.count_nonzero(truth == 2)
    steps[2, 0] += everywhere
    steps[2, n] -= everywhere
    return steps


def _integer_grid(shifts: Sequence[Fraction]) -> tuple[int, int, int]:
    """(m0, dm, den) with shifts[k] == (m0 + k dm) / den; the grid must be arithmetic."""
    den = 1
    for x in shifts:
        den = den * Fraction(x).denominator // math.gcd(den, Fraction(x).denominator)
    m = [int(Fraction(x) * den) for x in shifts]
    dm = m[1] - m[0] if len(m) > 1 else 1
    if any(b - a != dm for a, b in zip(m, m[1:])):
        raise ValueError("shift grids must be evenly spaced")
    return m[0], dm, den


def _shift_counts(rows: DataFrame, truth: str, groups: Sequence[tuple], base_of, labels: Sequence[str]):
    """Per (group, shift index): {class: (rows, hits)} for every group's shift grid.

    ``groups`` holds (w_lm, w_mh, shifts) with equally long arithmetic shift
    grids; ``base_of(w_lm, w_mh)`` gives the three pre-shift columns.  Each
    task counts the hits of its rows over whole batches; only its counts,
    bounded by the grid sizes, are shuffled and reach the driver.
    """
    n = len(groups[0][2])
    grids = [_integer_grid(shifts) for _, _, shifts in groups]
    values = [v.cast("double") for wl, wm, _ in groups for v in base_of(float(wl), float(wm))]
    scored = rows.select(ordered_code(truth, labels).alias("_t"), F.array(*values).alias("_v")).where("_t is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = np.zeros((len(groups), 3, n + 1), np.int64)
        with np.errstate(all="ignore"):
            for batch in batches:
                t, v = (batch.column(0), batch.column(1).flatten())
                by_group = v.to_numpy(zero_copy_only=False).reshape(len(t), len(groups), 3).transpose(1, 2, 0).copy()
                for g, grid in enumerate(grids):
                    steps[g] += _hit_steps(t.to_numpy(), by_group[g], grid, n)
        places = np.flatnonzero(steps)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(steps.ravel()[places])], ["place", "d"])

    with compiled_stage_limit(rows.sparkSession):
        sums = scored.mapInArrow(count, "place long, d long").groupBy("place").agg(F.sum("d").alias("d")).collect()
    support = {r["_t"]: r["n"] for r in rows.groupBy(F.col(truth).alias("_t")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    delta: dict[tuple[int, str], list[int]] = {}
    for r in sums:
        line, k = divmod(r["place"], n + 1)
        delta.setdefault((line // 3, labels[line % 3]), [0] * (n + 1))[k] += int(r["d"])
    out: dict[tuple[int, int], dict[str, tuple[int, int]]] = {}
    for g in range(len(groups)):
        for lab in labels:
            if lab not in support:
                continue
            run = 0
            d = delta.get((g, lab), [0] * (n + 1))
            for k in range(n):
                run += d[k]
                out.setdefault((g, k), {})[lab] = (int(support[lab]), run)
    return out


def _best_shift(counts, g: int, shifts: Sequence[Fraction], labels) -> tuple[Fraction, Fraction]:
    """(score, shift) of the best shift of group ``g``, ties to the earlier shift."""
    best = None
    for k, sh in enumerate(shifts):
        sc = _score({0: counts.get((g, k), {})}, 0, labels)
        if best is None or sc > best[0]:
            best = (sc, sh)
    return best


def _shift_searches(rows: DataFrame, truth: str, pairs: Sequence[tuple[Fraction, Fraction]], base_of,
                    labels: Sequence[str]) -> list[tuple[Fraction, Fraction, str, Fraction]]:
    """Coarse-then-fine High-shift search for each weight pair: [(score, shift, stage, coarse shift)]."""
    coarse = list(presets.SHIFT_COARSE)
    counts = _shift_counts(rows, truth, [(a, b, coarse) for a, b in pairs], base_of, labels)
    best_coarse = [_best_shift(counts, g, coarse, labels) for g in range(len(pairs))]
    fine = [[c + j for j in presets.SHIFT_FINE_STEPS] for _, c in best_coarse]
    fcounts = _shift_counts(rows, truth, [(a, b, f) for (a, b), f in zip(pairs, fine)], base_of, labels)
    out = []
    for g in range(len(pairs)):
        cscore, c = best_coarse[g]
        fscore, f = _best_shift(fcounts, g, fine[g], labels)
        out.append((fscore, f, "fine", c) if fscore > cscore else (cscore, c, "coarse", c))
    return out


def tune_class_shift(
    scored: DataFrame,
    truth: str = "y",
    p: Sequence[str] = P_COLS,
    labels: Sequence[str] = presets.LABELS,
) -> DataFrame:
    """Coarse-then-fine search of the High offset: one row of coarse_shift, high_shift, stage, balanced_accuracy."""
    spark = scored.sparkSession
    rows = scored.select(F.col(truth), *[F.col(c) for c in p]).persist(StorageLevel.MEMORY_AND_DISK)
    [(score, chosen, stage, c)] = _shift_searches(
        rows, truth, [(Fraction(0), Fraction(0))], lambda wl, wm: [F.col(x) for x in p], labels)
    rows.unpersist()
    return spark.createDataFrame(
        [(float(c), float(chosen), stage, float(score))],
        "coarse_shift double, high_shift double, stage string, balanced_accuracy double")


def _blend_columns(w_lm, w_mh, p: Sequence[str], lm: Sequence[str], mh: Sequence[str]):
    w_base = 1 - w_lm - w_mh
    return [w_base * F.col(p[k]) + w_lm * F.col(lm[k]) + w_mh * F.col(mh[k]) for k in range(3)]


def tune_blend_weights(
    scored: DataFrame,
    truth: str = "y",
    p: Sequence[str] = P_COLS,
    lm: Sequence[str] = ("lm_low", "lm_medium", "lm_high"),
    mh: Sequence[str] = ("mh_low", "mh_medium", "mh_high"),
    labels: Sequence[str] = presets.LABELS,
) -> DataFrame:
    """Search the two specialist weights, each pair with a full shift search; one row of the best blend."""
    spark = scored.sparkSession
    rows = scored.select(F.col(truth), *[F.col(c) for c in (*p, *lm, *mh)]).persist(StorageLevel.MEMORY_AND_DISK)

    def base_of(w_lm, w_mh):
        return _blend_columns(w_lm, w_mh, p, lm, mh)

    coarse_pairs = list(presets.BLEND_COARSE)
    coarse = _shift_searches(rows, truth, coarse_pairs, base_of, labels)
    ci = max(range(len(coarse_pairs)), key=lambda k: (coarse[k][0], -k))
    a0, b0 = coarse_pairs[ci]
    fine_pairs = [
        (a0 + da, b0 + db)
        for da in presets.BLEND_FINE_STEPS for db in presets.BLEND_FINE_STEPS
        if a0 + da >= 0 and b0 + db >= 0 and a0 + da + b0 + db <= presets.BLEND_FINE_MAX
    ]
    fine = _shift_searches(rows, truth, fine_pairs, base_of, labels) if fine_pairs else []
    rows.unpersist()
    best = (coarse[ci][0], coarse_pairs[ci], coarse[ci][1])
    for k, (sc, sh, _, _) in enumerate(fine):
        if sc > best[0]:
            best = (sc, fine_pairs[k], sh)
    score, (a, b), shift = best
    return spark.createDataFrame(
        [(float(1 - a - b), float(a), float(b), float(shift), float(score))],
        "w_base double, w_low_medium double, w_medium_high double, high_shift double, balanced_accuracy double")


def _cell(value, grid: Sequence[float]):
    """Number of grid values at or below ``value`` (the grid is ascending)."""
    arr = F.array(*[F.lit(float(g)) for g in grid])
    return F.size(F.filter(arr, lambda t: t <= value))


def _ordinal_stage(rows: DataFrame, truth: str, t1: Sequence[Fraction], t2: Sequence[Fraction], labels):
    """Counts per candidate (i, j) -> class -> (rows, hits) for thresholds t1[i], t2[j].

    Each row is reduced to its grid cell (ci, cj), the number of thresholds at
    or below each of its probabilities, and rows are counted per (class, cell).
    Candidate (i, j) predicts Low in cells with ci <= i, Medium where ci > i and
    cj <= j, and High where ci > i and cj > j, so its hits are sums over
    rectangles of that bounded table, taken from cumulative sums.
    """
    cells = (
        rows.select(F.col(truth).alias("_t"), _cell(F.col("_n"), t1).alias("ci"), _cell(F.col("_h"), t2).alias("cj"))
        .groupBy("_t", "ci", "cj").agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    shape = (len(t1) + 1, len(t2) + 1)
    grid = {lab: np.zeros(shape, dtype=np.int64) for lab in labels}
    for r in cells:
        if r["_t"] in grid:
            grid[r["_t"]][r["ci"], r["cj"]] += r["n"]
    low, med, high = labels
    # rows[i] = cells with ci <= i; above[i, j] = cells with ci > i and cj <= j.
    low_hits = np.cumsum(grid[low].sum(axis=1))
    med_cols = np.cumsum(grid[med], axis=1)
    med_hits = med_cols.sum(axis=0)[None, :] - np.cumsum(med_cols, axis=0)
    high_cols = grid[high].sum(axis=1, keepdims=True) - np.cumsum(grid[high], axis=1)
    high_hits = high_cols.sum(axis=0)[None, :] - np.cumsum(high_cols, axis=0)
    support = {lab: int(grid[lab].sum()) for lab in labels}
    out: dict[int, dict[str, tuple[int, int]]] = {}
    for i in range(len(t1)):
        for j in range(len(t2)):
            hits = {low: int(low_hits[i]), med: int(med_hits[i, j]), high: int(high_hits[i, j])}
            out[i * len(t2) + j] = {lab: (support[lab], hits[lab]) for lab in labels if support[lab] > 0}
    return out


def tune_ordinal_thresholds(
    scored: DataFrame,
    truth: str = "y",
    not_low: str = "p_not_low",
    high: str = "p_high",
    labels: Sequence[str] = presets.LABELS,
) -> DataFrame:
    """Coarse-then-fine 2-D threshold search: one row of t_not_low, t_high, stage, balanced_accuracy."""
    spark = scored.sparkSession
    rows = scored.select(F.col(truth), F.col(not_low).alias("_n"), F.col(high).alias("_h")).persist(
        StorageLevel.MEMORY_AND_DISK)
    t1 = list(presets.ORDINAL_COARSE_NOT_LOW)
    t2 = list(presets.ORDINAL_COARSE_HIGH)
    counts = _ordinal_stage(rows, truth, t1, t2, labels)
    ci, cscore = _best(range(len(t1) * len(t2)), counts, labels)
    c1, c2 = t1[ci // len(t2)], t2[ci % len(t2)]
    f1 = [c1 + d for d in presets.ORDINAL_FINE_STEPS]
    f2 = [c2 + d for d in presets.ORDINAL_FINE_STEPS]
    fcounts = _ordinal_stage(rows, truth, f1, f2, labels)
    fi, fscore = _best(range(len(f1) * len(f2)), fcounts, labels)
    rows.unpersist()
    if fscore > cscore:
        a, b, stage, score = f1[fi // len(f2)], f2[fi % len(f2)], "fine", fscore
    else:
        a, b, stage, score = c1, c2, "coarse", cscore
    return spark.createDataFrame([(float(a), float(b), stage, float(score))],
                                 "t_not_low double, t_high double, stage string, balanced_accuracy double")


def decode_ordinal(df: DataFrame, id_col: str, not_low: str, high: str, t_not_low: float, t_high: float,
                   labels: Sequence[str] = presets.LABELS) -> DataFrame:
    return df.select(id_col, ordinal_label(F.col(not_low), F.col(high), t_not_low, t_high, labels).alias("label"))


def specialist_view_columns(p: Sequence[str] = P_COLS, q_medium: str = "q_medium", q_high: str = "q_high"):
    lm = low_medium_view(p, q_medium)
    mh = medium_high_view(p, q_high)
    return ([c.alias(n) for c, n in zip(lm, ("lm_low", "lm_medium", "lm_high"))]
            + [c.alias(n) for c, n in zip(mh, ("mh_low", "mh_medium", "mh_high"))])


def shifted_probabilities(p: Sequence[str] = P_COLS, medium_shift: float = 0.0, high_shift: float = 0.0):
    cols = class_shift(list(p), [0.0, medium_shift, high_shift])
    return [c.alias(n) for c, n in zip(cols, P_COLS)]
