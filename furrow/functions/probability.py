"""Class-probability expressions: normalising, shifting, coupling, blending and decoding.

Probabilities are carried as one double column per class, so every
operation is plain arithmetic that code generation compiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow import presets


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def normalize(values: Sequence, floor: float = presets.PROBABILITY_FLOOR) -> list[Column]:
    """Raise each entry to at least ``floor``, then divide by their sum; a NULL entry makes all entries NULL."""
    floored = [F.when(_c(v).isNotNull(), F.greatest(_c(v), F.lit(floor))) for v in values]
    total = floored[0]
    for f in floored[1:]:
        total = total + f
    return [f / total for f in floored]


def argmax_label(values: Sequence, labels: Sequence[str] = presets.LABELS,
                 tol: float = presets.TIE_TOLERANCE) -> Column:
    """The earliest label whose value is within ``tol`` of the largest."""
    cols = [_c(v) for v in values]
    top = F.greatest(*cols)
    expr = None
    for c, lab in zip(cols, labels):
        cond = top - c <= tol
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr


def class_shift(p: Sequence, shifts: Sequence) -> list[Column]:
    """norm(p_c + shift_c)."""
    return normalize([_c(a) + _c(s) for a, s in zip(p, shifts)])


def adjacent_pair_coupling(q_medium, q_high) -> list[Column]:
    """Three-class distribution from two adjacent-pair specialists: norm(1 - qM, qM (1 - qH), qH)."""
    qm, qh = _c(q_medium), _c(q_high)
    return normalize([1 - qm, qm * (1 - qh), qh])


def low_medium_view(p: Sequence, q_medium) -> list[Column]:
    """Re-divide Low + Medium mass by the Low/Medium specialist: norm((1-pH)(1-qM), (1-pH)qM, pH)."""
    pl, pm, ph = (_c(x) for x in p)
    qm = _c(q_medium)
    return normalize([(1 - ph) * (1 - qm), (1 - ph) * qm, ph])


def medium_high_view(p: Sequence, q_high) -> list[Column]:
    """Re-divide Medium + High mass by the Medium/High specialist: norm(pL, (1-pL)(1-qH), (1-pL)qH)."""
    pl, pm, ph = (_c(x) for x in p)
    qh = _c(q_high)
    return normalize([pl, (1 - pl) * (1 - qh), (1 - pl) * qh])


def weighted_blend(views: Sequence[Sequence], weights: Sequence) -> list[Column]:
    """Per class, the weighted sum of the views' entries (no renormalising)."""
    out = []
    for k in range(len(views[0])):
        acc = None
        for view, w in zip(views, weights):
            term = _c(w) * _c(view[k])
            acc = term if acc is None else acc + term
        out.append(acc)
    return out


def ordinal_label(not_low, high, t_not_low, t_high, labels: Sequence[str] = presets.LABELS) -> Column:
    """High if both reach their thresholds, Medium if only not-Low does, else Low."""
    n, h = _c(not_low), _c(high)
    return (
        F.when((n >= _c(t_not_low)) & (h >= _c(t_high)), F.lit(labels[2]))
        .when(n >= _c(t_not_low), F.lit(labels[1]))
        .otherwise(F.lit(labels[0]))
    )
