"""Special functions evaluated on small result tables (one row per factor or model).

The F distribution's upper tail is the regularised incomplete beta function
I_x(a, b) with x = d2 / (d2 + d1 F), a = d2 / 2 and b = d1 / 2, evaluated
with the continued-fraction expansion and the modified Lentz method.  With
very many rows d1 F follows the chi-squared distribution, whose tail is used.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

_EPS = 1e-15
_TINY = 1e-300
_MANY = 1e7  # from here on the chi-squared tail differs by less than 1e-6


def _beta_cf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            return h
    raise ArithmeticError(f"the incomplete beta function did not converge at a={a}, b={b}, x={x}")


def upper_gamma(a: float, x: float) -> float:
    """Regularised upper incomplete gamma function Q(a, x) for a > 0 and x >= 0."""
    if x <= 0.0:
        return 1.0
    front = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x < a + 1.0:
        term = total = 1.0 / a
        n = a
        while term > total * _EPS:
            n += 1.0
            term *= x / n
            total += term
        return 1.0 - front * total
    # From the far end of the continued fraction, where it no longer matters.
    fraction = 0.0
    for n in range(200 + 10 * math.isqrt(int(a) + 1), 0, -1):
        fraction = n * (n - a) / (x + 2 * n + 1 - a - fraction)
    return front / (x + 1 - a - fraction)


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_cf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_cf(b, a, 1.0 - x) / b


def f_upper_tail(f: float, d1: float, d2: float) -> float:
    """P(X > f) for X ~ F(d1, d2)."""
    if f is None or d1 is None or d2 is None or any(map(math.isnan, (f, d1, d2))) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    if d2 > _MANY:
        return upper_gamma(d1 / 2.0, d1 * f / 2.0)
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def f_upper_tail_series(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    vals = [f_upper_tail(*(None if pd.isna(v) else float(v) for v in t)) for t in zip(f, d1, d2)]
    return pd.Series(np.array(vals, dtype="float64")).where(lambda s: ~s.isna(), None)
