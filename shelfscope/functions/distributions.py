"""Student t tail probabilities and quantiles for regression results.

Spark SQL has no t distribution, so these run as Arrow-batched pandas UDFs on
the few aggregated rows of a regression (one per relation and group).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _beta_cf(x: float, a: float, b: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny, eps = 1e-300, 1e-15
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc(x: float, a: float, b: float) -> float:
    """Regularised incomplete beta function I(x; a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_cf(x, a, b) / a
    return 1.0 - front * _beta_cf(1.0 - x, b, a) / b


def correlation_p_value(n: float, r: float) -> float | None:
    """Two-sided p-value of a Pearson r against zero: I(1 - r^2; (n - 2) / 2, 1 / 2)."""
    if r is None or n is None or (isinstance(r, float) and math.isnan(r)) or n < 3:
        return None
    x = min(max(1.0 - r * r, 0.0), 1.0)
    return betainc(x, (n - 2) / 2.0, 0.5)


def t_quantile_two_sided(df: float, alpha: float = 0.05) -> float | None:
    """t such that P(|T| > t) = alpha for Student's t with ``df`` degrees of freedom."""
    if df is None or df < 1:
        return None
    lo, hi = 0.0, 1.0  # x = df / (df + t^2); the tail probability I(x; df/2, 1/2) grows with x
    for _ in range(200):
        mid = (lo + hi) / 2
        if betainc(mid, df / 2.0, 0.5) < alpha:
            lo = mid
        else:
            hi = mid
    x = (lo + hi) / 2
    return math.sqrt(df * (1.0 - x) / x)


@F.pandas_udf(T.DoubleType())
def p_value_udf(n: pd.Series, r: pd.Series) -> pd.Series:
    out = [correlation_p_value(float(a), float(b)) if pd.notna(a) and pd.notna(b) else None
           for a, b in zip(n, r)]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def t975_udf(df: pd.Series) -> pd.Series:
    out = [t_quantile_two_sided(float(d)) if pd.notna(d) else None for d in df]
    return pd.Series(out, dtype="float64")


__all__ = ["betainc", "correlation_p_value", "t_quantile_two_sided", "p_value_udf", "t975_udf"]
