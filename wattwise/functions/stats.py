"""Student's t distribution tail probability for the regression reports.

Two-sided p-value of a t statistic with `df` degrees of freedom:
p = I_x(df / 2, 1 / 2) with x = df / (df + t^2), where I is the regularized
incomplete beta function, evaluated with its continued fraction (modified
Lentz method).  Applied as a vectorised pandas UDF to aggregated rows (one
per fitted group), never to raw data.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def make_t_tail(tiny: float = 1e-300, eps: float = 3e-16, terms: int = 500):
    """Build ``tail(t, df)`` = P(|T| >= |t|) for Student's t.

    Built from nested functions so that a Spark UDF using it ships it by
    value; the Python workers need only the standard library.
    """

    def beta_fraction(a: float, b: float, x: float) -> float:
        """Continued fraction of the incomplete beta function (Lentz)."""
        qab, qap, qam = a + b, a + 1.0, a - 1.0
        c, d = 1.0, 1.0 - qab * x / qap
        d = 1.0 / (d if abs(d) > tiny else tiny)
        h = d
        for m in range(1, terms + 1):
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
            step = d * c
            h *= step
            if abs(step - 1.0) < eps:
                break
        return h

    def regularized_beta(a: float, b: float, x: float) -> float:
        """I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
        if x <= 0.0:
            return 0.0
        if x >= 1.0:
            return 1.0
        front = math.exp(
            math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
        )
        if x < (a + 1.0) / (a + b + 2.0):
            return front * beta_fraction(a, b, x) / a
        return 1.0 - front * beta_fraction(b, a, 1.0 - x) / b

    def tail(t: float, df: float) -> float:
        if t is None or df is None or not math.isfinite(t) or df <= 0:
            return float("nan")
        return regularized_beta(df / 2.0, 0.5, df / (df + t * t))

    return tail


t_two_sided_p = make_t_tail()


def two_sided_p_value(t: Column, df: Column) -> Column:
    """Column function: two-sided p-value of `t` with `df` degrees of freedom."""
    tail = make_t_tail()

    def p_values(ts: pd.Series, dfs: pd.Series) -> pd.Series:
        out = [
            tail(float(tv), float(dv)) if pd.notna(tv) and pd.notna(dv) else np.nan
            for tv, dv in zip(ts, dfs)
        ]
        return pd.Series(out, dtype="float64")

    return F.pandas_udf(p_values, DoubleType())(t, df)
