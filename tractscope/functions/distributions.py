"""Distribution tails for test statistics (no SciPy needed).

Student's t tail sums the power series of its density's integral, from 0 or
from the far end, whichever keeps the digits; the normal tail uses ``erfc``.
These run on small result tables (one row per pair or coefficient), either on
the Spark driver or inside an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from tractscope.session import python_tasks_ready


def _rising_series(top: float, bottom: float, x: float) -> float:
    """``1 + top/bottom x + top (top+1) / (bottom (bottom+1)) x^2 + ...`` for ``0 <= x < 1``; every term is positive."""
    total = term = 1.0
    k = 0
    while term > 1e-17 * total:
        term *= (top + k) / (bottom + k) * x
        total += term
        k += 1
    return total


def t_two_sided(t: float | None, df: float | None) -> float | None:
    """Two-sided p-value of ``t`` under Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or df <= 0 or (isinstance(t, float) and math.isnan(t)):
        return None
    if math.isinf(t):
        return 0.0
    if t == 0:
        return 1.0
    far, near = df / (df + t * t), t * t / (df + t * t)
    scale = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - math.lgamma(0.5) + df / 2 * math.log(far) + 0.5 * math.log(near))
    if t * t <= 6:  # integrate the density from 0 to t, where little is lost by subtracting
        return 1.0 - 2 * scale * _rising_series((df + 1) / 2, 1.5, near)
    return 2 / df * scale * _rising_series((df + 1) / 2, df / 2 + 1, far)


def normal_two_sided(z: float | None) -> float | None:
    """Two-sided p-value of ``z`` under the standard normal."""
    if z is None or (isinstance(z, float) and math.isnan(z)):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


@pandas_udf(DoubleType())
def t_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    """Vectorized wrapper of :func:`t_two_sided` for small result tables."""
    return pd.Series([t_two_sided(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b))
                      for a, b in zip(t, df)], dtype="float64")


def t_p_value(t: Column, df: Column) -> Column:
    python_tasks_ready(SparkSession.active())
    return t_two_sided_udf(t, df)
