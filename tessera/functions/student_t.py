"""Two-tailed p-values of Student's t distribution as a vectorised column function.

Spark SQL has no function for them, so they are computed in an Arrow-batched pandas UDF. It
runs once per test row (a handful per group), never per input record.

With ``t = sqrt(nu) * sinh(u)`` the density for ``nu`` degrees of freedom is in proportion to
``cosh(u) ** -nu``, so the p-value is the area under that curve beyond ``u = asinh(|t| /
sqrt(nu))``, divided by the area beyond 0. Taking the curve's height at ``u`` out of the
first area leaves two integrals of the same well-behaved kind. No gamma function is needed,
and tiny p-values and very large ``nu`` lose no digits.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Double-exponential rule for integrals from 0 to infinity whose integrand falls exponentially.
_STEP = 1 / 32
_AT = np.arange(-4, 5, _STEP)
_NODES = np.exp(_AT - np.exp(-_AT))
_WEIGHTS = _STEP * _NODES * (1 + np.exp(-_AT))


def _tail(dof: np.ndarray, slope: np.ndarray) -> np.ndarray:
    """Integral over s > 0 of ``(cosh(u + s) / cosh(u)) ** -dof``, where ``slope`` is tanh(u)."""
    width = 1 / (np.minimum(dof, np.sqrt(dof)) + dof * slope)
    s, slope = width[:, None] * _NODES, slope[:, None]
    near = np.minimum(s, 1.0)
    growth = np.where(s < 1, np.log1p(2 * np.sinh(near / 2) ** 2 + slope * np.sinh(near)),
                      s + np.log((1 + slope + (1 - slope) * np.exp(-2 * s)) / 2))
    return width * (np.exp(-dof[:, None] * growth) @ _WEIGHTS)


def student_t_two_tailed(t, dof) -> np.ndarray:
    """Two-tailed p-value ``P(|T| >= |t|)`` for ``T ~ Student(dof)``; NaN when undefined."""
    t, dof = np.broadcast_arrays(np.abs(np.asarray(t, dtype=float)), np.asarray(dof, dtype=float))
    p = np.where(np.isinf(t) & (dof > 0), 0.0, np.nan)
    known = np.isfinite(t) & np.isfinite(dof) & (dof > 0)
    t, dof = t[known], dof[known]
    ratio = t / np.sqrt(dof)
    cosh = np.hypot(1, ratio)
    log_cosh = np.where(ratio < 1, np.log1p(np.minimum(ratio, 1) ** 2) / 2, np.log(cosh))
    p[known] = np.exp(-dof * log_cosh) * _tail(dof, ratio / cosh) / _tail(dof, np.zeros_like(dof))
    return np.clip(p, 0.0, 1.0)


@F.pandas_udf(T.DoubleType())
def _two_tailed_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    tv = t.to_numpy(dtype=float, na_value=np.nan)
    dv = dof.to_numpy(dtype=float, na_value=np.nan)
    p = student_t_two_tailed(tv, dv)
    out = pd.Series(p, index=t.index, dtype="float64")
    return out.where(~(np.isnan(tv) | np.isnan(dv) | np.isnan(p)))


def t_test_p_value(t: Column, dof: Column) -> Column:
    """Column of two-tailed p-values; null where ``t`` or ``dof`` is null."""
    return F.when(t.isNotNull() & dof.isNotNull(), _two_tailed_udf(t, dof))
