"""The default quadrature integrand and its antiderivative, as Column expressions.

Keeping the integrand a Column expression lets Spark compile it into the same
generated code as the grid it is evaluated on. Any ``Column -> Column`` function
can be passed in its place.
"""

from __future__ import annotations

import math
import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants of the default integrand f(x) = 20.4 + x^1.2 / 3.1 - x / ln 3.
OFFSET = 20.4
EXPONENT = 1.2
DIVISOR = 3.1
LN3 = math.log(3.0)

# Ship this module by value with any task that evaluates the integrand.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def default_integrand(x: Column) -> Column:
    """``f(x) = 20.4 + x^1.2 / 3.1 - x / ln 3``; NaN for ``x < 0`` (a real power of a negative)."""
    return F.lit(OFFSET) + F.pow(x, F.lit(EXPONENT)) / F.lit(DIVISOR) - x / F.lit(LN3)


def default_antiderivative(x: Column) -> Column:
    """``F(x) = 20.4 x + x^2.2 / (2.2 * 3.1) - x^2 / (2 ln 3)``, with ``F' = f``."""
    return (F.lit(OFFSET) * x
            + F.pow(x, F.lit(EXPONENT + 1.0)) / F.lit((EXPONENT + 1.0) * DIVISOR)
            - x * x / F.lit(2.0 * LN3))


def default_integrand_np(x: np.ndarray) -> np.ndarray:
    """The default integrand on a NumPy array (NaN for negative ``x``), for vectorised tasks."""
    with np.errstate(invalid="ignore"):
        return OFFSET + np.power(x, EXPONENT) / DIVISOR - x / LN3
