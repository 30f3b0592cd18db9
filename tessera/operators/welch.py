"""Welch's unequal-variance t-test over grouped moments.

With ``s_i = var_i / n_i``::

    t  = (mean_1 - mean_2) / sqrt(s_1 + s_2)
    df = (s_1 + s_2)^2 / (s_1^2 / (n_1 - 1) + s_2^2 / (n_2 - 1))
    p  = two-tailed Student-t probability of |t| with df degrees of freedom

t, df and p are null when either cohort has fewer than two values or both
variances are zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.student_t import t_test_p_value


def welch_columns(m1: Column, v1: Column, n1: Column,
                  m2: Column, v2: Column, n2: Column) -> tuple[Column, Column]:
    """Column expressions for Welch's t and degrees of freedom (null when undefined)."""
    n1d = n1.cast("double")
    n2d = n2.cast("double")
    s1 = v1 / n1d
    s2 = v2 / n2d
    defined = ((F.coalesce(n1, F.lit(0)) >= 2) & (F.coalesce(n2, F.lit(0)) >= 2)
               & v1.isNotNull() & v2.isNotNull() & ~((v1 == 0) & (v2 == 0)))
    t = F.when(defined, (m1 - m2) / F.sqrt(s1 + s2))
    dof = F.when(defined, F.pow(s1 + s2, 2)
                 / (F.pow(s1, 2) / (n1d - 1) + F.pow(s2, 2) / (n2d - 1)))
    return t, dof


def with_welch(df: DataFrame, first: str, second: str,
               mean: str = "mean", var: str = "var", n: str = "n") -> DataFrame:
    """Append ``t``, ``df`` and ``p`` computed from ``<first>_<field>``/``<second>_<field>`` columns."""
    t, dof = welch_columns(F.col(f"{first}_{mean}"), F.col(f"{first}_{var}"), F.col(f"{first}_{n}"),
                           F.col(f"{second}_{mean}"), F.col(f"{second}_{var}"), F.col(f"{second}_{n}"))
    return (df.withColumn("t", t)
              .withColumn("df", dof)
              .withColumn("p", t_test_p_value(F.col("t"), F.col("df"))))
