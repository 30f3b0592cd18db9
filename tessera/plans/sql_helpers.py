"""Fragments shared by the DuckDB reference queries kept beside each job.

The reference queries restate what a job returns in plain SQL so tests can
compare the Spark result with an independent engine over the same tables.
"""

from __future__ import annotations


def utc_date_sql(epoch: str) -> str:
    """DuckDB expression for the UTC date of a Unix-seconds column."""
    return f"(DATE '1970-01-01' + CAST(floor({epoch} / 86400.0) AS INTEGER))"


def student_t_p_sql(t: str, dof: str, steps: int = 2000) -> str:
    """DuckDB expression for the two-tailed Student-t p-value.

    ``p = 1 - 2 exp(lgamma((df+1)/2) - lgamma(df/2)) / sqrt(pi) * J`` where ``J`` is
    the integral of ``cos(u)^(df-1)`` from 0 to ``atan(|t| / sqrt(df))``, taken by
    Simpson's rule with ``steps`` intervals.
    """
    upper = f"atan(abs({t}) / sqrt({dof}))"
    return (
        f"(CASE WHEN {t} IS NULL OR {dof} IS NULL THEN NULL ELSE "
        f"greatest(0.0, 1 - 2 * exp(lgamma(({dof} + 1) / 2) - lgamma({dof} / 2)) / sqrt(pi()) * ("
        f"SELECT sum(CASE WHEN i = 0 OR i = {steps} THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END"
        f" * pow(cos(i * {upper} / {steps}), {dof} - 1)) * {upper} / {steps} / 3"
        f" FROM range(0, {steps} + 1) AS simpson(i))) END)"
    )


def welch_sql(m1: str, v1: str, n1: str, m2: str, v2: str, n2: str) -> tuple[str, str]:
    """DuckDB expressions for Welch's t and degrees of freedom, null when undefined."""
    ok = (f"({n1} >= 2 AND {n2} >= 2 AND {v1} IS NOT NULL AND {v2} IS NOT NULL"
          f" AND NOT ({v1} = 0 AND {v2} = 0))")
    s1 = f"({v1} / {n1})"
    s2 = f"({v2} / {n2})"
    t = f"(CASE WHEN {ok} THEN ({m1} - {m2}) / sqrt({s1} + {s2}) END)"
    dof = (f"(CASE WHEN {ok} THEN pow({s1} + {s2}, 2) / (pow({s1}, 2) / ({n1} - 1)"
           f" + pow({s2}, 2) / ({n2} - 1)) END)")
    return t, dof
