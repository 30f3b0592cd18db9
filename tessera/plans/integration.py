"""Quadrature jobs over the ``integration_jobs`` table.

Each row asks for the trapezoid integral of the default integrand
``f(x) = 20.4 + x^1.2 / 3.1 - x / ln 3`` over ``[a, b]`` with ``n`` intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.integrand import default_antiderivative, default_integrand
from tessera.operators.trapezoid import integrate_intervals_vectorized, integrate_until_settled, quarantine_jobs
from tessera.session import fresh_dir
from tessera.sources.tables import read_table


def integrate_jobs(spark: SparkSession, data_dir: str, quarantine_path: str | None = None,
                   chunk_size: int | None = None) -> DataFrame:
    """Trapezoid integral and evaluation count (``n + 1``) for every quadrature job.

    Jobs that cannot be integrated still get a row (nulls) and are also written,
    with the reason, to a new quarantine folder (by default a fresh folder under
    the session's checkpoint folder).
    """
    jobs = read_table(spark, data_dir, "integration_jobs")
    target = quarantine_path or fresh_dir(spark, "quarantine", "integration_jobs")
    quarantine_jobs(jobs).write.mode("errorifexists").parquet(target)
    kwargs = {"chunk_size": chunk_size} if chunk_size else {}
    return integrate_intervals_vectorized(jobs, **kwargs)


def integrand_at_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default integrand evaluated as a column at each job's endpoints."""
    jobs = read_table(spark, data_dir, "integration_jobs")
    return jobs.select("job_id", default_integrand(F.col("a")).alias("f_a"),
                       default_integrand(F.col("b")).alias("f_b"))


def integration_error_check(spark: SparkSession, data_dir: str,
                            chunk_size: int | None = None) -> DataFrame:
    """Trapezoid result against the closed form ``F(b) - F(a)`` for valid, non-negative jobs."""
    jobs = read_table(spark, data_dir, "integration_jobs").filter(
        F.col("n").isNotNull() & F.col("b").isNotNull() & (F.col("n") >= 1)
        & (F.col("a") >= 0) & (F.col("b") >= 0))
    kwargs = {"chunk_size": chunk_size} if chunk_size else {}
    integrals = integrate_intervals_vectorized(jobs, **kwargs)
    exact = jobs.select("job_id", (default_antiderivative(F.col("b"))
                                   - default_antiderivative(F.col("a"))).alias("exact"))
    return (integrals.join(exact, "job_id")
                     .select("job_id", "integral", "exact",
                             F.abs(F.col("integral") - F.col("exact")).alias("abs_error")))


def integration_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many intervals each job's bounds need before the integral settles, and its value then."""
    return integrate_until_settled(read_table(spark, data_dir, "integration_jobs"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_F = "(20.4 + pow({x}, 1.2) / 3.1 - {x} / ln(3.0))"

INTEGRAND_AT_BOUNDS_SQL = f"""
SELECT job_id,
       CASE WHEN a < 0 THEN 'NaN'::DOUBLE ELSE {_F.format(x='a')} END AS f_a,
       CASE WHEN b < 0 THEN 'NaN'::DOUBLE ELSE {_F.format(x='b')} END AS f_b
FROM integration_jobs
"""

INTEGRATE_JOBS_SQL = f"""
WITH v AS (SELECT job_id, a, b, n, (b - a) / n AS h FROM integration_jobs
           WHERE n IS NOT NULL AND b IS NOT NULL AND n >= 1),
pts AS (SELECT job_id, h, n, i, a + i * h AS x FROM v, LATERAL range(0, n + 1) AS r(i)),
s AS (SELECT job_id,
             sum(CASE WHEN i = 0 OR i = n THEN 0.5 ELSE 1.0 END
                 * CASE WHEN x < 0 THEN 'NaN'::DOUBLE ELSE {_F.format(x='x')} END) * any_value(h)
               AS integral,
             count(*) AS evaluations
      FROM pts GROUP BY job_id)
SELECT j.job_id, s.integral, s.evaluations FROM integration_jobs j LEFT JOIN s USING (job_id)
"""
