"""Composite trapezoid integration as Spark jobs.

``integrate_intervals`` integrates a Column-expression integrand over many
``(job_id, a, b, n)`` problems at once. With ``h = (b - a) / n`` the trapezoid
sum equals ``h`` times the grid points ``x_i = a + i h`` weighted
``1/2, 1, ..., 1, 1/2``, so each point is evaluated once.

Plan: one row per job becomes one row per chunk of at most ``chunk_size`` grid
points; chunk rows are hash-partitioned over an explicit number of tasks (so a
single huge job is spread over the whole cluster and adaptive execution cannot
fold the tiny chunk rows back into one task); each task evaluates its chunks'
points and sums per chunk; chunk sums then meet per job in a small final
aggregate. Summing per chunk first also keeps the floating-point error of long
sums low. ``integrate_intervals`` evaluates a Column integrand in generated JVM
code; ``integrate_intervals_vectorized`` evaluates a NumPy integrand one chunk
array at a time, which is the faster path for the default integrand.

``integrate_series`` applies the same rule to observed samples ``(x, y)``, such
as temperature over time per sensor, splitting each series into blocks so no
task holds a whole series.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.integrand import default_integrand, default_integrand_np

# Ship this module by value with tasks so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_CHUNK = 1 << 20

INVALID_N = "n missing or below 1"
INVALID_B = "b missing"


def job_rejection_reason(a: str = "a", b: str = "b", n: str = "n") -> Column:
    """Why a quadrature job cannot be integrated, or null when it can."""
    return (F.when(F.col(n).isNull() | (F.col(n) < 1), F.lit(INVALID_N))
             .when(F.col(b).isNull(), F.lit(INVALID_B))
             .when(F.col(a).isNull(), F.lit("a missing")))


def quarantine_jobs(jobs: DataFrame, a: str = "a", b: str = "b", n: str = "n") -> DataFrame:
    """Jobs that cannot be integrated, with the reason."""
    return (jobs.withColumn("reason", job_rejection_reason(a, b, n))
                .filter(F.col("reason").isNotNull()))


def _chunk_rows(jobs: DataFrame, job_id: str, a: str, b: str, n: str, chunk_size: int,
                tasks: int | None) -> tuple[DataFrame, DataFrame]:
    """All jobs (typed) and one row per chunk of grid points of each valid job.

    Chunk ``k`` of a job covers grid indices ``[k * chunk_size, min((k + 1) * chunk_size - 1, n)]``.
    Chunk rows are hash-partitioned on ``(job_id, chunk)`` over an explicit task
    count, which adaptive execution leaves as it is.
    """
    if chunk_size < 2:
        raise ValueError("chunk_size must be at least 2")
    if tasks is None:
        tasks = max(1, jobs.sparkSession.sparkContext.defaultParallelism) * 4
    base = jobs.select(F.col(job_id).alias("job_id"), F.col(a).cast("double").alias("a"),
                       F.col(b).cast("double").alias("b"), F.col(n).cast("bigint").alias("n"))
    valid = base.filter(job_rejection_reason().isNull())
    chunk = F.lit(chunk_size).cast("bigint")
    chunks = (valid.select(
                  "job_id", "a", "b", "n",
                  ((F.col("b") - F.col("a")) / F.col("n").cast("double")).alias("h"),
                  F.explode(F.sequence(F.lit(0).cast("bigint"),
                                       F.floor(F.col("n") / chunk).cast("bigint"))).alias("chunk"))
              .repartition(tasks, "job_id", "chunk")
              .withColumn("lo", F.col("chunk") * chunk)
              .withColumn("hi", F.least(F.col("chunk") * chunk + chunk - 1, F.col("n"))))
    return base, chunks


def _per_job(base: DataFrame, per_chunk: DataFrame) -> DataFrame:
    """Add chunk sums per job (a small final aggregate) and keep a row for every job."""
    undefined = (F.max("undefined") if "undefined" in per_chunk.columns else F.lit(False))
    per_job = per_chunk.groupBy("job_id").agg(
        F.when(undefined, F.lit(float("nan"))).otherwise(F.sum("s")).alias("integral"),
        F.sum("k").cast("bigint").alias("evaluations"))
    return (base.select("job_id").join(per_job, "job_id", "left")
                .select("job_id", "integral", "evaluations"))


def integrate_intervals(jobs: DataFrame, f: Callable[[Column], Column] = default_integrand,
                        job_id: str = "job_id", a: str = "a", b: str = "b", n: str = "n",
                        chunk_size: int = 1 << 17, tasks: int | None = None) -> DataFrame:
    """Trapezoid integral of a Column-expression integrand for every job.

    Returns ``job_id, integral, evaluations`` with ``evaluations = n + 1``.
    Invalid jobs (``n`` or ``b`` null, ``n < 1``) get a row with both values
    null. ``b < a`` gives the negative of the integral over ``[b, a]``; a
    negative grid point gives NaN for the default integrand. Grid points are
    generated and evaluated in generated JVM code, so any ``Column -> Column``
    integrand works.
    """
    base, chunks = _chunk_rows(jobs, job_id, a, b, n, chunk_size, tasks)
    points = chunks.select("job_id", "chunk", "a", "b", "h", "n",
                           F.explode(F.sequence("lo", "hi")).alias("i"))
    # Rounding must not carry a point past either bound.
    x = F.when(F.col("i") == F.col("n"), F.col("b")).otherwise(F.greatest(F.least("a", "b"), F.least(
        F.greatest("a", "b"), F.col("a") + F.col("i").cast("double") * F.col("h"))))
    weight = F.when((F.col("i") == 0) | (F.col("i") == F.col("n")), F.lit(0.5)).otherwise(F.lit(1.0))
    per_chunk = (points.groupBy("job_id", "chunk")
                       .agg((F.sum(weight * f(x)) * F.first("h")).alias("s"),
                            F.count(F.lit(1)).alias("k")))
    return _per_job(base, per_chunk)


def _chunk_sums(f_np: Callable[[np.ndarray], np.ndarray]):
    def evaluate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            sums = np.empty(len(pdf))
            counts = np.empty(len(pdf), dtype=np.int64)
            undefined = np.zeros(len(pdf), dtype=bool)
            rows = zip(pdf["a"].to_numpy(), pdf["b"].to_numpy(), pdf["h"].to_numpy(), pdf["n"].to_numpy(),
                       pdf["lo"].to_numpy(), pdf["hi"].to_numpy())
            for k, (a0, b0, h, n_, lo, hi) in enumerate(rows):
                # Rounding must not carry a point past either bound.
                x = np.clip(a0 + np.arange(lo, hi + 1, dtype=np.float64) * h, min(a0, b0), max(a0, b0))
                if hi == n_:
                    x[-1] = b0
                y = f_np(x)
                total = y.sum()
                if lo == 0:
                    total -= 0.5 * y[0]
                if hi == n_:
                    total -= 0.5 * y[-1]
                value = total * h
                # Arrow turns NaN into null on the way back, so flag it separately.
                undefined[k] = bool(np.isnan(value))
                sums[k] = 0.0 if undefined[k] else value
                counts[k] = hi - lo + 1
            yield pd.DataFrame({"job_id": pdf["job_id"].to_numpy(), "s": sums, "k": counts,
                                "undefined": undefined})
    return evaluate


def integrate_intervals_vectorized(jobs: DataFrame,
                                   f_np: Callable[[np.ndarray], np.ndarray] = default_integrand_np,
                                   job_id: str = "job_id", a: str = "a", b: str = "b",
                                   n: str = "n", chunk_size: int = DEFAULT_CHUNK,
                                   tasks: int | None = None) -> DataFrame:
    """Same result as :func:`integrate_intervals` for an integrand given on NumPy arrays.

    Spark still plans the work: it splits jobs into chunk rows, spreads them
    over tasks and adds the chunk sums per job. Inside each task a chunk's grid
    is evaluated as one NumPy array (pairwise summation), which avoids a
    per-point row and runs several times faster than the row path. Memory per
    task is bounded by ``chunk_size`` points.
    """
    base, chunks = _chunk_rows(jobs, job_id, a, b, n, chunk_size, tasks)
    per_chunk = chunks.select("job_id", "a", "b", "h", "n", "lo", "hi").mapInPandas(
        _chunk_sums(f_np), "job_id long, s double, k long, undefined boolean")
    return _per_job(base, per_chunk)


def settled_integral(a: float, b: float, f_np: Callable[[np.ndarray], np.ndarray] = default_integrand_np,
                     tolerance: float = 1e-8, max_intervals: int = 1 << 30) -> tuple[int | None, float | None]:
    """Double the intervals until the integral changes by at most ``tolerance`` of itself.

    Returns the intervals and the integral. Each doubling evaluates only the new points, a
    block at a time. Both are None if the integral isn't finite, or hasn't settled at
    ``max_intervals`` because its positive and negative parts cancel out.
    """
    low, width, n = min(a, b), abs(b - a), 1
    total = width * float(f_np(np.array([a, b])).sum()) / 2
    while np.isfinite(total) and n < max_intervals:
        new = sum(float(f_np(low + width * ((np.arange(at, min(n, at + (1 << 20))) + 0.5) / n)).sum())
                  for at in range(0, n, 1 << 20))
        before, total, n = total, (total + width * new / n) / 2, 2 * n
        if abs(total - before) <= tolerance * abs(total):
            return n, total if a <= b else -total
    return None, None


def integrate_until_settled(jobs: DataFrame) -> DataFrame:
    """``intervals`` and ``integral`` (see :func:`settled_integral`) for each job's ``a`` and ``b``."""
    def settled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [settled_integral(a, b) for a, b in zip(batch["a"], batch["b"])]
            yield pd.DataFrame({"job_id": batch["job_id"],
                                "intervals": pd.array([n for n, _ in found], dtype="Int64"),
                                "integral": pd.array([x for _, x in found], dtype="Float64")})

    # Few rows cause much work, so they are spread over more tasks than their files would give.
    tasks = 4 * jobs.sparkSession.sparkContext.defaultParallelism
    return jobs.select("job_id", "a", "b").repartition(tasks, "job_id").mapInPandas(
        settled, "job_id long, intervals long, integral double")


def integrate_series(df: DataFrame, x: str, y: str, by: Sequence[str],
                     x_units_per_result: float = 1.0, block_width: float | None = None,
                     tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Trapezoid integral of observed ``y`` over ``x`` per group: ``*by, readings, integral``.

    Samples are ordered by ``x`` (then ``tie_breakers``); consecutive pairs add
    ``(x_{i+1} - x_i) / x_units_per_result * (y_i + y_{i+1}) / 2``. A group with
    one sample integrates to 0.0. When ``block_width`` is given, each group is
    cut into ``x`` blocks of that width: pairs inside a block are summed in a
    window over the block only, and the pairs that straddle block edges are
    added from a small table of block endpoints, so a very long series is
    never sorted in one task.
    """
    keys = list(by)
    order = [x, *tie_breakers]
    carried = [*order, *([y] if y not in order else [])]
    if block_width is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        prev_x = F.lag(x).over(w)
        prev_y = F.lag(y).over(w)
        area = (F.col(x) - prev_x) / F.lit(x_units_per_result) * (F.col(y) + prev_y) / 2
        return (df.select(*keys, *carried, area.alias("__area"))
                  .groupBy(*keys)
                  .agg(F.count(F.lit(1)).alias("readings"),
                       F.coalesce(F.sum("__area"), F.lit(0.0)).alias("integral")))
    blk = F.floor(F.col(x) / F.lit(block_width)).alias("__blk")
    keyed = df.select(*keys, *carried, blk)
    inner_w = Window.partitionBy(*keys, "__blk").orderBy(*order)
    area = ((F.col(x) - F.lag(x).over(inner_w)) / F.lit(x_units_per_result)
            * (F.col(y) + F.lag(y).over(inner_w)) / 2)
    point = F.struct(*[F.col(c) for c in order], F.col(y).alias("__y"))
    blocks = (keyed.select(*keys, "__blk", x, point.alias("__pt"), area.alias("__area"))
                   .groupBy(*keys, "__blk")
                   .agg(F.count(F.lit(1)).alias("__n"),
                        F.coalesce(F.sum("__area"), F.lit(0.0)).alias("__inner"),
                        F.min("__pt").alias("__first"), F.max("__pt").alias("__last")))
    across = Window.partitionBy(*keys).orderBy("__blk")
    prev_last = F.lag("__last").over(across)
    bridge = ((F.col("__first")[x] - prev_last[x]) / F.lit(x_units_per_result)
              * (F.col("__first")["__y"] + prev_last["__y"]) / 2)
    return (blocks.select(*keys, "__n", "__inner", F.coalesce(bridge, F.lit(0.0)).alias("__bridge"))
                  .groupBy(*keys)
                  .agg(F.sum("__n").cast("bigint").alias("readings"),
                       (F.sum("__inner") + F.sum("__bridge")).alias("integral")))
