"""Inference-metrics reports, run-log and timing-sheet analysis, and quadrature."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import assert_same_rows, duckdb_connection
from tessera.functions.student_t import student_t_two_tailed
from tessera.operators.trapezoid import (integrate_intervals, integrate_intervals_vectorized,
                                         integrate_series, quarantine_jobs)
from tessera.operators.windows import running_total
from tessera.plans import integration as G
from tessera.sources.timing import parse_run_logs, parse_timing_sheets, read_timing_csv
from tessera.plans.scaling import union_versions


def test_integration_matches_brute_force(spark, sf_small):
    assert_same_rows(G.integrate_jobs(spark, sf_small), duckdb_connection(sf_small),
                     G.INTEGRATE_JOBS_SQL, rel=1e-9, abs_tol=1e-7)


def test_running_total_matches_plain_window(spark):
    rows = [("r1", b, c) for b, c in enumerate([5, 3, 0, 7, 1, 1, 9, 2, 4, 6])]
    rows += [("r2", b * 3, 2) for b in range(7)] + [("r3", 0, 11)]
    df = spark.createDataFrame(rows, "run string, batch long, n long")
    got = running_total(df, ["run"], "batch", "n", "total", block_size=2)
    w = Window.partitionBy("run").orderBy("batch").rangeBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("total", F.sum("n").over(w))
    assert sorted(got.select("run", "batch", "total").collect()) == \
        sorted(want.select("run", "batch", "total").collect())


def test_run_log_edge_cases(spark):
    # Made-up program output for the test: two wall-time lines, a -nan time,
    # a warning line first, a missing count line and CR line ends.
    logs = [
        (1, "WALL CLOCK Time: 1.5 seconds\nWALL CLOCK Time: 9.9 seconds\n"
            "(Openmp version using 2 threads): integral = 10.25\nFUNC CALL COUNT: 7\n"),
        (2, "WALL CLOCK Time: -nan seconds\r\n(MPI version using 1 ranks): integral = 3.0\r\n"
            "FUNC CALL COUNT: 12\r\n"),
        (3, "OMP: Warning #96: something\nWALL CLOCK Time: 2.0 seconds\n"
            "(x version using 4 threads): integral = 1e3\n"),
        (4, ""),
    ]
    parsed = {r["run_id"]: r for r in parse_run_logs(
        spark.createDataFrame(logs, "run_id long, stdout string")).collect()}
    assert parsed[1]["wall_time_s"] == 1.5 and parsed[1]["integral"] == 10.25
    assert parsed[1]["func_calls"] == 7
    assert parsed[2]["wall_time_s"] is None and parsed[2]["func_calls"] == 12
    assert parsed[3]["integral"] == 1000.0 and parsed[3]["func_calls"] is None
    assert parsed[4]["wall_time_s"] is None and parsed[4]["integral"] is None


def test_timing_sheet_edge_cases(spark):
    # Made-up timing sheets for the test: repeated header block, CRLF, nan and empty cells.
    sheets = [
        (1, "v", "Threads,MinTime(s),FuncCalls\r\n1,2.5, 10\r\n2,nan, 11\r\n\r\n"),
        (2, "w", "Ranks,MinTime(s),FuncCalls,Integrand\n1,, 5, 9.5\nRanks,MinTime(s),FuncCalls,"
                 "Integrand\n1,1.0, 5, 9.5\n"),
    ]
    df = spark.createDataFrame(sheets, "sheet_id long, version string, content string")
    rows = sorted((r["sheet_id"], r["line_no"], r["workers"], r["min_time_s"], r["func_calls"],
                   r["integrand"]) for r in parse_timing_sheets(df).collect())
    assert rows == [(1, 2, 1, 2.5, 10, None), (1, 3, 2, None, 11, None),
                    (2, 2, 1, None, 5, 9.5), (2, 4, 1, 1.0, 5, 9.5)]


def test_known_integrals(spark):
    jobs = spark.createDataFrame(
        [(1, 0.0, 510.0, 1000), (2, 0.0, 510.0, 100000), (3, 0.0, 510.0, 1_000_000),
         (4, 2.0, 2.0, 5), (5, 10.0, 0.0, 10), (6, 0.0, 10.0, 10), (7, -1.0, 1.0, 4),
         (8, 0.0, 1.0, 1), (9, 0.0, 1.0, 0), (10, 0.0, None, 5), (11, 0.0, 1.0, None)],
        "job_id long, a double, b double, n long")
    for integrate in (integrate_intervals_vectorized, integrate_intervals):
        got = {r["job_id"]: r for r in integrate(jobs, chunk_size=7).collect()}
        assert round(got[1]["integral"], 6) == 24727.135668
        assert round(got[2]["integral"], 6) == 24727.110495
        assert round(got[3]["integral"], 6) == 24727.110492
        assert got[3]["evaluations"] == 1_000_001
        assert got[4]["integral"] == 0.0
        assert math.isclose(got[5]["integral"], -got[6]["integral"], rel_tol=1e-12)
        assert math.isnan(got[7]["integral"])
        f0, f1 = 20.4, 20.4 + 1 / 3.1 - 1 / math.log(3.0)
        assert math.isclose(got[8]["integral"], (f0 + f1) / 2, rel_tol=1e-12)
        for bad in (9, 10, 11):
            assert got[bad]["integral"] is None and got[bad]["evaluations"] is None
    reasons = {r["job_id"]: r["reason"] for r in quarantine_jobs(jobs).collect()}
    assert set(reasons) == {9, 10, 11}


def test_integration_error_is_small_for_fine_grids(spark, sf_test):
    checks = G.integration_error_check(spark, sf_test)
    fine = (spark.read.parquet(f"{sf_test}/integration_jobs.parquet")
            .filter("n >= 10000 AND a >= 0 AND b >= 0").select("job_id"))
    assert checks.join(fine, "job_id").filter(F.col("abs_error") > 1e-3).count() == 0


def test_series_blocks_match_single_window(spark):
    rows = [("s", 0.0, 1.0), ("s", 0.5, 3.0), ("s", 1.0, 2.0), ("s", 2.5, 5.0), ("s", 2.5, 1.0),
            ("s", 3.75, 0.0), ("t", 1.0, 4.0)]
    df = spark.createDataFrame(rows, "k string, x double, y double")
    one = {r["k"]: r for r in integrate_series(df, "x", "y", ["k"], tie_breakers=["y"]).collect()}
    blocked = {r["k"]: r for r in integrate_series(df, "x", "y", ["k"], block_width=1.0,
                                                    tie_breakers=["y"]).collect()}
    assert one["t"]["integral"] == 0.0 and blocked["t"]["readings"] == 1
    assert math.isclose(one["s"]["integral"], blocked["s"]["integral"], rel_tol=1e-12)
    # by hand, ties at x = 2.5 ordered by y: 0.5*2 + 0.5*2.5 + 1.5*1.5 + 0 + 1.25*2.5
    assert math.isclose(one["s"]["integral"], 1.0 + 1.25 + 2.25 + 0.0 + 3.125, rel_tol=1e-12)


def test_intervals_until_integrals_settle(spark, sf_small):
    def area(a, b, n):
        x = np.linspace(a, b, n + 1)
        return np.trapezoid(20.4 + x ** 1.2 / 3.1 - x / math.log(3), x)

    bounds = {r["job_id"]: (r["a"], r["b"]) for r in spark.read.parquet(f"{sf_small}/integration_jobs.parquet").collect()}
    rows = G.integration_convergence(spark, sf_small).collect()
    assert sorted(r["job_id"] for r in rows) == sorted(bounds)
    for job, n, integral in rows:
        a, b = bounds[job]
        if b is None or min(a, b) < 0:
            assert n is None and integral is None
            continue
        want = 2
        while abs(area(a, b, want) - area(a, b, want // 2)) > 1e-8 * abs(area(a, b, want)):
            want *= 2
        assert n == want and math.isclose(integral, area(a, b, want), rel_tol=1e-9)


def test_p_values():
    p = student_t_two_tailed([1, 2, 0.5, 1.96], [1, 10, 3.7, 5000])
    for got, want in zip(p, [0.5, 0.073388035, 0.645335633, 0.050051252]):
        assert math.isclose(got, want, rel_tol=1e-7)


@pytest.mark.parametrize("t", [0, 1e-9, 0.3, 1.96, 8, 37])
def test_p_values_in_closed_form(t):
    """One, two and very many degrees of freedom (the normal distribution) have formulas."""
    p = student_t_two_tailed(-t, [1, 2, 1e15])
    root = math.sqrt(2 + t * t)
    wanted = [math.atan2(1, t) * 2 / math.pi, 2 / (root * (root + t)), math.erfc(t / math.sqrt(2))]
    assert all(math.isclose(got, want, rel_tol=1e-9) for got, want in zip(p, wanted))
    assert np.isnan(student_t_two_tailed([t, math.nan, t], [0, 5, math.nan])).all()


@pytest.mark.parametrize("chunk", [1 << 17, 64])
def test_integrals_that_end_at_zero(spark, chunk):
    """Rounding must not carry the last grid point below zero, where the integrand is undefined."""
    jobs = spark.createDataFrame([(2 * n + side, *((0.0, 10.0), (10.0, 0.0))[side], n)
                                  for n in range(1, 3001, 7) for side in (0, 1)] + [(0, -1.0, 0.0, 5)],
                                 "job_id long, a double, b double, n long")
    for integrate in (integrate_intervals, integrate_intervals_vectorized):
        found = {r["job_id"]: r["integral"] for r in integrate(jobs, chunk_size=chunk).collect()}
        assert math.isnan(found.pop(0))
        for n in range(1, 3001, 7):
            assert math.isclose(found[2 * n], -found[2 * n + 1], rel_tol=1e-9)


def test_timing_files_joined_by_version(spark, scratch_dir):
    spark.createDataFrame([("Threads,MinTime(s),FuncCalls",), ("1, 2.5, 100",), ("2, nan, 100",)], "line string").coalesce(
        1).write.text(f"{scratch_dir}/simple")
    spark.createDataFrame([("Ranks,MinTime(s),FuncCalls,Integrand",), ("1, 2.0, 90, 3.5",)], "line string").coalesce(
        1).write.text(f"{scratch_dir}/mpi")
    rows = union_versions({v: read_timing_csv(spark, f"{scratch_dir}/{v}") for v in ("simple", "mpi")})
    assert sorted((r["version"], r["workers"], r["min_time_s"], r["func_calls"]) for r in rows.collect()) == [
        ("mpi", 1, 2.0, 90), ("simple", 1, 2.5, 100), ("simple", 2, None, 100)]
