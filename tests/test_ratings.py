"""Ratings jobs against DuckDB, known answers and hand-built edge rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duckdb_connection
from tessera.functions.calendar import month_range_bounds, with_calendar
from tessera.operators.cohorts import filter_period
from tessera.operators.discoveries import with_adjusted_p
from tessera.plans import ratings as R
from tessera.plans.sql_helpers import utc_date_sql
from tessera.sources.ratings import RATINGS_SCHEMA, read_ratings_csv, write_ratings_csv

CASES = [
    (R.ratings_period_filter, R.RATINGS_PERIOD_FILTER_SQL),
    (R.ratings_cohort_stats, R.RATINGS_COHORT_STATS_SQL),
    (lambda s, d: R.ratings_quarter_welch(s, d, announce=False), R.RATINGS_QUARTER_WELCH_SQL),
    (R.ratings_welch_by_quarter, R.RATINGS_WELCH_BY_QUARTER_SQL),
    (R.ratings_welch_by_product, R.RATINGS_WELCH_BY_PRODUCT_SQL),
    (R.ratings_changed_products, R.RATINGS_CHANGED_PRODUCTS_SQL),
    (R.ratings_monthly_profile, R.RATINGS_MONTHLY_PROFILE_SQL),
    (R.ratings_quality_report, R.RATINGS_QUALITY_REPORT_SQL),
    (R.ratings_top_products, R.RATINGS_TOP_PRODUCTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_ratings_match_duckdb(spark, sf_test, job, sql):
    assert_same_rows(job(spark, sf_test), duckdb_connection(sf_test), sql, rel=1e-6, abs_tol=1e-6)


@pytest.mark.parametrize("job,sql", CASES)
def test_ratings_match_duckdb_on_odd_rows(spark, odd_dir, job, sql):
    odd = odd_dir
    assert_same_rows(job(spark, odd), duckdb_connection(odd), sql, rel=1e-6, abs_tol=1e-6)


def test_calendar_matches_duckdb(spark, sf_test):
    cal = R.ratings_with_calendar(spark, sf_test).select(
        "userId", "productId", "Rating", "timestamp", F.unix_date("date").alias("d"), "year", "month")
    date = utc_date_sql('"timestamp"')
    sql = (f'SELECT userId, productId, Rating, "timestamp", {date} - DATE \'1970-01-01\', '
           f"CAST(year({date}) AS INTEGER), CAST(month({date}) AS INTEGER) FROM product_ratings")
    assert_same_rows(cal, duckdb_connection(sf_test), sql)


def test_period_edges(spark):
    lo, hi = month_range_bounds(2014, 4, 6)
    rows = [("u", "p", 4.0, lo), ("u", "p", 4.0, lo - 1), ("u", "p", 4.0, hi - 1),
            ("u", "p", 4.0, hi), ("u", "p", 4.0, None)]
    df = spark.createDataFrame(rows, RATINGS_SCHEMA)
    kept = sorted(r["timestamp"] for r in filter_period(df, 2014, 4, 6).collect())
    assert kept == [lo, hi - 1]
    assert lo == 1396310400  # 2014-04-01 00:00:00 UTC


def test_milliseconds_stay_seconds(spark):
    df = spark.createDataFrame([("u", "p", 5.0, 1_400_000_000_000)], RATINGS_SCHEMA)
    row = with_calendar(df).select("year").first()
    assert row["year"] > 40000


def test_known_welch_answer(spark, scratch_dir):
    # Made-up ratings for the test: [4, 5, 5, 4, 5] above 3 and [1, 2, 2, 1] below it,
    # plus rows that belong to no cohort (exactly 3, null, NaN) and one outside the period.
    lo, _ = month_range_bounds(2014, 4, 6)
    rows = [(f"u{i}", "p1", r, lo + i) for i, r in enumerate([4.0, 5.0, 5.0, 4.0, 5.0])]
    rows += [(f"v{i}", "p2", r, lo + 100 + i) for i, r in enumerate([1.0, 2.0, 2.0, 1.0])]
    rows += [("w", "p3", 3.0, lo), ("w", "p3", None, lo), ("w", "p3", float("nan"), lo),
             ("w", "p3", 5.0, lo - 10)]
    df = spark.createDataFrame(rows, RATINGS_SCHEMA)
    row = R.quarter_welch_report(df).first()
    assert row["period_rows"] == 12
    assert row["above_n"] == 5 and row["below_n"] == 4
    assert row["above_products"] == 1 and row["below_products"] == 1
    assert math.isclose(row["above_mean"], 4.6) and math.isclose(row["above_var"], 0.3)
    assert math.isclose(row["t"], 8.188193, rel_tol=1e-6)
    assert math.isclose(row["df"], 6.390553, rel_tol=1e-6)
    assert math.isclose(row["p"], 0.000128526, rel_tol=1e-4)


def test_welch_nulls_for_small_or_constant_cohorts(spark):
    lo, _ = month_range_bounds(2014, 4, 6)
    one_above = [("u", "p", 4.0, lo), ("v", "p", 1.0, lo), ("v", "p", 2.0, lo)]
    row = R.quarter_welch_report(spark.createDataFrame(one_above, RATINGS_SCHEMA)).first()
    assert row["above_var"] is None and row["t"] is None and row["p"] is None
    constant = [("u", "p", 4.0, lo), ("u", "p", 4.0, lo), ("v", "p", 1.0, lo), ("v", "p", 1.0, lo)]
    row = R.quarter_welch_report(spark.createDataFrame(constant, RATINGS_SCHEMA)).first()
    assert row["t"] is None and row["df"] is None
    empty = R.quarter_welch_report(spark.createDataFrame([], RATINGS_SCHEMA)).first()
    assert empty["period_rows"] == 0 and empty["above_n"] == 0 and empty["above_mean"] is None


def test_csv_round_trip(spark, sf_small, scratch_dir):
    table = R.read_ratings_table(spark, sf_small)
    path = f"{scratch_dir}/ratings_csv"
    write_ratings_csv(table, path)
    back = read_ratings_csv(spark, path)
    assert back.schema == RATINGS_SCHEMA
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
    from_csv = R.ratings_quarter_welch_csv(spark, path, announce=False).first()
    from_table = R.ratings_quarter_welch(spark, sf_small, announce=False).first()
    assert from_csv["period_rows"] == from_table["period_rows"]
    assert from_csv["above_n"] == from_table["above_n"]


def test_period_filter_reaches_the_scan(spark, sf_small):
    plan = R.ratings_period_filter(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(timestamp" in plan


def test_approx_distinct_within_five_percent(spark, sf_test):
    approx = R.ratings_approx_distinct_products(spark, sf_test)
    ratings = R.read_ratings_table(spark, sf_test).filter(F.col("timestamp").isNotNull())
    from tessera.functions.calendar import epoch_date
    from tessera.operators.cohorts import cohort_of
    exact = (ratings.select(F.year(epoch_date("timestamp")).alias("year"),
                            F.quarter(epoch_date("timestamp")).alias("quarter"),
                            cohort_of("Rating").alias("cohort"), "productId")
             .filter(F.col("cohort").isNotNull())
             .groupBy("year", "quarter", "cohort")
             .agg(F.count(F.lit(1)).alias("rows_exact"),
                  F.count_distinct("productId").alias("exact")))
    joined = approx.join(exact, ["year", "quarter", "cohort"], "full").collect()
    assert joined
    for r in joined:
        assert r["rows"] == r["rows_exact"]
        assert abs(r["approx_products"] - r["exact"]) <= 0.05 * r["exact"]


def test_adjusted_p_values_match_the_definition(spark):
    tests = [0.0, 0.0, 0.01, 0.011, 0.012, 0.04, 0.04, 0.04, 0.2, 0.5, 0.5, 0.9, 1.0] + [i / 997 for i in range(300)]
    table = spark.createDataFrame([(i, p) for i, p in enumerate([*tests, None])], "id int, p double").repartition(5)
    found = {r["id"]: r["adjusted_p"] for r in with_adjusted_p(table).collect()}
    assert found.pop(len(tests)) is None and len(found) == len(tests)
    for i, p in enumerate(tests):
        least = min(len(tests) * q / sum(x <= q for x in tests) for q in tests if q >= p)
        assert found[i] == pytest.approx(least) and p <= found[i] <= 1
    assert with_adjusted_p(table.limit(0)).count() == 0
