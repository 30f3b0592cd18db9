"""Ratings analysis jobs over the ``product_ratings`` table.

The central question: in one quarter, do ratings above the pivot (3 stars) and
below it differ? Each job below is one declarative plan: a range filter pushed
into the Parquet scan, a grouped aggregate with map-side partial aggregation,
and column arithmetic on the handful of aggregated rows. Nothing is collected
except one-row reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.calendar import epoch_date, month_range_bounds, with_calendar
from tessera.operators.cohorts import ABOVE, BELOW, cohort_of, filter_period, is_measured
from tessera.operators.discoveries import with_adjusted_p
from tessera.operators.welch import with_welch
from tessera.plans.sql_helpers import student_t_p_sql, utc_date_sql, welch_sql
from tessera.session import fresh_dir
from tessera.sources.ratings import read_ratings_csv, read_ratings_table

YEAR, FIRST_MONTH, LAST_MONTH, PIVOT = 2014, 4, 6, 3.0


# ---------------------------------------------------------------- building blocks

def quarter_welch_report(ratings: DataFrame, year: int = YEAR, first_month: int = FIRST_MONTH,
                         last_month: int = LAST_MONTH, pivot: float = PIVOT) -> DataFrame:
    """One-row cohort statistics and Welch test for one period (lazy).

    Columns: period_rows, above_mean, above_var, above_n, above_products,
    below_mean, below_var, below_n, below_products, t, df, p.
    """
    period = filter_period(ratings, year, first_month, last_month)
    tagged = period.select("productId", "Rating", cohort_of("Rating", pivot).alias("cohort"))
    # One grouped pass gives every cohort's moments and the rows of no cohort;
    # the distinct count is planned as a partial aggregate on (cohort, productId).
    moments = tagged.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("Rating").alias("mean"),
        F.var_samp("Rating").alias("var"),
        F.count_distinct("productId").alias("products"))
    # The period total and the pivot of the (at most three) cohort rows come
    # from one more aggregate over that small table, not from a join.
    both = moments.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("period_rows"),
        *[F.max(F.when(F.col("cohort") == F.lit(c), F.col(f))).alias(f"{c}_{f}")
          for c in (ABOVE, BELOW) for f in ("mean", "var", "n", "products")])
    tested = with_welch(both, ABOVE, BELOW)
    return tested.select(
        "period_rows",
        "above_mean", "above_var",
        F.coalesce("above_n", F.lit(0)).cast("bigint").alias("above_n"),
        F.coalesce("above_products", F.lit(0)).cast("bigint").alias("above_products"),
        "below_mean", "below_var",
        F.coalesce("below_n", F.lit(0)).cast("bigint").alias("below_n"),
        F.coalesce("below_products", F.lit(0)).cast("bigint").alias("below_products"),
        "t", "df", "p")


def _materialise_one_row(spark: SparkSession, report: DataFrame, announce: bool) -> DataFrame:
    """Run a one-row report once, print it, and return it as a small local DataFrame."""
    row = report.first()
    if announce:
        print(f"Total number of rows in the period: {row['period_rows']}")
        for cohort in (ABOVE, BELOW):
            print(f"{cohort.capitalize()} {PIVOT:g}: mean={row[cohort + '_mean']}, "
                  f"variance={row[cohort + '_var']}, n={row[cohort + '_n']}, "
                  f"products={row[cohort + '_products']}")
        print(f"Welch t = {row['t']}, df = {row['df']}, p = {row['p']}")
    return spark.createDataFrame([row], report.schema)


# ---------------------------------------------------------------- whole jobs

def ratings_quarter_welch(spark: SparkSession, data_dir: str, year: int = YEAR,
                          first_month: int = FIRST_MONTH, last_month: int = LAST_MONTH,
                          pivot: float = PIVOT, announce: bool = True) -> DataFrame:
    """Whole ratings job: one quarter, cohorts above and below the pivot, Welch's t-test.

    Scans the table once; the period row count and cohort figures printed come
    from that same pass.
    """
    report = quarter_welch_report(read_ratings_table(spark, data_dir), year, first_month,
                                  last_month, pivot)
    return _materialise_one_row(spark, report, announce)


def ratings_quarter_welch_csv(spark: SparkSession, csv_path: str, year: int = YEAR,
                              first_month: int = FIRST_MONTH, last_month: int = LAST_MONTH,
                              pivot: float = PIVOT, announce: bool = True) -> DataFrame:
    """The same job over a headerless CSV export read with the fixed nullable schema."""
    report = quarter_welch_report(read_ratings_csv(spark, csv_path), year, first_month,
                                  last_month, pivot)
    return _materialise_one_row(spark, report, announce)


def ratings_current(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """One current rating per user and product: the latest usable one, of equal times the highest.

    Codes lose their outer spaces. Unusable lines go to ``quarantine`` under ``folder`` (by
    default a new one), with the first reason that applies; the result to ``current``.
    """
    lines = read_ratings_table(spark, data_dir).select(
        F.trim("userId").alias("userId"), F.trim("productId").alias("productId"), "Rating", "timestamp")
    first, last = 946_684_800, 1_924_991_999  # 2000-01-01 to the end of 2030-12-31, in UTC
    reason = (F.when(F.coalesce("userId", F.lit("")) == "", "no user")
              .when(F.coalesce("productId", F.lit("")) == "", "no product")
              .when(~F.coalesce(F.col("Rating").between(1, 5), F.lit(False)), "rating not from 1 to 5")
              .when(~F.coalesce(F.col("timestamp").between(first, last), F.lit(False)), "time missing or out of range"))
    judged = lines.withColumn("reason", reason)
    folder = folder or fresh_dir(spark, "ratings_current")
    judged.where("reason is not null").write.parquet(f"{folder}/quarantine")
    usable = judged.where("reason is null").groupBy("userId", "productId", "timestamp", "Rating").agg(F.lit(1))
    current = usable.groupBy("userId", "productId").agg(
        F.max(F.struct("timestamp", "Rating")).alias("latest"), F.count("*").alias("times_rated")).select(
        "userId", "productId", "latest.Rating", "latest.timestamp", "times_rated")
    current.write.parquet(f"{folder}/current")
    return spark.read.parquet(f"{folder}/current")


def ratings_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its UTC ``date``, ``year`` and ``month``."""
    return with_calendar(read_ratings_table(spark, data_dir), "timestamp")


def ratings_period_filter(spark: SparkSession, data_dir: str, year: int = YEAR,
                          first_month: int = FIRST_MONTH, last_month: int = LAST_MONTH) -> DataFrame:
    """Ratings of one year and inclusive month range, all four columns unchanged."""
    return filter_period(read_ratings_table(spark, data_dir), year, first_month, last_month)


def ratings_cohort_stats(spark: SparkSession, data_dir: str, year: int = YEAR,
                         first_month: int = FIRST_MONTH, last_month: int = LAST_MONTH,
                         pivot: float = PIVOT) -> DataFrame:
    """Mean, sample variance, rows and distinct products of each non-empty cohort."""
    period = filter_period(read_ratings_table(spark, data_dir), year, first_month, last_month)
    tagged = (period.select("productId", "Rating", cohort_of("Rating", pivot).alias("cohort"))
                    .filter(F.col("cohort").isNotNull()))
    return tagged.groupBy("cohort").agg(
        F.avg("Rating").alias("mean_rating"),
        F.var_samp("Rating").alias("var_rating"),
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("productId").alias("products"))


def _quarterly(df: DataFrame) -> DataFrame:
    date = epoch_date("timestamp")
    return (df.filter(F.col("timestamp").isNotNull())
              .withColumn("year", F.year(date))
              .withColumn("quarter", F.quarter(date)))


def _cohort_moments_wide(tagged: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Per group, mean, sample variance and count of each cohort in one grouped aggregate.

    Conditional aggregates keep both cohorts in a single shuffle on the group
    key (with map-side partial aggregation), instead of grouping by cohort and
    pivoting in a second shuffle.
    """
    aggs = []
    for c in (ABOVE, BELOW):
        v = F.when(F.col("cohort") == F.lit(c), F.col("Rating"))
        aggs += [F.avg(v).alias(f"{c}_mean"), F.var_samp(v).alias(f"{c}_var"),
                 F.count(v).alias(f"{c}_n")]
    return tagged.groupBy(*by).agg(*aggs)


def ratings_welch_by_quarter(spark: SparkSession, data_dir: str, pivot: float = PIVOT) -> DataFrame:
    """Welch test of above-pivot against below-pivot ratings for every calendar quarter."""
    quarters = _quarterly(read_ratings_table(spark, data_dir))
    tagged = (quarters.select("year", "quarter", "Rating",
                              cohort_of("Rating", pivot).alias("cohort"))
                      .filter(F.col("cohort").isNotNull()))
    wide = with_welch(_cohort_moments_wide(tagged, ("year", "quarter")), ABOVE, BELOW)
    return wide.select("year", "quarter", "above_n", "below_n", "above_mean", "below_mean",
                       "t", "df", "p")


def ratings_welch_by_product(spark: SparkSession, data_dir: str, year: int = YEAR,
                             first_month: int = FIRST_MONTH, last_month: int = LAST_MONTH,
                             pivot: float = PIVOT) -> DataFrame:
    """Per product, Welch test of its above-pivot against its below-pivot ratings in a period.

    Only products with at least two ratings in each cohort are reported.
    """
    period = filter_period(read_ratings_table(spark, data_dir), year, first_month, last_month)
    tagged = (period.select("productId", "Rating", cohort_of("Rating", pivot).alias("cohort"))
                    .filter(F.col("cohort").isNotNull() & F.col("productId").isNotNull()))
    wide = (_cohort_moments_wide(tagged, ("productId",))
            .filter((F.col("above_n") >= 2) & (F.col("below_n") >= 2)))
    return with_welch(wide, ABOVE, BELOW).select(
        "productId", "above_n", "below_n", "above_mean", "below_mean", "t", "df", "p")


def ratings_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume and distribution: rows, rated rows, mean, variance, distinct products and users."""
    ratings = read_ratings_table(spark, data_dir).filter(F.col("timestamp").isNotNull())
    date = epoch_date("timestamp")
    rated = F.when(is_measured("Rating"), F.col("Rating"))
    return (ratings.select(F.year(date).alias("year"), F.month(date).alias("month"),
                           rated.alias("rated"), "productId", "userId")
                   .groupBy("year", "month")
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.count("rated").alias("rated"),
                        F.avg("rated").alias("mean_rating"),
                        F.var_samp("rated").alias("var_rating"),
                        F.count_distinct("productId").alias("products"),
                        F.count_distinct("userId").alias("users")))


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row validation of the export: nulls, NaN, out-of-range values, repeats, re-ratings.

    Planned as three aggregates in a chain and no join: distinct lines with
    their multiplicity, then (user, product) pairs, then one global row. Each
    step pre-aggregates on the map side, so repeated lines and hot products
    shrink before they are shuffled.
    """
    ratings = read_ratings_table(spark, data_dir)
    lo_ts, hi_ts = 946684800, 1924992000  # 2000-01-01 and 2031-01-01 as Unix seconds
    lines = ratings.groupBy("userId", "productId", "Rating", "timestamp").agg(
        F.count(F.lit(1)).alias("copies"))
    r = F.col("Rating")
    ts = F.col("timestamp")

    def copies_if(cond):
        return F.sum(F.when(cond, F.col("copies")).otherwise(F.lit(0)))

    pairs = lines.groupBy("userId", "productId").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        copies_if(F.col("userId").isNull()).alias("null_user"),
        copies_if(F.col("productId").isNull()).alias("null_product"),
        copies_if(r.isNull()).alias("null_rating"),
        copies_if(ts.isNull()).alias("null_timestamp"),
        copies_if(r.isNotNull() & F.isnan(r)).alias("nan_rating"),
        copies_if(is_measured(r) & ((r < 1) | (r > 5))).alias("out_of_range"),
        copies_if(ts.isNotNull() & ((ts < lo_ts) | (ts >= hi_ts))).alias("bad_timestamp"))
    return pairs.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("null_user", "null_product", "null_rating", "null_timestamp",
                    "nan_rating", "out_of_range", "bad_timestamp")],
        F.coalesce(F.sum(F.col("rows") - F.col("lines")), F.lit(0)).cast("bigint")
         .alias("repeated_lines"),
        F.count(F.when(F.col("userId").isNotNull() & F.col("productId").isNotNull()
                       & (F.col("lines") > 1), 1)).cast("bigint").alias("rerated_pairs"))


def ratings_changed_products(spark: SparkSession, data_dir: str, year: int = YEAR,
                             first_month: int = FIRST_MONTH) -> DataFrame:
    """Test for every product whether its ratings in a quarter differ from the quarter before.

    The quarter starts with ``first_month``, 4 or later. Products with fewer than two ratings in
    either quarter, or the same rating throughout each, can't be tested. ``adjusted_p`` allows for
    the number of products: of those up to 0.05, about one in twenty is there by chance.
    """
    start, _ = month_range_bounds(year, first_month, first_month + 2)
    rated = filter_period(read_ratings_table(spark, data_dir), year, first_month - 3, first_month + 2).where(
        F.col("productId").isNotNull() & (F.abs("Rating") < float("inf")))
    aggs = []
    for name, in_quarter in (("before", F.col("timestamp") < start), ("after", F.col("timestamp") >= start)):
        rating = F.when(in_quarter, F.col("Rating"))
        aggs += [F.count(rating).alias(f"{name}_n"), F.avg(rating).alias(f"{name}_mean"),
                 F.var_samp(rating).alias(f"{name}_var"), (F.min(rating) < F.max(rating)).alias(f"{name}_varies")]
    testable = rated.groupBy("productId").agg(*aggs).where(
        "before_n >= 2 and after_n >= 2 and (before_varies or after_varies)")
    return with_adjusted_p(with_welch(testable, "after", "before").select(
        "productId", "before_n", "after_n", "before_mean", "after_mean", "t", "df", "p"))


def ratings_top_products(spark: SparkSession, data_dir: str, k: int = 10, year: int = YEAR,
                         first_month: int = FIRST_MONTH, last_month: int = LAST_MONTH) -> DataFrame:
    """The ``k`` products with the most ratings in a period, ties by productId (byte order).

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of ``k`` rows per partition, not a global sort.
    """
    period = filter_period(read_ratings_table(spark, data_dir), year, first_month, last_month)
    counts = (period.filter(F.col("productId").isNotNull())
                    .groupBy("productId")
                    .agg(F.count(F.lit(1)).alias("n"),
                         F.avg(F.when(is_measured("Rating"), F.col("Rating"))).alias("mean_rating")))
    top = counts.orderBy(F.col("n").desc(), F.col("productId").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("productId").asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "productId", "n", "mean_rating")


def ratings_approx_distinct_products(spark: SparkSession, data_dir: str, pivot: float = PIVOT,
                                     relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct products per (year, quarter, cohort) with exact row counts.

    HyperLogLog++ sketches are merged map-side and have a fixed size, so the
    cost does not grow with the number of distinct products. A relative
    standard deviation of 1% keeps each estimate well within 5% of the truth.
    """
    quarters = _quarterly(read_ratings_table(spark, data_dir))
    tagged = (quarters.select("year", "quarter", "productId",
                              cohort_of("Rating", pivot).alias("cohort"))
                      .filter(F.col("cohort").isNotNull()))
    return tagged.groupBy("year", "quarter", "cohort").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("productId", relative_sd).alias("approx_products"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DATE = utc_date_sql('"timestamp"')
_COHORT = ("CASE WHEN Rating IS NULL OR isnan(Rating) THEN NULL "
           "WHEN Rating > 3 THEN 'above' WHEN Rating < 3 THEN 'below' END")
_PERIOD = (f'"timestamp" IS NOT NULL AND year({_DATE}) = 2014 '
           f'AND month({_DATE}) BETWEEN 4 AND 6')

RATINGS_WITH_CALENDAR_SQL = f"""
SELECT userId, productId, Rating, "timestamp", {_DATE} AS date,
       CAST(year({_DATE}) AS INTEGER) AS year, CAST(month({_DATE}) AS INTEGER) AS month
FROM product_ratings
"""

RATINGS_PERIOD_FILTER_SQL = f"""
SELECT userId, productId, Rating, "timestamp" FROM product_ratings WHERE {_PERIOD}
"""

RATINGS_COHORT_STATS_SQL = f"""
WITH c AS (SELECT productId, Rating, {_COHORT} AS cohort FROM product_ratings WHERE {_PERIOD})
SELECT cohort, avg(Rating) AS mean_rating, var_samp(Rating) AS var_rating,
       count(*) AS n, count(DISTINCT productId) AS products
FROM c WHERE cohort IS NOT NULL GROUP BY cohort
"""

_QW_T, _QW_DF = welch_sql("above_mean", "above_var", "above_n",
                          "below_mean", "below_var", "below_n")

RATINGS_QUARTER_WELCH_SQL = f"""
WITH c AS (SELECT productId, Rating, {_COHORT} AS cohort FROM product_ratings WHERE {_PERIOD}),
s AS (
  SELECT count(*) AS period_rows,
    avg(Rating) FILTER (WHERE cohort = 'above') AS above_mean,
    var_samp(Rating) FILTER (WHERE cohort = 'above') AS above_var,
    count(*) FILTER (WHERE cohort = 'above') AS above_n,
    count(DISTINCT productId) FILTER (WHERE cohort = 'above') AS above_products,
    avg(Rating) FILTER (WHERE cohort = 'below') AS below_mean,
    var_samp(Rating) FILTER (WHERE cohort = 'below') AS below_var,
    count(*) FILTER (WHERE cohort = 'below') AS below_n,
    count(DISTINCT productId) FILTER (WHERE cohort = 'below') AS below_products
  FROM c),
w AS (SELECT *, {_QW_T} AS t, {_QW_DF} AS df FROM s)
SELECT period_rows, above_mean, above_var, above_n, above_products,
       below_mean, below_var, below_n, below_products, t, df, {student_t_p_sql('t', 'df')} AS p
FROM w
"""

RATINGS_WELCH_BY_QUARTER_SQL = f"""
WITH c AS (SELECT CAST(year({_DATE}) AS INTEGER) AS year, CAST(quarter({_DATE}) AS INTEGER) AS quarter,
                  Rating, {_COHORT} AS cohort
           FROM product_ratings WHERE "timestamp" IS NOT NULL),
s AS (
  SELECT year, quarter,
    count(*) FILTER (WHERE cohort = 'above') AS above_n,
    count(*) FILTER (WHERE cohort = 'below') AS below_n,
    avg(Rating) FILTER (WHERE cohort = 'above') AS above_mean,
    avg(Rating) FILTER (WHERE cohort = 'below') AS below_mean,
    var_samp(Rating) FILTER (WHERE cohort = 'above') AS above_var,
    var_samp(Rating) FILTER (WHERE cohort = 'below') AS below_var
  FROM c WHERE cohort IS NOT NULL GROUP BY year, quarter),
w AS (SELECT *, {_QW_T} AS t, {_QW_DF} AS df FROM s)
SELECT year, quarter, above_n, below_n, above_mean, below_mean, t, df,
       {student_t_p_sql('t', 'df')} AS p
FROM w
"""

RATINGS_WELCH_BY_PRODUCT_SQL = f"""
WITH c AS (SELECT productId, Rating, {_COHORT} AS cohort FROM product_ratings
           WHERE {_PERIOD} AND productId IS NOT NULL),
s AS (
  SELECT productId,
    count(*) FILTER (WHERE cohort = 'above') AS above_n,
    count(*) FILTER (WHERE cohort = 'below') AS below_n,
    avg(Rating) FILTER (WHERE cohort = 'above') AS above_mean,
    avg(Rating) FILTER (WHERE cohort = 'below') AS below_mean,
    var_samp(Rating) FILTER (WHERE cohort = 'above') AS above_var,
    var_samp(Rating) FILTER (WHERE cohort = 'below') AS below_var
  FROM c WHERE cohort IS NOT NULL GROUP BY productId),
w AS (SELECT *, {_QW_T} AS t, {_QW_DF} AS df FROM s WHERE above_n >= 2 AND below_n >= 2)
SELECT productId, above_n, below_n, above_mean, below_mean, t, df,
       {student_t_p_sql('t', 'df')} AS p
FROM w
"""

_CP_T, _CP_DF = welch_sql("after_mean", "after_var", "after_n", "before_mean", "before_var", "before_n")

RATINGS_CHANGED_PRODUCTS_SQL = f"""
WITH c AS (SELECT productId, Rating, month({_DATE}) >= 4 AS later FROM product_ratings
           WHERE year({_DATE}) = 2014 AND month({_DATE}) <= 6 AND productId IS NOT NULL AND isfinite(Rating)),
s AS (
  SELECT productId,
    count(*) FILTER (WHERE NOT later) AS before_n,
    count(*) FILTER (WHERE later) AS after_n,
    avg(Rating) FILTER (WHERE NOT later) AS before_mean,
    avg(Rating) FILTER (WHERE later) AS after_mean,
    var_samp(Rating) FILTER (WHERE NOT later) AS before_var,
    var_samp(Rating) FILTER (WHERE later) AS after_var
  FROM c GROUP BY productId),
w AS (SELECT *, {_CP_T} AS t, {_CP_DF} AS df FROM s),
p AS (SELECT *, {student_t_p_sql('t', 'df')} AS p FROM w WHERE t IS NOT NULL),
k AS (SELECT *, p * count(*) OVER () / count(*) OVER (ORDER BY p) AS raised FROM p)
SELECT productId, before_n, after_n, before_mean, after_mean, t, df, p,
       min(raised) OVER (ORDER BY p DESC) AS adjusted_p
FROM k
"""

RATINGS_MONTHLY_PROFILE_SQL = f"""
WITH r AS (SELECT CAST(year({_DATE}) AS INTEGER) AS year, CAST(month({_DATE}) AS INTEGER) AS month,
                  CASE WHEN Rating IS NOT NULL AND NOT isnan(Rating) THEN Rating END AS rated,
                  productId, userId
           FROM product_ratings WHERE "timestamp" IS NOT NULL)
SELECT year, month, count(*) AS rows, count(rated) AS rated, avg(rated) AS mean_rating,
       var_samp(rated) AS var_rating, count(DISTINCT productId) AS products,
       count(DISTINCT userId) AS users
FROM r GROUP BY year, month
"""

RATINGS_QUALITY_REPORT_SQL = """
WITH pairs AS (
  SELECT userId, productId, count(DISTINCT (Rating, "timestamp")) AS variants
  FROM product_ratings WHERE userId IS NOT NULL AND productId IS NOT NULL
  GROUP BY userId, productId),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT userId, productId, Rating, "timestamp"
                                  FROM product_ratings))
SELECT count(*) AS rows,
  count(*) FILTER (WHERE userId IS NULL) AS null_user,
  count(*) FILTER (WHERE productId IS NULL) AS null_product,
  count(*) FILTER (WHERE Rating IS NULL) AS null_rating,
  count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
  count(*) FILTER (WHERE isnan(Rating)) AS nan_rating,
  count(*) FILTER (WHERE NOT isnan(Rating) AND (Rating < 1 OR Rating > 5)) AS out_of_range,
  count(*) FILTER (WHERE "timestamp" < 946684800 OR "timestamp" >= 1924992000) AS bad_timestamp,
  count(*) - (SELECT n FROM d) AS repeated_lines,
  (SELECT count(*) FROM pairs WHERE variants > 1) AS rerated_pairs
FROM product_ratings
"""

RATINGS_TOP_PRODUCTS_SQL = f"""
WITH c AS (
  SELECT productId, count(*) AS n,
         avg(CASE WHEN Rating IS NOT NULL AND NOT isnan(Rating) THEN Rating END) AS mean_rating
  FROM product_ratings WHERE {_PERIOD} AND productId IS NOT NULL GROUP BY productId)
SELECT CAST(row_number() OVER (ORDER BY n DESC, productId ASC) AS INTEGER) AS rank,
       productId, n, mean_rating
FROM c ORDER BY n DESC, productId ASC LIMIT 10
"""
