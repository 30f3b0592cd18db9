"""Product-ratings exports.

An export is a headerless CSV with four positional columns. Every column is
nullable: malformed lines give nulls rather than failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import read_table

RATINGS_SCHEMA = T.StructType([
    T.StructField("userId", T.StringType(), True),
    T.StructField("productId", T.StringType(), True),
    T.StructField("Rating", T.DoubleType(), True),
    T.StructField("timestamp", T.LongType(), True),
])


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV scan with the fixed nullable ratings schema.

    Whitespace inside values is kept, so a user code with a leading space stays
    distinct from the same code without it.
    """
    return (spark.read.schema(RATINGS_SCHEMA)
            .option("header", "false")
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("nanValue", "NaN")
            .csv(path))


def write_ratings_csv(df: DataFrame, path: str) -> None:
    """Write ratings as a new headerless CSV export (the inverse of the reader)."""
    (df.select(*[F.col(f.name) for f in RATINGS_SCHEMA.fields])
       .write.mode("errorifexists")
       .option("header", "false")
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .option("nullValue", "")
       .option("emptyValue", '""')
       .csv(path))


def conform_ratings(df: DataFrame) -> DataFrame:
    """Cast a loaded table to the ratings schema, column by column."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in RATINGS_SCHEMA.fields])


def read_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``product_ratings`` table: export lines already split into columns."""
    return conform_ratings(read_table(spark, data_dir, "product_ratings"))
