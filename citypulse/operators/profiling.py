"""Profile report: row counts, columns, month histograms and licence ZIP counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def _month_name(c: str):
    """Upper-case English month name of a time column."""
    return F.upper(F.date_format(F.col(c), "MMMM"))


def column_rows(dataset: str, metric: str, columns) -> DataFrame | list:
    """(dataset, metric, column name, position) rows for a column list."""
    return [(dataset, metric, name, i) for i, name in enumerate(columns)]


def month_histogram(df: DataFrame, dataset: str, cols) -> DataFrame:
    """Rows per upper-case month name of each time column, years pooled.

    The time columns are unpivoted into one column so a single grouped aggregate
    covers all of them.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("timestamp_ntz").alias("t")) for c in cols
    ])).alias("m")).select(F.col("m.c").alias("_c"), F.col("m.t").alias("_t")).where(F.col("_t").isNotNull())
    return stacked.groupBy("_c", _month_name("_t").alias("_m")).agg(F.count(F.lit(1)).alias("value")).select(
        F.lit(dataset).alias("dataset"), F.lit("month").alias("metric"),
        F.concat("_c", F.lit(":"), "_m").alias("key"), "value")


def zip_histogram(licences: DataFrame) -> DataFrame:
    return licences.groupBy("zip").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("licences").alias("dataset"), F.lit("zip").alias("metric"), F.col("zip").alias("key"), "value")
