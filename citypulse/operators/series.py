"""Joined daily series per ZIP with z-scores over the whole joined series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def detail(daily: DataFrame, dataset: str, name: str) -> DataFrame:
    """Detail rows of one dataset of the daily ZIP counts, with a non-null ZIP."""
    return (daily.where((F.col("dataset") == dataset) & ~F.col("is_subtotal") & F.col("zip").isNotNull())
            .select("day", "zip", F.col("n").alias(name)))


def with_zscores(series: DataFrame, cols) -> DataFrame:
    """Add ``<col>_z`` = (value - mean) / sample deviation for each column.

    Mean and deviation are taken once over all rows (nulls ignored) and enter the
    row-level projection as one scalar subquery, so no row is shuffled to compute
    them. A null value, or a null or zero deviation, gives a null z-score.
    """
    moments = series.agg(F.struct(*[
        F.struct(F.avg(c).alias("mean"), F.stddev_samp(c).alias("sd")).alias(c) for c in cols
    ]).alias("m")).scalar()
    out = series
    for c in cols:
        m = moments[c]
        out = out.withColumn(c + "_z", F.when(m["sd"] != 0, F.try_divide(F.col(c) - m["mean"], m["sd"])))
    return out


def joined_series(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Two daily ZIP series side by side on (day, zip)."""
    return left.join(right, ["day", "zip"], how)
