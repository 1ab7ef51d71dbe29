"""Sinks: Parquet tables, single-file CSV exports and line output.

Sinks never overwrite: each writes into a folder that must not exist yet, so no
earlier output is ever removed. Jobs that replace their outputs on a rerun write
a new version (see ``citypulse.sources.versioned``).
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet into the new folder ``path``."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _csv(writer):
    # Text is written as it is: no trimming of surrounding spaces.
    return (writer.option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def write_csv_parts(df: DataFrame, path: str) -> None:
    """One headered CSV file per partition, written in parallel."""
    _csv(df.write.mode("errorifexists")).csv(path)


def write_single_csv(df: DataFrame, path: str, order_by: Sequence[str | Column] = ()) -> None:
    """One headered CSV file in folder ``path``, for small results such as aggregates.

    The rows are brought together into one task only here, at the export of an
    already aggregated table; facts are never written this way.
    """
    one = df.coalesce(1)
    if order_by:
        one = one.sortWithinPartitions(*order_by)
    _csv(one.write.mode("errorifexists")).csv(path)


def write_named_csv(df: DataFrame, folder: str, name: str, order_by: Sequence[str | Column] = ()) -> None:
    """One headered CSV file ``name`` in ``folder``, which must not hold it yet; for small results.

    Spark names its files itself, so the file is written beside its place first and then moved, on
    any Hadoop file system. The file is there as a whole or not at all.
    """
    parts = f"{folder}/_{name}-{uuid.uuid4().hex}"
    write_single_csv(df, parts, order_by)
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path
    system = path(parts).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    written = next(str(f.getPath()) for f in system.listStatus(path(parts)) if f.getPath().getName().endswith(".csv"))
    if system.exists(path(f"{folder}/{name}")) or not system.rename(path(written), path(f"{folder}/{name}")):
        raise FileExistsError(f"{folder}/{name}")
    system.delete(path(parts), True)  # the folder made above


def write_lines(df: DataFrame, path: str) -> None:
    """Each row as one comma-separated text line (CSV quoting where needed)."""
    df.select(F.to_csv(F.struct(*df.columns)).alias("value")).write.mode("errorifexists").text(path)
