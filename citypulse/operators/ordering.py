"""Ordering and previews of report tables.

Reports are unordered DataFrames; these give the orders the exports and the
console views use. A global sort range-partitions the data, so it scales; a
preview keeps only its first rows (per-partition top rows, then one merge).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_nulls_last(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending by ``keys`` with nulls after every value (years, ZIPs, days)."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def sort_nulls_first(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending by ``keys`` with nulls before every value."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def busiest_first(df: DataFrame, count_col: str, key: str) -> DataFrame:
    """Rows by descending ``count_col``, ties by ascending ``key``; no cut-off."""
    return df.orderBy(F.col(count_col).desc(), F.col(key).asc_nulls_last())


def preview(df: DataFrame, order: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order`` (a preview is the feature, so it is capped)."""
    return df.orderBy(*order).limit(n)
