"""Bounded-error estimates: busiest zones, distinct addresses, daily quantiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.operators.airports import AIRPORT_ZONE_IDS


def busiest_pickup_zones(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` zones with the most pickups and their counts.

    Zones are few, so the counts are exact: a map-side combined aggregate sends
    one partial count per zone and task through the shuffle whatever the skew,
    and exact counts meet any error bound. The top ``k`` is the report itself.
    """
    per_zone = trips.groupBy(F.col("pu_zone").alias("zone")).agg(F.count(F.lit(1)).alias("est_pickups"))
    return per_zone.orderBy(F.col("est_pickups").desc(), F.col("zone").asc()).limit(k)


def distinct_addresses_per_borough(permits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct address texts per borough (null borough own row)."""
    return permits.groupBy("borough").agg(
        F.approx_count_distinct("address", rsd).cast("long").alias("est_addresses"))


def daily_trip_quantiles(pickups_daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of daily pickups per airport zone (values from the data)."""
    q = pickups_daily.where(F.col("zone").isin(AIRPORT_ZONE_IDS)).groupBy("zone").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.percentile_approx("trips", [0.5, 0.9], accuracy).alias("q"))
    return q.select("zone", "n_days", F.get("q", 0).cast("long").alias("p50"),
                    F.get("q", 1).cast("long").alias("p90"))
