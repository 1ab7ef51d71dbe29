"""Map-ready tables: multi-part shapes with activity figures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_shapes(shapes: DataFrame, key: str) -> DataFrame:
    """Each key's polygon parts as one multi-part shape, parts ordered by object_id.

    The group of a key holds only that key's shape rows, a handful of parts.
    """
    g = shapes.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("object_id", "rings"))).alias("_p"))
    return g.select(key, F.size("_p").cast("int").alias("n_parts"),
                    F.transform("_p", lambda p: p.rings).alias("parts"))


def zip_activity(zip_shapes: DataFrame, counts: DataFrame) -> DataFrame:
    """Every ZIP area with its licence, permit and taxi pickup counts (null when none)."""
    wide = (counts.where(F.col("zip").isNotNull() & F.col("dataset").isin("licences", "permits", "taxi"))
            .groupBy("zip").pivot("dataset", ["licences", "permits", "taxi"]).agg(F.first("n")))
    return (zip_shapes.join(wide.withColumnRenamed("zip", "zipcode"), "zipcode", "left")
            .select("zipcode", "n_parts", "parts", "licences", "permits", F.col("taxi").alias("pickups")))


def zone_activity(zones: DataFrame, pickups_paired: DataFrame, dropoffs_paired: DataFrame) -> DataFrame:
    """Every taxi zone with its airport pickup, drop-off and flight totals.

    Each side is summed to one row per zone before the joins, so no side
    multiplies another.
    """
    shapes = collect_shapes(zones, "location_id")
    attrs = zones.groupBy("location_id").agg(F.first("zone").alias("zone"), F.first("borough").alias("borough"))
    pu = pickups_paired.groupBy(F.col("zone").alias("location_id")).agg(
        F.sum("trips").alias("pickup_trips"), F.sum("flights").alias("arrival_flights"))
    do = dropoffs_paired.groupBy(F.col("zone").alias("location_id")).agg(
        F.sum("trips").alias("dropoff_trips"), F.sum("flights").alias("departure_flights"))
    return (attrs.join(shapes, "location_id").join(pu, "location_id", "left").join(do, "location_id", "left")
            .select("location_id", "zone", "borough", "parts", "pickup_trips", "arrival_flights",
                    "dropoff_trips", "departure_flights"))


def airport_zone_totals(zones: DataFrame, pickups_paired: DataFrame, dropoffs_paired: DataFrame) -> DataFrame:
    """Per airport zone: its borough, its name when all its shape rows agree, and the
    trips, passengers and flights of both directions summed over all paired days.

    Each direction is summed to one row per zone before the join, so neither side
    multiplies the other.
    """
    names = zones.groupBy("location_id").agg(
        F.when(F.min("zone") == F.max("zone"), F.min("zone")).alias("zone"),
        F.when(F.min("borough") == F.max("borough"), F.min("borough")).alias("borough"))
    pu = pickups_paired.groupBy(F.col("zone").alias("location_id")).agg(
        F.sum("trips").alias("pickup_trips"), F.sum("passengers").alias("pickup_passengers"),
        F.sum("flights").alias("arrival_flights"))
    do = dropoffs_paired.groupBy(F.col("zone").alias("location_id")).agg(
        F.sum("trips").alias("dropoff_trips"), F.sum("passengers").alias("dropoff_passengers"),
        F.sum("flights").alias("departure_flights"))
    sides = pu.join(do, "location_id", "full")
    return sides.join(names, "location_id", "left").select(
        "location_id", "zone", "borough", "pickup_trips", "pickup_passengers", "arrival_flights",
        "dropoff_trips", "dropoff_passengers", "departure_flights")
