"""ZIP-level enrichment, counts and comparisons.

Trips reach ZIP codes through their zones. Wherever only counts are needed the
trips are first counted per zone (a map-side combined aggregate over a few
hundred keys), and only those counts are mapped to ZIPs, so no raw trip row is
ever joined or shuffled by ZIP.
"""

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from citypulse.constants import ACTIVE_STATUS, AIRPORT_ZIPS, DEFAULT_YEAR

# A zone-to-ZIP table with at most this many rows is broadcast.
MAX_BROADCAST_ZONES = 1_000_000


def zone_zip_dim(zone_zip: DataFrame, bound_rows: int) -> DataFrame:
    """The (zone, zip) dimension, broadcast when its proven row bound is small."""
    dim = zone_zip.select(F.col("location_id").alias("zone"), "zip")
    return F.broadcast(dim) if bound_rows <= MAX_BROADCAST_ZONES else dim


def trips_with_zips(trips: DataFrame, dim: DataFrame) -> DataFrame:
    """Every trip with the ZIPs of its pickup and drop-off zones (null when unmapped)."""
    pu = dim.select(F.col("zone").alias("pu_zone"), F.col("zip").alias("pu_zip"))
    do = dim.select(F.col("zone").alias("do_zone"), F.col("zip").alias("do_zip"))
    return trips.join(pu, "pu_zone", "left").join(do, "do_zone", "left").select(
        "vendor_id", "pickup_ts", "dropoff_ts", "passengers", "pu_zone", "do_zone", "pu_zip", "do_zip")


def pickups_by_zip(trips: DataFrame, dim: DataFrame, extra_keys=()) -> DataFrame:
    """Trip counts per pickup ZIP (and ``extra_keys``), counted per zone first."""
    per_zone = trips.groupBy("pu_zone", *extra_keys).agg(F.count(F.lit(1)).alias("n"))
    mapped = per_zone.join(dim.select(F.col("zone").alias("pu_zone"), F.col("zip")), "pu_zone", "left")
    return mapped.groupBy(F.col("zip"), *extra_keys).agg(F.sum("n").alias("n"))


def trip_flows(trips: DataFrame, dim: DataFrame) -> DataFrame:
    """Trips and passengers per pickup month from each pickup ZIP to each drop-off ZIP.

    Trips are counted per pair of zones first; a zone without ZIP is counted under null.
    """
    keys = [F.year("pickup_ts").alias("year"), F.month("pickup_ts").alias("month")]
    per_zones = trips.groupBy(*keys, "pu_zone", "do_zone").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("passengers").alias("passengers"))
    pu, do = (dim.select(F.col("zone").alias(f"{end}_zone"), F.col("zip").alias(f"{end}_zip")) for end in ("pu", "do"))
    return per_zones.join(pu, "pu_zone", "left").join(do, "do_zone", "left").groupBy(
        "year", "month", "pu_zip", "do_zip").agg(F.sum("trips").alias("trips"), F.sum("passengers").alias("passengers"))


def active_licences_by_zip(licences: DataFrame) -> DataFrame:
    """Licences whose status is exactly 'Active', per ZIP, whatever their dates."""
    return (licences.where(F.col("status") == ACTIVE_STATUS)
            .groupBy("zip").agg(F.count(F.lit(1)).alias("n")))


def pickups_vs_active_licences(pickups: DataFrame, active: DataFrame) -> DataFrame:
    """All-time pickups per pickup ZIP beside that ZIP's active licences."""
    return (pickups.select("zip", F.col("n").alias("pickups"))
            .join(active.select("zip", F.col("n").alias("active_licences")), "zip", "left"))


def _year_range(c: str, year: int):
    return (F.col(c) >= F.make_date(F.lit(year), F.lit(1), F.lit(1))) & \
        (F.col(c) < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)))


def ts_year_range(c: str, year: int):
    """Whether timestamp ``c`` lies in ``year``, as limits that a Parquet scan can skip row groups by."""
    lo = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hi = F.make_timestamp_ntz(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return (F.col(c) >= lo) & (F.col(c) < hi)


def pickups_in_year_by_zip(trips: DataFrame, dim: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Pickups in ``year`` per non-null pickup ZIP."""
    return (pickups_by_zip(trips.where(ts_year_range("pickup_ts", year)), dim)
            .where(F.col("zip").isNotNull()))


def permits_vs_pickups(permits_zip: DataFrame, pickups_year: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per ZIP, permits starting in ``year`` beside pickups in ``year``; both sides needed."""
    p = (permits_zip.where(F.col("zip").isNotNull() & ts_year_range("start_ts", year))
         .groupBy("zip").agg(F.count(F.lit(1)).alias("permits")))
    return p.join(pickups_year.select("zip", F.col("n").alias("pickups")), "zip", "inner")


def licences_vs_pickups(licences: DataFrame, pickups_year: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per ZIP, licences active during ``year`` beside pickups in ``year``."""
    active = licences.where((F.col("status") == ACTIVE_STATUS) & (F.year("start_date") <= year)
                            & (F.year("end_date") >= year))
    lic = active.groupBy("zip").agg(F.count(F.lit(1)).alias("licences"))
    return lic.join(pickups_year.select("zip", F.col("n").alias("pickups")), "zip", "inner")


def rank_by_activity(permits_cmp: DataFrame, licences_cmp: DataFrame) -> DataFrame:
    """ZIPs ranked by permits and by licences, busiest first; ties share a rank.

    The window is partitioned by measure; each partition holds at most one row per
    ZIP code, a bounded set.
    """
    both = (permits_cmp.select(F.lit("permits").alias("measure"), "zip", F.col("permits").alias("n"), "pickups")
            .unionByName(licences_cmp.select(F.lit("licences").alias("measure"), "zip",
                                             F.col("licences").alias("n"), "pickups")))
    w = Window.partitionBy("measure").orderBy(F.col("n").desc())
    return both.withColumn("rank", F.rank().over(w).cast("int"))


def top_pickup_zips(pickups_vs_active: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` ZIPs with the most pickups, numbered by position (a top-k report)."""
    top = (pickups_vs_active.where(F.col("zip").isNotNull())
           .orderBy(F.col("pickups").desc(), F.col("zip").asc()).limit(n))
    w = Window.orderBy(F.col("pickups").desc(), F.col("zip").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "zip", "pickups", "active_licences")


def busiest_zips(pickups: DataFrame, permits: DataFrame, active_licences: DataFrame) -> DataFrame:
    """All ZIPs of three (zip, n) tables by falling pickups, then by ZIP; those without pickups come last.

    A count that a ZIP lacks is null. There is one row per ZIP code, so numbering them in one task is cheap.
    """
    found = None
    for name, counts in (("pickups", pickups), ("permits", permits), ("active_licences", active_licences)):
        counts = counts.where(F.col("zip").isNotNull()).select("zip", F.col("n").alias(name))
        found = counts if found is None else found.join(counts, "zip", "full")
    w = Window.orderBy(F.col("pickups").desc_nulls_last(), F.col("zip").asc())
    return found.select(F.row_number().over(w).cast("int").alias("position"), "zip", "pickups", "permits", "active_licences")


def airport_zip_pickups_daily(trips: DataFrame, dim: DataFrame) -> DataFrame:
    """Pickups per day in the airport ZIP codes, counted per (day, zone) first."""
    # ``dim`` carries the broadcast decision of ``zone_zip_dim``; a filter keeps it.
    airport_zones = dim.where(F.col("zip").isin(list(AIRPORT_ZIPS)))
    per = (trips.join(airport_zones.select(F.col("zone").alias("pu_zone"), "zip"), "pu_zone", "inner")
           .groupBy(F.to_date("pickup_ts").alias("day"), "zip").agg(F.count(F.lit(1)).alias("n")))
    return per


def counts_by_zip(permit_zip_counts: DataFrame, licences: DataFrame, taxi_zip_counts: DataFrame,
                  rides_zip: DataFrame) -> DataFrame:
    """Rows per ZIP for permits, licences (any status), taxi pickups, Uber and Lyft."""
    lic = licences.groupBy("zip").agg(F.count(F.lit(1)).alias("n"))
    rides = rides_zip.groupBy("provider", "zip").agg(F.count(F.lit(1)).alias("n"))
    return (permit_zip_counts.select(F.lit("permits").alias("dataset"), "zip", "n")
            .unionByName(lic.select(F.lit("licences").alias("dataset"), "zip", "n"))
            .unionByName(taxi_zip_counts.select(F.lit("taxi").alias("dataset"), "zip", "n"))
            .unionByName(rides.select(F.col("provider").alias("dataset"), "zip", "n")))


def rows_per_year(df: DataFrame, dataset: str, c: str) -> DataFrame:
    """(dataset, year, n): rows of ``df`` per calendar year of column ``c``."""
    return df.groupBy(F.year(c).alias("year")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(dataset).alias("dataset"), "year", "n")


def counts_by_year(permits: DataFrame, licences: DataFrame, trips: DataFrame, rides_zip: DataFrame) -> DataFrame:
    """Rows per calendar year: permits by start, licences by expiry, taxi and rides by pickup."""
    per_year = rows_per_year
    rides = rides_zip.groupBy(F.col("provider").alias("dataset"), F.year("day").alias("year")).agg(
        F.count(F.lit(1)).alias("n"))
    return (per_year(permits, "permits", "start_ts")
            .unionByName(per_year(licences, "licences", "end_date"))
            .unionByName(per_year(trips, "taxi", "pickup_ts"))
            .unionByName(rides.select("dataset", "year", "n")))


def permit_zip_counts(addresses: DataFrame, address_zip: DataFrame) -> DataFrame:
    """Permits per ZIP (null ZIP included) from per-address counts, not permit rows."""
    return (addresses.join(address_zip.select("borough", "address", "zip"), ["borough", "address"], "left")
            .groupBy("zip").agg(F.sum("n_permits").alias("n")))


def daily_zip_counts(permits_zip: DataFrame, trips: DataFrame, dim: DataFrame, licences: DataFrame) -> DataFrame:
    """Daily counts per ZIP for permits, taxi pickups and licences, plus flagged subtotals.

    Subtotals are summed from the detail rows, so each source is read once.
    """
    permits = permits_zip.groupBy(F.to_date("start_ts").alias("day"), "zip").agg(F.count(F.lit(1)).alias("n"))
    taxi = pickups_by_zip(trips.withColumn("day", F.to_date("pickup_ts")), dim, ["day"])
    lic = licences.groupBy(F.col("start_date").alias("day"), "zip").agg(F.count(F.lit(1)).alias("n"))
    detail = (permits.select(F.lit("permits").alias("dataset"), "day", "zip", "n")
              .unionByName(taxi.select(F.lit("taxi").alias("dataset"), "day", "zip", "n"))
              .unionByName(lic.select(F.lit("licences").alias("dataset"), "day", "zip", "n")))
    subtotal = detail.groupBy("dataset", "zip").agg(F.sum("n").alias("n"))
    return (detail.select("dataset", "day", "zip", F.lit(False).alias("is_subtotal"), "n")
            .unionByName(subtotal.select("dataset", F.lit(None).cast("date").alias("day"), "zip",
                                         F.lit(True).alias("is_subtotal"), "n")))


def daily_counts(permits: DataFrame, trips: DataFrame) -> DataFrame:
    """City-wide permits per start date and pickups per pickup date."""
    p = permits.groupBy(F.to_date("start_ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    t = trips.groupBy(F.to_date("pickup_ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    return (p.select(F.lit("permits").alias("dataset"), "day", "n")
            .unionByName(t.select(F.lit("taxi").alias("dataset"), "day", "n")))


def permits_in_known_zips(permit_zip_counts_df: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Permits per ZIP, for ZIPs that have a shape; several shape rows count once."""
    known = zip_areas.select(F.col("zipcode").alias("zip")).distinct()
    return permit_zip_counts_df.where(F.col("zip").isNotNull()).join(known, "zip", "left_semi")


def lookup_by_zip(counts: DataFrame, dataset: str, zip_code: str) -> DataFrame:
    """The count of one dataset at one ZIP; an unknown ZIP gives no row, never a zero."""
    return counts.where((F.col("dataset") == F.lit(dataset)) & (F.col("zip") == F.lit(zip_code.strip(" "))))


def lookup_by_year(counts: DataFrame, dataset: str, year: int) -> DataFrame:
    """The count of one dataset in one year; a year without rows gives no row."""
    return counts.where((F.col("dataset") == F.lit(dataset)) & (F.col("year") == F.lit(int(year))))
