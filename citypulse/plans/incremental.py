"""Incremental upkeep of stored tables as new raw batches arrive."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators import airports as air
from citypulse.operators import cleaning, geocoding
from citypulse.plans.inputs import Inputs
from citypulse.sources.tables import read_stored
from citypulse.sources.versioned import SlotTable
from citypulse.sources.workspace import job_dir

DAILY_SCHEMA = "day date, zone int, trips bigint, passengers bigint"
ADDRESS_SCHEMA = "borough string, address string, query string"
REPLY_SCHEMA = "query string, fetched_at timestamp_ntz, status_code int, reply string"
MAP_SCHEMA = "borough string, address string, zip string, source string"


_MONTH_LOG = "year int, month int, v string, seq long"


def rewrite_months(raw_trips: DataFrame, store: str) -> DataFrame:
    """Clean ``raw_trips`` and store them divided by pickup year and month.

    Each run appends its months as new partitions ``year=/month=/v=<run>`` and
    then records, in an append-only log, that those versions are current. The
    stored table is the current version of every month, so a run replaces
    exactly the months present in its cleaned input, every other month keeps its
    earlier version, and running the same input twice changes nothing. Nothing
    is deleted; a run that stops before its log row leaves no visible change.
    A month with many trips is written by several tasks.
    """
    spark = raw_trips.sparkSession
    run = uuid.uuid4().hex
    trips = (cleaning.clean_taxi_trips(raw_trips)
             .withColumn("year", F.year("pickup_ts")).withColumn("month", F.month("pickup_ts"))
             .withColumn("v", F.lit(run)))
    (trips.hint("rebalance", F.col("year"), F.col("month")).write.mode("append")
     .partitionBy("year", "month", "v").parquet(f"{store}/trips"))
    present = (spark.read.parquet(f"{store}/trips").where(F.col("v") == run)
               .select("year", "month").distinct().collect())
    log = _month_log(spark, store)
    seq = (log.agg(F.max("seq")).first()[0] or 0) + 1
    spark.createDataFrame([(r.year, r.month, run, seq) for r in present], _MONTH_LOG).write.mode(
        "append").parquet(f"{store}/_months")
    return stored_months(spark, store)


def _month_log(spark: SparkSession, store: str) -> DataFrame:
    return read_stored(spark, f"{store}/_months", _MONTH_LOG)


def stored_months(spark: SparkSession, store: str) -> DataFrame:
    """The current version of every stored month (partition pruning skips the rest)."""
    log = _month_log(spark, store)
    latest = log.groupBy("year", "month").agg(F.max_by("v", "seq").alias("v")).collect()
    keys = [f"{r.year}:{r.month}:{r.v}" for r in latest]
    if not keys:
        return spark.createDataFrame([], "vendor_id int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, "
                                         "passengers int, pu_zone int, do_zone int, year int, month int")
    t = spark.read.parquet(f"{store}/trips")
    return t.where(F.concat_ws(":", "year", "month", "v").isin(keys)).drop("v")


def rewrite_trip_months(spark: SparkSession, base: str) -> DataFrame:
    """Store all cleaned trips of ``base`` by pickup month in a stable folder."""
    return rewrite_months(Inputs(spark, base).raw("taxi_trips"), job_dir(spark, "trip_months", base))


def merge_daily_pickups(spark: SparkSession, store: str, raw_batch: DataFrame, batch_id: str) -> bool:
    """Add one batch of raw trips to the stored daily airport pickups table.

    The batch's cleaned airport pickups are counted per (day, zone) and summed
    with the stored rows, creating missing rows; late trips update old days. A
    batch id already merged is skipped. Returns whether the batch was merged.
    """
    table = SlotTable(spark, store, DAILY_SCHEMA)
    if table.committed(batch_id):
        return False
    add = air.airport_pickups_daily(cleaning.clean_taxi_trips(raw_batch))
    merged = (table.read().unionByName(add).groupBy("day", "zone")
              .agg(F.sum("trips").alias("trips"), F.sum("passengers").alias("passengers")))
    return table.commit(merged, batch_id)


def daily_pickups_table(spark: SparkSession, store: str) -> DataFrame:
    return SlotTable(spark, store, DAILY_SCHEMA).read()


def upsert_address_batch(spark: SparkSession, store: str, raw_permits: DataFrame, replies: DataFrame,
                         zip_areas: DataFrame, batch_id: str) -> None:
    """Fold one batch of raw permits and geocoder replies into the address-to-ZIP table.

    Three stored tables are kept: the distinct addresses seen, the newest usable
    reply per query, and the map itself. Only pairs touched by the batch (a new
    address, or a query with a reply in the batch) are resolved again; their old
    rows are removed and the ones that still resolve are inserted, so a pair can
    gain, change or lose its row. Every step is idempotent, so replaying a batch,
    or resuming one that stopped between steps, changes nothing.
    """
    addresses = SlotTable(spark, f"{store}/addresses", ADDRESS_SCHEMA)
    latest = SlotTable(spark, f"{store}/replies", REPLY_SCHEMA)
    amap = SlotTable(spark, f"{store}/map", MAP_SCHEMA)

    new_addr = (geocoding.distinct_addresses(cleaning.clean_permits(raw_permits))
                .where(F.col("borough").isNotNull()).select("borough", "address", "query"))
    new_rep = geocoding.latest_usable_replies(replies)
    if not addresses.committed(batch_id):
        addresses.commit(addresses.read().unionByName(new_addr).distinct(), batch_id)
    if not latest.committed(batch_id):
        latest.commit(geocoding.latest_usable_replies(latest.read().unionByName(new_rep)), batch_id)
    if amap.committed(batch_id):
        return
    touched = new_addr.select("query").unionByName(new_rep.select("query")).distinct()
    affected = addresses.read().join(touched, "query", "left_semi")
    resolved = geocoding.resolve_addresses(affected, latest.read(), zip_areas)
    kept = amap.read().join(affected.select("borough", "address"), ["borough", "address"], "left_anti")
    amap.commit(kept.unionByName(resolved), batch_id)


def address_zip_table(spark: SparkSession, store: str) -> DataFrame:
    return SlotTable(spark, f"{store}/map", MAP_SCHEMA).read()
