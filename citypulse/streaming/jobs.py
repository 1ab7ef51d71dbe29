"""Streaming jobs over raw files as they land.

Progress lives in a checkpoint folder, so a stopped job restarts where it left
off. Append jobs write through Spark's file sink, whose commit log keeps each
micro-batch exactly once. Count jobs keep their running totals in the
streaming state store (no watermark: a late row always updates its day, and the
keys are days x places, a bounded set) and upsert the changed rows into a
stored table by key, using the micro-batch id as commit id so a replayed batch
is skipped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.functions import airport_code
from citypulse.operators import airports as air
from citypulse.operators import cleaning
from citypulse.operators.geocoding import geocode_query
from citypulse.operators.spatial import locate_points
from citypulse.operators.zips import zone_zip_dim
from citypulse.schemas import FLIGHTS_RAW, LYFT_RAW, PERMITS_RAW, TAXI_RAW, UBER_RAW
from citypulse.sources.versioned import SlotTable


def _source(spark: SparkSession, folder: str, schema, files_per_batch: int | None,
            pattern: str | None) -> DataFrame:
    """Parquet files landing in ``folder`` (only names matching ``pattern`` when given)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_clean_trips(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Clean every raw taxi file under ``source`` into the append-only Parquet ``sink``.

    Runs until the files present are drained, then returns the sink's rows.
    """
    trips = cleaning.clean_taxi_trips(_source(spark, source, TAXI_RAW, files_per_batch, pattern))
    q = (trips.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(sink))
    _drain(q)
    return spark.read.parquet(sink)


def stream_dedup_permits(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Clean raw permit lines, emitting each distinct raw line once across all batches.

    The seen raw lines are kept in the state store; lines that fail the checks
    are dropped before they reach it.
    """
    raw = _source(spark, source, PERMITS_RAW, files_per_batch, pattern)
    out = cleaning.permit_output(cleaning.checked_permits(raw).dropDuplicates(PERMITS_RAW.names))
    q = (out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(sink))
    _drain(q)
    return spark.read.parquet(sink)


def _same_key(a: DataFrame, b: DataFrame, keys) -> Column:
    cond = None
    for k in keys:
        c = a[k].eqNullSafe(b[k])
        cond = c if cond is None else cond & c
    return cond


def _upsert_by_key(table: SlotTable, keys):
    def apply(batch: DataFrame, epoch_id: int) -> None:
        current = table.read()
        kept = current.join(batch, _same_key(current, batch, keys), "left_anti")
        table.commit(kept.unionByName(batch.select(*current.columns)), f"epoch-{epoch_id}")
    return apply


def _run_counts(counts: DataFrame, table: SlotTable, keys, checkpoint: str) -> DataFrame:
    q = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(_upsert_by_key(table, keys)).trigger(availableNow=True).start())
    _drain(q)
    return table.read()


def stream_airport_pickups_daily(spark: SparkSession, source: str, store: str, checkpoint: str,
                                 files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Running trips and passengers per (pickup day, airport zone) from raw taxi files."""
    trips = cleaning.clean_taxi_trips(_source(spark, source, TAXI_RAW, files_per_batch, pattern))
    counts = air.airport_pickups_daily(trips)
    table = SlotTable(spark, store, "day date, zone int, trips bigint, passengers bigint")
    return _run_counts(counts, table, ["day", "zone"], checkpoint)


def stream_flight_arrivals_daily(spark: SparkSession, source: str, store: str, checkpoint: str,
                                 files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Running arrivals per (flight date, airport zone) from raw flight files."""
    flights = cleaning.clean_flights(_source(spark, source, FLIGHTS_RAW, files_per_batch, pattern))
    counts = (flights.where(F.col("dest_zone").isNotNull())
              .groupBy(F.col("flight_date").alias("day"), F.col("dest_zone").alias("zone"))
              .agg(F.count(F.lit(1)).alias("flights"))
              .select("day", "zone", airport_code(F.col("zone")).alias("airport"), "flights"))
    table = SlotTable(spark, store, "day date, zone int, airport string, flights bigint")
    return _run_counts(counts, table, ["day", "zone"], checkpoint)


def stream_zip_pickup_counts(spark: SparkSession, source: str, zone_zip: DataFrame, store: str,
                             checkpoint: str, files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Running pickups per (pickup day, pickup ZIP), a null ZIP being its own group.

    ``zone_zip`` (location_id, zip) is a static table joined to each micro-batch;
    callers pass a stored copy so it is not recomputed per batch. It is broadcast
    when its (counted) size is within the dimension bound.
    """
    trips = cleaning.clean_taxi_trips(_source(spark, source, TAXI_RAW, files_per_batch, pattern))
    dim = zone_zip_dim(zone_zip, zone_zip.count()).select(F.col("zone").alias("pu_zone"), F.col("zip"))
    counts = (trips.join(dim, "pu_zone", "left")
              .groupBy(F.to_date("pickup_ts").alias("day"), "zip").agg(F.count(F.lit(1)).alias("n")))
    table = SlotTable(spark, store, "day date, zip string, n bigint")
    return _run_counts(counts, table, ["day", "zip"], checkpoint)


def stream_counts_by_zip(spark: SparkSession, sources: dict[str, tuple[str, str | None]], zone_zip: DataFrame,
                         query_zip: DataFrame, zip_areas: DataFrame, store: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Running rows per (dataset, ZIP) of taxi trips, Uber and Lyft rides and permits, in one stored table.

    ``sources`` names the folder and file pattern of each raw table: ``taxi_trips``, ``uber_pickups``,
    ``lyft_pickups`` and ``permits``. All four are read by one query with one checkpoint, so a restart
    resumes them together. Every trip and ride counts, however late; rides outside every ZIP area
    don't. A permit line counts once: the lines seen are remembered in the state store. ``zone_zip``
    (location_id, zip) and ``query_zip`` (query, zip: the ZIP of each geocoder query) are stored
    tables, read anew with every batch; a permit gets the ZIP known when it arrives.
    """
    stream = lambda name, schema: _source(spark, sources[name][0], schema, files_per_batch, sources[name][1])
    dim = zone_zip_dim(zone_zip, zone_zip.count()).select(F.col("zone").alias("pu_zone"), "zip")
    taxi = cleaning.clean_taxi_trips(stream("taxi_trips", TAXI_RAW)).join(dim, "pu_zone", "left").select(
        F.lit("taxi").alias("dataset"), "zip")
    rides = cleaning.clean_uber_pickups(stream("uber_pickups", UBER_RAW)).unionByName(
        cleaning.clean_lyft_pickups(stream("lyft_pickups", LYFT_RAW)))
    placed = locate_points(rides, zip_areas, "zipcode", "lon", "lat").where("match is not null").select(
        F.col("provider").alias("dataset"), F.col("match").alias("zip"))
    fresh = cleaning.checked_permits(stream("permits", PERMITS_RAW)).dropDuplicates(PERMITS_RAW.names)
    # Without a borough an address is not looked up.
    asked = cleaning.permit_output(fresh).select(F.when(F.col("borough").isNotNull(), geocode_query()).alias("query"))
    permits = asked.join(query_zip, "query", "left").select(F.lit("permits").alias("dataset"), "zip")
    counts = taxi.unionByName(placed).unionByName(permits).groupBy("dataset", "zip").agg(F.count(F.lit(1)).alias("n"))
    return _run_counts(counts, SlotTable(spark, store, "dataset string, zip string, n bigint"), ["dataset", "zip"], checkpoint)
