"""Streaming jobs over the raw tables of one input folder, with stable progress folders.

A rerun over the same folder resumes from the saved progress: files already
processed are not read again, and the result is the same table.
"""

from pyspark.sql import DataFrame, SparkSession

from citypulse.plans.inputs import Inputs
from citypulse.sources.tables import is_folder, table_path
from citypulse.sources.workspace import job_dir
from citypulse.streaming import jobs

# Files per micro-batch: a large backlog drains in bounded, restartable steps.
FILES_PER_BATCH = 1000


def _dirs(spark: SparkSession, job: str, base: str) -> tuple[str, str]:
    root = job_dir(spark, job, base)
    return f"{root}/out", f"{root}/checkpoint"


def _source(spark: SparkSession, base: str, table: str) -> tuple[str, dict]:
    """Where the files of a raw table land: in its own folder, or as a single file among others."""
    path = table_path(base, table)
    if is_folder(spark, path):
        return path, {"files_per_batch": FILES_PER_BATCH}
    return base, {"files_per_batch": FILES_PER_BATCH, "pattern": f"{table}.parquet"}


def stream_clean_trips(spark: SparkSession, base: str) -> DataFrame:
    source, files = _source(spark, base, "taxi_trips")
    return jobs.stream_clean_trips(spark, source, *_dirs(spark, "stream_clean_trips", base), **files)


def stream_dedup_permits(spark: SparkSession, base: str) -> DataFrame:
    source, files = _source(spark, base, "permits")
    return jobs.stream_dedup_permits(spark, source, *_dirs(spark, "stream_dedup_permits", base), **files)


def stream_airport_pickups_daily(spark: SparkSession, base: str) -> DataFrame:
    source, files = _source(spark, base, "taxi_trips")
    return jobs.stream_airport_pickups_daily(
        spark, source, *_dirs(spark, "stream_airport_pickups_daily", base), **files)


def stream_flight_arrivals_daily(spark: SparkSession, base: str) -> DataFrame:
    source, files = _source(spark, base, "flights")
    return jobs.stream_flight_arrivals_daily(
        spark, source, *_dirs(spark, "stream_flight_arrivals_daily", base), **files)


def stream_zip_pickup_counts(spark: SparkSession, base: str) -> DataFrame:
    source, files = _source(spark, base, "taxi_trips")
    zones = Inputs(spark, base).zones_to_zip.select("location_id", "zip")
    return jobs.stream_zip_pickup_counts(
        spark, source, zones, *_dirs(spark, "stream_zip_pickup_counts", base), **files)


def stream_counts_by_zip(spark: SparkSession, base: str) -> DataFrame:
    """Rows per ZIP of trips, rides and permits, kept current from all four streams."""
    i = Inputs(spark, base)
    tables = ("taxi_trips", "uber_pickups", "lyft_pickups", "permits")
    sources = {}
    for table in tables:
        folder, files = _source(spark, base, table)
        sources[table] = (folder, files.get("pattern"))
    return jobs.stream_counts_by_zip(
        spark, sources, i.zones_to_zip.select("location_id", "zip"), i.query_zips, i.zip_areas,
        *_dirs(spark, "stream_counts_by_zip", base), files_per_batch=FILES_PER_BATCH)
