"""A stored table of points already placed in ZIP areas, which grows by new points only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators.spatial import locate_points
from citypulse.sources.versioned import VersionLog
from citypulse.sources.workspace import fingerprint, state_root

POINT_SCHEMA = "lat double, lon double, zip string"


def store_placed_points(spark: SparkSession, points: DataFrame, zip_areas: DataFrame, root: str | None = None) -> DataFrame:
    """Place those distinct (lat, lon) of ``points`` that are not stored yet, and return all stored ones.

    Points outside every area are stored too, with a null ZIP, so that they are not tried again. Each
    call adds one folder to the table and then logs it: a stop before that leaves the table as it was,
    and the next call places the same points anew. Other ZIP areas get a table of their own.
    """
    log = VersionLog(spark, root or f"{state_root(spark)}/placed_points/{fingerprint(zip_areas)}")
    stored = _stored(spark, log)
    fresh = points.select("lat", "lon").distinct().join(stored, ["lat", "lon"], "left_anti")
    folder = log.new_folder()
    locate_points(fresh, zip_areas, "zipcode", "lon", "lat").select("lat", "lon", F.col("match").alias("zip")).write.parquet(folder)
    if spark.read.schema(POINT_SCHEMA).parquet(folder).isEmpty():
        return stored
    log.commit(folder)
    return _stored(spark, log)


def _stored(spark: SparkSession, log: VersionLog) -> DataFrame:
    folders = log.folders()
    return spark.read.schema(POINT_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], POINT_SCHEMA)
