"""Ride pickups close to licensed businesses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions import strip_text
from citypulse.operators.cleaning import licence_points, licences_with_industry

#: Pickups and businesses are near each other if both coordinates differ by at most so many millionths of a degree.
REACH = 2000


def _millionths(degrees: Column) -> Column:
    return F.round(F.round(degrees, 6) * 1_000_000).try_cast("long")


def located_businesses(raw: DataFrame) -> DataFrame:
    """Cleaned licences with a readable place: industry, start_date, end_date, lat, lon."""
    points = licence_points(raw).groupBy(strip_text(F.col("license_nbr")).alias("license_nbr")).agg(
        F.min(F.struct("lat", "lon")).alias("_at"))
    return licences_with_industry(raw).join(points, "license_nbr").select(
        "industry", "start_date", "end_date", "_at.lat", "_at.lon")


def _cell(millionths: str, reach: int) -> Column:
    return F.floor(F.col(millionths) / F.lit(reach))


def reached_cells(businesses: DataFrame, first: Column, last: Column, reach: int = REACH) -> DataFrame:
    """What the businesses of each industry reach of the cells around them, from ``first`` to ``last``.

    A business reaches all of its own cell, and of a neighbouring one the side towards itself: the
    places whose ``up * lat`` and ``right * lon`` are at most ``top`` and ``side``. Where another business
    of the industry reaches as much for as long, only one is kept, so that a crowd counts as a few.
    """
    around = lambda c: F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)])).alias(c)
    dated = businesses.where("start_date is not null and end_date is not null")
    places = dated.select("industry", F.greatest("start_date", first).alias("start_date"), F.least("end_date", last).alias("end_date"),
                          _millionths(F.col("lat")).alias("lat"), _millionths(F.col("lon")).alias("lon")).where(
        "start_date <= end_date and lat is not null and lon is not null").distinct()
    cells = (places.select("*", around("up")).select("*", around("right"))
             .groupBy("industry", (_cell("lat", reach) + F.col("up")).alias("row"), (_cell("lon", reach) + F.col("right")).alias("col"),
                      "up", "right", "start_date", "end_date", (F.col("up") * F.col("lat") + reach).alias("top"))
             .agg(F.max(F.col("right") * F.col("lon") + reach).alias("side")))
    before = lambda keys, *order: Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    cell = ["industry", "row", "col"]
    whole = (F.col("up") == 0) & (F.col("right") == 0)
    further = before([*cell, "up", "right", "start_date", "end_date"], F.desc("top"))
    longer = before(cell, "start_date", F.desc("end_date"), F.desc(whole))
    return (cells.withColumn("_best", F.max("side").over(further)).where("_best is null or side > _best")
            .withColumn("_until", F.max(F.when(whole, F.col("end_date"))).over(longer)).where("_until is null or end_date > _until")
            .drop("_best", "_until"))


def rides_near_industries(businesses: DataFrame, rides: DataFrame, reach: int = REACH) -> DataFrame:
    """Businesses and nearby rides of each industry: industry, businesses, rides, ride_share.

    A ride counts once for an industry if it is near at least one of its businesses whose licence
    runs on that day. Only the cells around a business are searched. Rides from the same spot on the
    same day are counted first and looked up together.
    """
    spots = rides.groupBy(F.to_date("pickup_ts").alias("day"), _millionths(F.col("lat")).alias("lat"),
                          _millionths(F.col("lon")).alias("lon")).agg(F.count(F.lit(1)).alias("n"))
    day = F.to_date("pickup_ts")
    period = rides.agg(F.struct(F.min(day).alias("first"), F.max(day).alias("last"))).scalar()
    reached = reached_cells(businesses, period["first"], period["last"], reach)
    near = (spots.select("*", _cell("lat", reach).alias("row"), _cell("lon", reach).alias("col")).join(reached, ["row", "col"])
            .where(F.col("day").between(F.col("start_date"), F.col("end_date"))
                   & (F.col("up") * F.col("lat") <= F.col("top")) & (F.col("right") * F.col("lon") <= F.col("side")))
            .select("industry", "day", "lat", "lon", "n").distinct())
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    counted = businesses.select("industry", one.alias("businesses"), none.alias("rides")).unionAll(
        near.select("industry", none, "n")).groupBy("industry").agg(
        F.sum("businesses").alias("businesses"), F.sum("rides").alias("rides"))
    total = rides.agg(F.count(F.lit(1)).alias("n")).scalar()
    return counted.select("industry", "businesses", "rides", F.coalesce(F.try_divide("rides", total), F.lit(0.0)).alias("ride_share"))
