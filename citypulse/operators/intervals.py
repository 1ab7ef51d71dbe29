"""Counting points in time intervals, without a row for every pair of point and interval.

How many points lie in an interval is how many lie before its end, less those before its start. So
only running totals at the ends of intervals are needed. They come in two steps, whole days first
and then the seconds of one day, so that no window has more than the days of a calendar or the
seconds of a day, however busy a key is.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def totals_before(points: DataFrame, moments: DataFrame, key: str, at: str) -> DataFrame:
    """For each distinct (``key``, ``at``) of ``moments``, how many ``points`` of that key are earlier.

    Returns key, at and ``before``. Points and moments without key or time are left out.
    """
    marked = (points.select(key, at, F.lit(1).alias("n"), F.lit(False).alias("asked"))
              .union(moments.select(key, at, F.lit(0).alias("n"), F.lit(True).alias("asked")))
              .where(F.col(key).isNotNull() & F.col(at).isNotNull()))
    seconds = marked.groupBy(key, at).agg(F.sum("n").alias("n"), F.max("asked").alias("asked")).withColumn(
        "_day", F.to_date(at))
    earlier = lambda keys, order: F.coalesce(F.sum("n").over(
        Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = (seconds.groupBy(key, "_day").agg(F.sum("n").alias("n"), F.max("asked").alias("asked"))
            .withColumn("_days_before", earlier([key], "_day")).where("asked").select(key, "_day", "_days_before"))
    # Days that no interval begins or ends on have done their part now.
    return (seconds.join(days, [key, "_day"]).withColumn("_before", earlier([key, "_day"], at)).where("asked")
            .select(key, at, (F.col("_days_before") + F.col("_before")).alias("before")))


def count_in_intervals(points: DataFrame, intervals: DataFrame, key: str, at: str,
                       counts: dict[str, tuple]) -> DataFrame:
    """``intervals`` (distinct rows) with one column for each of ``counts``: name -> (start, end) columns.

    A point counts in every interval of its key that it is in: at or after the start, before the
    end. An interval that ends no later than it starts holds none.
    """
    columns = intervals.columns
    ends = [F.struct(F.lit(name).alias("name"), F.lit(sign).alias("sign"), side.alias(at))
            for name, (start, end) in counts.items() for sign, side in ((-1, start), (1, end))]
    sides = intervals.withColumn("_end", F.explode(F.array(*ends))).select(*columns, "_end.*")
    found = sides.join(totals_before(points, sides, key, at), [key, at], "left")
    total = lambda name: F.sum(F.when(F.col("name") == name, F.col("sign") * F.col("before")).otherwise(0))
    sums = found.groupBy(*columns).agg(*[total(name).alias(name) for name in counts])
    return reduce(lambda df, c: df.withColumn(c[0], F.when(c[1][0] < c[1][1], F.col(c[0])).otherwise(0).cast("long")),
                  counts.items(), sums)


def event_dropoff_lift(permits: DataFrame, trips: DataFrame) -> DataFrame:
    """Every permitted event with the drop-offs in its ZIP while it runs, and in the same hours a week before.

    ``permits`` have permit_id, zip, start_ts and end_ts; lines equal in these are one event, and
    events without ZIP are left out. ``trips`` have do_zip and dropoff_ts.
    """
    events = permits.where("zip is not null").select("permit_id", "zip", "start_ts", "end_ts").distinct()
    week = F.expr("interval 7 days")
    start, end = F.col("start_ts"), F.col("end_ts")
    drops = trips.select(F.col("do_zip").alias("zip"), F.col("dropoff_ts").alias("at"))
    return count_in_intervals(drops, events, "zip", "at", {
        "dropoffs": (start, end), "dropoffs_week_before": (start - week, end - week)})
