"""When taxis are wanted: days of unusual demand, and the hours after landings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.constants import AIRPORT_ZONES, FLIGHT_DATE_FORMATS, TRIP_YEARS
from citypulse.functions import airport_code, airport_zone, parse_date
from citypulse.functions.stats import pearson

#: A day is compared with the same weekday of so many weeks before.
WEEKS = 8
_FIRST, _LAST = f"{TRIP_YEARS[0]}-01-01", f"{TRIP_YEARS[1]}-12-31"
_HHMM = r"^([01][0-9]|2[0-3])[0-5][0-9]\z"


def unusual_days(pickups: DataFrame, permits: DataFrame, least: float = 3.0) -> DataFrame:
    """Days with far more or fewer pickups in a ZIP than usual: day, zip, pickups, usual, score, events.

    ``pickups`` has one row per (day, zip); a ZIP's missing days had none. ``usual`` is the mean of
    the same weekday in the eight weeks before, and ``score`` the distance from it in sample
    deviations of these eight days (1 pickup at least). Days that score ``least`` or more, up or
    down, are returned. ``events`` counts the different permits (permit_id, zip, start_ts, end_ts)
    there on that day.
    """
    first, last = F.lit(_FIRST).cast("date"), F.lit(_LAST).cast("date")
    calendar = (pickups.where(F.col("zip").isNotNull()).select("zip").distinct()
                .select("zip", F.explode(F.sequence(first, last)).alias("day")))
    # One row a day for each ZIP: a window never holds more than the days of the calendar.
    by_zip = Window.partitionBy("zip").orderBy("day")
    before = [F.lag("pickups", 7 * week).over(by_zip) for week in range(1, WEEKS + 1)]
    days = (calendar.join(pickups, ["zip", "day"], "left")
            .select("day", "zip", F.coalesce("pickups", F.lit(0)).cast("long").alias("pickups"))
            .select("*", F.array(*before).alias("_before")).where(F.get("_before", F.lit(WEEKS - 1)).isNotNull()))
    total = F.aggregate("_before", F.lit(0).cast("long"), lambda a, x: a + x)
    squares = F.aggregate("_before", F.lit(0).cast("long"), lambda a, x: a + x * x)
    spread = F.sqrt((WEEKS * F.col("_squares") - F.col("_total") * F.col("_total")) / (WEEKS * (WEEKS - 1)))
    found = (days.select("day", "zip", "pickups", total.alias("_total"), squares.alias("_squares"))
             .select("day", "zip", "pickups", (F.col("_total") / WEEKS).alias("usual"), spread.alias("_spread"))
             .select("day", "zip", "pickups", "usual",
                     F.round((F.col("pickups") - F.col("usual")) / F.greatest("_spread", F.lit(1.0)), 6).alias("score"))
             .where(F.abs("score") >= least))
    # Lines of one permit often repeat; each span of days is spread over the calendar once.
    spans = permits.select("permit_id", "zip", F.greatest(F.to_date("start_ts"), first).alias("_from"),
                           F.least(F.to_date("end_ts"), last).alias("_to")).where(
        F.col("zip").isNotNull() & F.col("permit_id").isNotNull() & (F.to_date("start_ts") <= F.to_date("end_ts"))
        & (F.col("_from") <= F.col("_to"))).distinct()
    events = (spans.select("permit_id", "zip", F.explode(F.sequence("_from", "_to")).alias("day")).distinct()
              .groupBy("day", "zip").agg(F.count(F.lit(1)).alias("events")))
    return found.join(events, ["day", "zip"], "left").select(
        "day", "zip", "pickups", "usual", "score", F.coalesce("events", F.lit(0)).cast("long").alias("events"))


def _hour(day, hour):
    """Hours since the start of the trip years, 24 a day."""
    return (F.datediff(day, F.lit(_FIRST).cast("date")) * 24 + hour).cast("long")


def landing_hours(raw: DataFrame) -> DataFrame:
    """Scheduled landings per airport zone and hour of the calendar: zone, hour, landings.

    ``raw`` holds flight lines. A flight that arrives at an earlier time than it departs lands on the
    next day. Flights without a readable date or scheduled time are left out.
    """
    day = parse_date(F.col("fl_date"), FLIGHT_DATE_FORMATS)
    late = (F.col("crs_arr_time") < F.col("crs_dep_time")).cast("int")
    flights = raw.where(F.col("crs_dep_time").rlike(_HHMM) & F.col("crs_arr_time").rlike(_HHMM)).select(
        airport_zone(F.trim(F.col("dest"))).alias("zone"),
        _hour(F.date_add(day, late), F.substring("crs_arr_time", 1, 2).cast("int")).alias("hour"))
    return flights.where(F.col("zone").isNotNull() & F.col("hour").isNotNull()).groupBy("zone", "hour").agg(
        F.count(F.lit(1)).alias("landings"))


def pickups_after_landings(trips: DataFrame, landings: DataFrame, max_lag: int = 6) -> DataFrame:
    """How closely pickups follow landings some hours later: airport, lag, n_hours, corr.

    Every hour of the trip years counts, those without landings or pickups too. ``corr`` is the
    correlation of an hour's landings with the pickups ``lag`` hours later, 0 for constant series.
    """
    zones = list(AIRPORT_ZONES.values())
    pickups = trips.where(F.col("pu_zone").isin(zones)).groupBy(
        F.col("pu_zone").alias("zone"), _hour(F.to_date("pickup_ts"), F.hour("pickup_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("pickups"))
    days = F.sequence(F.lit(0), F.datediff(F.lit(_LAST).cast("date"), F.lit(_FIRST).cast("date")))
    hours = (trips.sparkSession.range(1).select(F.explode(days).alias("_day"))
             .select((F.col("_day") * 24).alias("_start")).select("_start", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h"))
             .select((F.col("_start") + F.col("_h")).cast("long").alias("hour"), F.explode(F.array(*map(F.lit, zones))).alias("zone")))
    counts = hours.join(landings, ["zone", "hour"], "left").join(pickups, ["zone", "hour"], "left").select(
        "zone", "hour", *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in ("landings", "pickups")])
    by_zone = Window.partitionBy("zone").orderBy("hour")
    lags = range(max_lag + 1)
    later = counts.select("zone", "landings", *[F.lead("pickups", lag).over(by_zone).alias(f"_{lag}") for lag in lags])
    found = later.groupBy("zone").agg(F.array(*[
        F.struct(F.lit(lag).alias("lag"), F.count(f"_{lag}").alias("n_hours"), pearson("landings", f"_{lag}").alias("corr"))
        for lag in lags]).alias("_lags"))
    return found.select(airport_code(F.col("zone")).alias("airport"), F.inline("_lags"))
