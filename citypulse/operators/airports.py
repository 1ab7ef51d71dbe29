"""Airport-day aggregates, their pairing with flights, and the correlations.

The heavy input (trips) is reduced map-side to one row per (day, airport zone)
before any shuffle, so the hot airport zones never concentrate raw rows in one
task; everything after that works on tables of days x 3 airports.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.constants import AIRPORT_CODES, AIRPORT_ZONES
from citypulse.functions import airport_code
from citypulse.functions.stats import ols, pearson

AIRPORT_ZONE_IDS = list(AIRPORT_ZONES.values())


def airport_trips_daily(trips: DataFrame, ts_col: str, zone_col: str) -> DataFrame:
    """Trips and passengers per (date of ``ts_col``, airport zone in ``zone_col``)."""
    return (trips.where(F.col(zone_col).isin(AIRPORT_ZONE_IDS))
            .groupBy(F.to_date(ts_col).alias("day"), F.col(zone_col).alias("zone"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum(F.col("passengers").cast("long")).alias("passengers")))


def airport_trip_days(trips: DataFrame) -> DataFrame:
    """Pickups and drop-offs per (direction, day, airport zone) from one pass over trips.

    Trips touching an airport at either end are kept; each yields one row per
    airport end ('pickup' on its pickup day and zone, 'dropoff' on its drop-off
    day and zone), and one grouped aggregate counts both directions, so the trip
    table is scanned once for both.
    """
    z = AIRPORT_ZONE_IDS
    ends = trips.where(F.col("pu_zone").isin(z) | F.col("do_zone").isin(z)).select(F.explode(F.array(
        F.struct(F.lit("pickup").alias("direction"), F.to_date("pickup_ts").alias("day"),
                 F.col("pu_zone").alias("zone"), F.col("passengers")),
        F.struct(F.lit("dropoff").alias("direction"), F.to_date("dropoff_ts").alias("day"),
                 F.col("do_zone").alias("zone"), F.col("passengers")),
    )).alias("e")).select("e.*").where(F.col("zone").isin(z))
    return ends.groupBy("direction", "day", "zone").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.col("passengers").cast("long")).alias("passengers"))


def direction(days: DataFrame, name: str) -> DataFrame:
    """One direction of ``airport_trip_days`` as (day, zone, trips, passengers)."""
    return days.where(F.col("direction") == name).select("day", "zone", "trips", "passengers")


def airport_pickups_daily(trips: DataFrame) -> DataFrame:
    """Pickups per pickup day in each airport zone."""
    return airport_trips_daily(trips, "pickup_ts", "pu_zone")


def airport_dropoffs_daily(trips: DataFrame) -> DataFrame:
    """Drop-offs per drop-off day in each airport zone (after midnight counts next day)."""
    return airport_trips_daily(trips, "dropoff_ts", "do_zone")


def flights_daily(flights: DataFrame, zone_col: str) -> DataFrame:
    """Cleaned flights per (flight date, non-null airport zone in ``zone_col``)."""
    return (flights.where(F.col(zone_col).isNotNull())
            .groupBy(F.col("flight_date").alias("day"), F.col(zone_col).alias("zone"))
            .agg(F.count(F.lit(1)).alias("flights"))
            .select("day", "zone", airport_code(F.col("zone")).alias("airport"), "flights"))


def flight_days(flights: DataFrame) -> DataFrame:
    """Flights per (direction, day, airport zone) from one pass over the flights.

    Direction 'pickup' counts arrivals (by destination zone), which taxi pickups
    follow; 'dropoff' counts departures (by origin zone), which drop-offs precede.
    """
    ends = flights.select(F.explode(F.array(
        F.struct(F.lit("pickup").alias("direction"), F.col("flight_date").alias("day"),
                 F.col("dest_zone").alias("zone")),
        F.struct(F.lit("dropoff").alias("direction"), F.col("flight_date").alias("day"),
                 F.col("origin_zone").alias("zone")),
    )).alias("e")).select("e.*").where(F.col("zone").isNotNull())
    return ends.groupBy("direction", "day", "zone").agg(F.count(F.lit(1)).alias("flights"))


def paired_days(trip_days: DataFrame, flight_day_counts: DataFrame) -> DataFrame:
    """Airport taxi days beside flight days of the same direction, day and zone."""
    j = trip_days.join(flight_day_counts, ["direction", "day", "zone"], "inner")
    return j.select("direction", "day", F.month("day").alias("month"), "zone",
                    airport_code(F.col("zone")).alias("airport"), "trips", "passengers", "flights")


def correlation_by_direction(paired: DataFrame, year: int | None = None) -> DataFrame:
    """Monthly correlations of both directions in one grouped aggregate; always 72 rows."""
    if year is not None:
        paired = paired.where((F.col("day") >= F.make_date(F.lit(year), F.lit(1), F.lit(1)))
                              & (F.col("day") < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))))
    cells = (paired.groupBy("direction", "month", "airport")
             .agg(F.count(F.lit(1)).alias("n_days"),
                  pearson("flights", "trips").alias("trip_corr"),
                  pearson("flights", "passengers").alias("passenger_corr")))
    grid = paired.sparkSession.createDataFrame(
        [(d, m, a) for d in ("pickup", "dropoff") for m in range(1, 13) for a in AIRPORT_CODES],
        "direction string, month int, airport string")
    return (F.broadcast(grid).join(cells, ["direction", "month", "airport"], "left")
            .select("direction", "month", "airport",
                    F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"),
                    F.coalesce("trip_corr", F.lit(0.0)).alias("trip_corr"),
                    F.coalesce("passenger_corr", F.lit(0.0)).alias("passenger_corr")))


def matrices_from(corr: DataFrame) -> DataFrame:
    """The four month-by-airport matrices from correlations of both directions."""
    long = corr.select("direction", "month", "airport", F.explode(F.array(
        F.struct(F.lit("trips").alias("measure"), F.col("trip_corr").alias("r")),
        F.struct(F.lit("passengers").alias("measure"), F.col("passenger_corr").alias("r")),
    )).alias("m"))
    wide = (long.groupBy("direction", F.col("m.measure").alias("measure"), "month")
            .pivot("airport", list(AIRPORT_CODES)).agg(F.first("m.r")))
    return wide.select("direction", "measure", "month", *AIRPORT_CODES)


def regression_by_direction(paired: DataFrame) -> DataFrame:
    """Least-squares line of daily trips on daily flights per direction and airport; 6 rows."""
    fit = ols("flights", "trips")
    cells = paired.groupBy("direction", "airport").agg(
        F.count(F.lit(1)).alias("n_days"), fit["slope"].alias("slope"),
        fit["intercept"].alias("intercept"), fit["r2"].alias("r2"))
    grid = paired.sparkSession.createDataFrame(
        [(d, a) for d in ("pickup", "dropoff") for a in AIRPORT_CODES], "direction string, airport string")
    return (F.broadcast(grid).join(cells, ["direction", "airport"], "left")
            .select("direction", "airport", F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"),
                    "slope", "intercept", "r2"))


def flight_arrivals_daily(flights: DataFrame) -> DataFrame:
    return flights_daily(flights, "dest_zone")


def flight_departures_daily(flights: DataFrame) -> DataFrame:
    return flights_daily(flights, "origin_zone")


def trips_vs_flights(taxi_daily: DataFrame, flight_daily: DataFrame) -> DataFrame:
    """Days present on both sides, with month, airport, trips, passengers and flights."""
    j = taxi_daily.join(flight_daily.select("day", "zone", "flights"), ["day", "zone"], "inner")
    return j.select("day", F.month("day").alias("month"), "zone",
                    airport_code(F.col("zone")).alias("airport"), "trips", "passengers", "flights")


def _month_airport_grid(spark: SparkSession) -> DataFrame:
    rows = [(m, code) for m in range(1, 13) for code in AIRPORT_CODES]
    return spark.createDataFrame(rows, "month int, airport string")


def monthly_correlation(paired: DataFrame, year: int | None = None) -> DataFrame:
    """Per month and airport, correlation of daily flights with trips and with passengers.

    All years are pooled unless ``year`` is given. Always 36 rows: a cell without
    data has ``n_days`` 0 and correlations 0.0. One grouped aggregate computes all
    cells.
    """
    if year is not None:
        paired = paired.where((F.col("day") >= F.make_date(F.lit(year), F.lit(1), F.lit(1)))
                              & (F.col("day") < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))))
    cells = (paired.groupBy("month", "airport")
             .agg(F.count(F.lit(1)).alias("n_days"),
                  pearson("flights", "trips").alias("trip_corr"),
                  pearson("flights", "passengers").alias("passenger_corr")))
    grid = _month_airport_grid(paired.sparkSession)
    return (F.broadcast(grid).join(cells, ["month", "airport"], "left")
            .select("month", "airport",
                    F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"),
                    F.coalesce("trip_corr", F.lit(0.0)).alias("trip_corr"),
                    F.coalesce("passenger_corr", F.lit(0.0)).alias("passenger_corr")))


def correlation_matrices(pickup_corr: DataFrame, dropoff_corr: DataFrame) -> DataFrame:
    """The four matrices from the 36-cell correlations of each direction."""
    both = (pickup_corr.withColumn("direction", F.lit("pickup"))
            .unionByName(dropoff_corr.withColumn("direction", F.lit("dropoff"))))
    return matrices_from(both)


def airport_regression(pickups_paired: DataFrame, dropoffs_paired: DataFrame) -> DataFrame:
    """The regression of each direction from its own paired table; 6 rows."""
    both = (pickups_paired.withColumn("direction", F.lit("pickup"))
            .unionByName(dropoffs_paired.withColumn("direction", F.lit("dropoff"))))
    return regression_by_direction(both)


MEASURES = ("pickup_trips", "pickup_passengers", "dropoff_trips", "dropoff_passengers",
            "arrival_flights", "departure_flights")


def daily_measures(trip_days: DataFrame, flight_day_counts: DataFrame) -> DataFrame:
    """The six daily airport series stacked as (measure, day, zone, value).

    Measures: pickup_trips, pickup_passengers, dropoff_trips, dropoff_passengers
    (from ``airport_trip_days``), arrival_flights and departure_flights (from
    ``flight_days``).
    """
    trips = trip_days.select(F.concat("direction", F.lit("_trips")).alias("measure"), "day", "zone",
                             F.col("trips").cast("long").alias("value"))
    passengers = trip_days.select(F.concat("direction", F.lit("_passengers")).alias("measure"), "day", "zone",
                                  F.col("passengers").cast("long").alias("value"))
    flights = flight_day_counts.select(
        F.when(F.col("direction") == "pickup", "arrival_flights").otherwise("departure_flights").alias("measure"),
        "day", "zone", F.col("flights").cast("long").alias("value"))
    return trips.unionByName(passengers).unionByName(flights)


def monthly_totals(measures: DataFrame) -> DataFrame:
    """Sum of each daily measure per (year, month, zone)."""
    return (measures.groupBy("measure", F.year("day").alias("year"), F.month("day").alias("month"), "zone")
            .agg(F.sum("value").alias("total")))


def yearly_totals(measures: DataFrame) -> DataFrame:
    """Sum of each daily measure per (year, zone)."""
    return (measures.groupBy("measure", F.year("day").alias("year"), "zone")
            .agg(F.sum("value").alias("total")))


def monthly_trips_vs_flights(monthly: DataFrame) -> DataFrame:
    """Monthly taxi totals beside monthly flight totals, per direction and airport."""
    wide = (monthly.groupBy("year", "month", "zone")
            .pivot("measure", list(MEASURES)).agg(F.first("total")))

    def side(direction, trips, passengers, flights):
        return wide.where(F.col(trips).isNotNull() & F.col(flights).isNotNull()).select(
            F.lit(direction).alias("direction"), "year", "month", "zone",
            F.col(trips).alias("trips"), F.col(passengers).alias("passengers"),
            F.col(flights).alias("flights"))
    return (side("pickup", "pickup_trips", "pickup_passengers", "arrival_flights")
            .unionByName(side("dropoff", "dropoff_trips", "dropoff_passengers", "departure_flights")))


def correlation_across_years(monthly_pairs: DataFrame) -> DataFrame:
    """Per direction, month and airport, correlation over years of monthly totals; 72 rows."""
    cells = (monthly_pairs.withColumn("airport", airport_code(F.col("zone")))
             .groupBy("direction", "month", "airport")
             .agg(F.count(F.lit(1)).alias("n_years"),
                  pearson("flights", "trips").alias("trip_corr"),
                  pearson("flights", "passengers").alias("passenger_corr")))
    grid = monthly_pairs.sparkSession.createDataFrame(
        [(d, m, a) for d in ("pickup", "dropoff") for m in range(1, 13) for a in AIRPORT_CODES],
        "direction string, month int, airport string")
    return (F.broadcast(grid).join(cells, ["direction", "month", "airport"], "left")
            .select("direction", "month", "airport",
                    F.coalesce("n_years", F.lit(0)).cast("long").alias("n_years"),
                    F.coalesce("trip_corr", F.lit(0.0)).alias("trip_corr"),
                    F.coalesce("passenger_corr", F.lit(0.0)).alias("passenger_corr")))
