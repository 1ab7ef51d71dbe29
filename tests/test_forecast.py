"""Forecast pickups: no knowledge of the year asked for, and better than the mean of earlier years."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from citypulse.operators.forecast import forecast_pickups

FLIGHTS, TRIPS = "day date, zone int, flights long", "day date, zone int, trips long, passengers long"


@pytest.fixture(scope="module")
def tables(spark):
    rnd = random.Random(9)
    flights, trips = [], []
    for n in range(1500):
        day = dt.date(2017, 1, 1) + dt.timedelta(days=n)
        for zone, level in ((1, 3), (132, 30)):
            count = rnd.randint(level, 2 * level)
            flights.append((day, zone, count))
            trips.append((day, zone, 2 * count + 5 * (day.weekday() < 5) + rnd.randint(0, 3), 0))
    return spark.createDataFrame(flights, FLIGHTS), spark.createDataFrame(trips, TRIPS)


def test_forecast_is_better_than_the_mean(tables):
    flights, trips = tables
    found = forecast_pickups(flights, trips, 2020).toPandas()
    assert len(found) == 2 * 366 and (found.predicted >= 0).all()
    before = trips.where("day < '2020-01-01'").groupBy("zone").agg(F.avg("trips")).toPandas().set_index("zone").iloc[:, 0]
    error = lambda p: ((p - found.trips) ** 2).mean() ** 0.5
    assert error(found.predicted) < 0.4 * error(found.zone.map(before))


def test_trips_of_the_year_change_nothing(tables):
    flights, trips = tables
    other = trips.withColumn("trips", F.when(F.year("day") == 2019, F.lit(999)).otherwise(F.col("trips")))
    predicted = lambda t: sorted(map(tuple, forecast_pickups(flights, t, 2019).select("day", "zone", "predicted").collect()))
    assert predicted(trips) == predicted(other) == predicted(trips.where("day < '2019-01-01'"))


def test_without_history_or_flights(tables):
    flights, trips = tables
    found = forecast_pickups(flights, trips, 2017).toPandas()
    assert len(found) == 730 and (found.predicted == 0).all() and found.trips.sum() > 0
    assert forecast_pickups(flights, trips, 2025).collect() == []
