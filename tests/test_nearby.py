"""Rides near businesses: limits of distance and time, and each ride once per industry."""

import datetime as dt
import random

from pyspark.sql import functions as F

from citypulse.operators.nearby import reached_cells, rides_near_industries

BUSINESSES = "industry string, start_date date, end_date date, lat double, lon double"
RIDES = "pickup_ts timestamp_ntz, lat double, lon double"


def test_each_ride_counts_once_per_industry(spark):
    day = lambda n: dt.date(2014, 5, n)
    businesses = [("Cafe", day(1), day(9), 40.7, -74.0), ("Cafe", day(1), day(9), 40.701, -74.0), ("Cafe", day(1), day(9), 40.7, -74.0),
                  (None, day(3), day(3), 40.7, -74.0), ("Far", day(1), day(9), 41.7, -74.0)]
    at = lambda n: dt.datetime(2014, 5, n, 23, 59)
    rides = [(at(9), 40.7, -74.002), (at(9), 40.7, -74.002), (at(9), 40.7, -74.002001), (at(10), 40.7, -74.0), (at(3), 40.698, -73.998)]
    near = lambda rows: {tuple(r) for r in rides_near_industries(
        spark.createDataFrame(businesses, BUSINESSES), spark.createDataFrame(rows, RIDES)).collect()}
    assert near(rides) == {("Cafe", 3, 3, 0.6), (None, 1, 1, 0.2), ("Far", 1, 0, 0.0)}
    assert near([]) == {("Cafe", 3, 0, 0.0), (None, 1, 0, 0.0), ("Far", 1, 0, 0.0)}


def test_crowded_businesses_count_as_a_few(spark):
    pick, start = random.Random(5), dt.date(2014, 5, 1)
    spot = lambda: (pick.randrange(40_700_000, 40_708_000), pick.randrange(-74_008_000, -74_000_000))
    days = lambda n: start + dt.timedelta(n)
    businesses = [(pick.choice("ab"), days(a := pick.randrange(-9, 20)), days(a + pick.randrange(-1, 20)), *spot()) for _ in range(60)]
    rides = [(pick.randrange(20), *spot()) for _ in range(400)]
    degrees = lambda at: tuple(x / 1e6 for x in at)
    table = lambda rows: spark.createDataFrame([(*r[:3], *degrees(r[3:])) for r in rows], BUSINESSES)
    found = rides_near_industries(table(businesses), spark.createDataFrame(
        [(dt.datetime.combine(days(n), dt.time(9)), *degrees(at)) for n, *at in rides], RIDES)).collect()
    assert {r["industry"]: r["rides"] for r in found} == {i: sum(any(
        b[0] == i and b[1] <= days(n) <= b[2] and abs(b[3] - lat) <= 2000 and abs(b[4] - lon) <= 2000 for b in businesses)
        for n, lat, lon in rides) for i in "ab"}
    crowd = table([("a", days(-pick.randrange(99)), days(30 + pick.randrange(99)), *spot()) for _ in range(2000)])
    assert reached_cells(crowd, F.lit(start), F.lit(days(20))).count() < 200
