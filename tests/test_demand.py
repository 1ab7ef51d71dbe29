"""Unusual days, pickups after landings, earnings and flows, against plain counts over small tables."""

import datetime as dt
import random
import statistics
from collections import Counter

import pytest

from citypulse.operators import demand, zips
from citypulse.plans.inputs import Inputs
from citypulse.schemas import TAXI_RAW

DAY = dt.timedelta(days=1)
PICKUPS = "day date, zip string, pickups long"
PERMITS = "permit_id long, zip string, start_ts timestamp_ntz, end_ts timestamp_ntz"


def brute_days(pickups, permits):
    count = {(z, d): n for d, z, n in pickups if z is not None}
    found = []
    for zip_ in {z for z, _ in count}:
        for n in range(56, 2192):
            day = dt.date(2015, 1, 1) + n * DAY
            now = count.get((zip_, day), 0)
            before = [count.get((zip_, day - 7 * week * DAY), 0) for week in range(1, 9)]
            score = round((now - statistics.mean(before)) / max(1, statistics.stdev(before)), 6)
            if abs(score) >= 3:
                events = {i for i, z, a, b in permits if i is not None and z == zip_ and a.date() <= day <= b.date()}
                found.append((day, zip_, now, statistics.mean(before), score, len(events)))
    return sorted(found)


def test_unusual_days_equal_a_plain_count(spark):
    rnd = random.Random(4)
    pickups = [(dt.date(2015, 1, 1) + n * DAY, z, rnd.choice([9, 10, 11, 11, 12, 40]))
               for n in range(0, 2192) for z in ("1", "2", None) if rnd.random() < 0.97]
    at = lambda n, hour: dt.datetime(2014, 12, 20, hour) + n * DAY
    permits = []
    for i in range(400):
        start = rnd.randint(0, 2210)
        permits.append((i // 2, rnd.choice(["1", "2", "3", None]), at(start, 23), at(start + rnd.choice([-1, 0, 1, 5, 90]), 1)))
    permits += permits[:30] + [(None, "1", at(50, 1), at(900, 1))]
    found = demand.unusual_days(spark.createDataFrame(pickups, PICKUPS), spark.createDataFrame(permits, PERMITS))
    rows = sorted(map(tuple, found.collect()))
    expected = brute_days(pickups, permits)
    assert [r[:3] + r[5:] for r in rows] == [r[:3] + r[5:] for r in expected] and len(rows) > 50
    assert [v for r in rows for v in r[3:5]] == pytest.approx([v for r in expected for v in r[3:5]], abs=2e-6)
    assert any(r[5] for r in rows) and any(r[2] == 0 for r in rows)


def test_unusual_days_without_pickups(spark):
    assert demand.unusual_days(spark.createDataFrame([], PICKUPS), spark.createDataFrame([], PERMITS)).collect() == []


def test_landings_around_midnight(spark):
    rows = [("2019-03-01", "JFK", "2210", "0105"), ("2019-03-01", " JFK", "0900", "1159"), ("2019-03-01", "JFK", "0900", "1100"),
            ("2019-03-01", "XXX", "0900", "1100"), (None, "JFK", "0900", "1100"), ("2019-03-01", "JFK", "0900", "2400"),
            ("2019-03-01", "JFK", None, "1100")]
    flights = spark.createDataFrame(rows, "fl_date string, dest string, crs_dep_time string, crs_arr_time string")
    first = (dt.date(2019, 3, 1) - dt.date(2015, 1, 1)).days * 24
    assert sorted(map(tuple, demand.landing_hours(flights).collect())) == [(132, first + 11, 2), (132, first + 25, 1)]


def test_pickups_two_hours_after_landings(spark):
    # Every landing is followed by three pickups two hours later; the other airports have nothing.
    hours = sorted(random.Random(2).sample(range(52000), 900))
    landings = spark.createDataFrame([(132, h, 1) for h in hours], "zone int, hour long, landings long")
    trips = spark.createDataFrame([(132, dt.datetime(2015, 1, 1, 0, 59) + dt.timedelta(hours=h + 2)) for h in hours] * 3,
                                  "pu_zone int, pickup_ts timestamp_ntz")
    found = {(r["airport"], r["lag"]): r for r in demand.pickups_after_landings(trips, landings, 3).collect()}
    assert len(found) == 12 and found["JFK", 2]["corr"] == pytest.approx(1) and abs(found["JFK", 1]["corr"]) < 0.2
    assert found["EWR", 2]["corr"] == 0 and found["LGA", 3]["n_hours"] == 2192 * 24 - 3


def raw_trips(spark, rows):
    """Made-up taxi lines from (pickup zone, drop-off zone, fare, tip)."""
    base = dict.fromkeys(TAXI_RAW.names) | {"vendor_id": "1", "passenger_count": "1", "pickup_datetime": "2019-01-01 10:00:00",
                                            "dropoff_datetime": "2019-01-01 10:30:00"}
    return spark.createDataFrame([tuple((base | {"pu_location_id": a, "do_location_id": b, "fare_amount": f, "tip_amount": t}).values())
                                  for a, b, f, t in rows], TAXI_RAW)


def test_flows_count_every_trip(spark, sf001):
    i = Inputs(spark, sf001)
    direct = Counter()
    for r in i.trips_with_zips.select("pickup_ts", "pu_zip", "do_zip", "passengers").collect():
        key = (r["pickup_ts"].year, r["pickup_ts"].month, r["pu_zip"], r["do_zip"])
        direct[key, "trips"] += 1
        direct[key, "passengers"] += r["passengers"]
    found = zips.trip_flows(i.trips, i.zone_dim).collect()
    assert {(tuple(r[:4]), c): r[c] for r in found for c in ("trips", "passengers")} == dict(direct)
