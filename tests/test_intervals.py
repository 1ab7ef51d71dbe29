"""Counting drop-offs during events, against a count of every pair."""

import datetime as dt
import random

from citypulse.operators.intervals import event_dropoff_lift
from citypulse.plans.inputs import Inputs

EVENTS = "permit_id long, zip string, start_ts timestamp_ntz, end_ts timestamp_ntz"
TRIPS = "do_zip string, dropoff_ts timestamp_ntz"
WEEK = dt.timedelta(days=7)


def brute(events, trips):
    count = lambda zip_, start, end: sum(z == zip_ and start <= at < end for z, at in trips)
    return sorted((i, z, a, b, count(z, a, b), count(z, a - WEEK, b - WEEK)) for i, z, a, b in set(events) if z is not None)


def lift(spark, events, trips):
    return sorted(map(tuple, event_dropoff_lift(spark.createDataFrame(events, EVENTS), spark.createDataFrame(trips, TRIPS)).collect()))


def test_equals_a_count_of_all_pairs(spark):
    rnd = random.Random(6)
    first = dt.datetime(2019, 3, 1)
    moment = lambda: first + dt.timedelta(hours=rnd.randint(0, 400), seconds=rnd.choice([0, 0, 1, 59]))
    # Two thirds of all trips end in one ZIP, many at the same second.
    trips = [(rnd.choice(["1", "1", "1", "1", "2", None]), moment()) for _ in range(1500)]
    events = []
    for i in range(150):
        start = moment()
        events.append((i // 2, rnd.choice(["1", "1", "2", "3", None]), start, start + dt.timedelta(hours=rnd.randint(-3, 60))))
    events += events[:20]
    assert lift(spark, events, trips) == brute(events, trips)


def test_limits_of_an_event(spark):
    at = lambda hour, minute=0, day=8: dt.datetime(2019, 1, day, hour, minute)
    events = [(1, "1", at(9), at(11)), (2, "1", at(11), at(11)), (3, "1", at(23), at(1, day=9)), (4, "9", at(9), at(11))]
    trips = [("1", at(8, 59)), ("1", at(9)), ("1", at(9)), ("1", at(10, 59)), ("1", at(11)), ("1", at(23, 30)), ("1", at(0, day=9)),
             ("1", at(10, day=1))]
    assert [r[-2:] for r in lift(spark, events, trips)] == [(3, 1), (0, 0), (2, 0), (0, 0)]
    assert lift(spark, events, [])[0][-2:] == (0, 0) and lift(spark, [], trips) == []


def test_on_stored_tables(spark, sf001):
    i = Inputs(spark, sf001)
    events = [tuple(r) for r in i.permits_with_zips.select("permit_id", "zip", "start_ts", "end_ts").collect()]
    trips = i.trips_with_zips.select("do_zip", "dropoff_ts").toPandas()
    found = event_dropoff_lift(i.permits_with_zips, i.trips_with_zips).toPandas()
    assert len(found) == len({e for e in events if e[1] is not None}) and found.dropoffs.sum() > 0
    for row in found.sort_values("dropoffs", ascending=False).head(50).itertuples():
        own = trips[trips.do_zip == row.zip].dropoff_ts
        assert row.dropoffs == ((own >= row.start_ts) & (own < row.end_ts)).sum()
        assert row.dropoffs_week_before == ((own >= row.start_ts - WEEK) & (own < row.end_ts - WEEK)).sum()
