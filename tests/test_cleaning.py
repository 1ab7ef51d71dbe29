"""Cleaner edge cases on small made-up raw rows, and the quarantine law on real tables."""

import datetime as dt

from pyspark.sql import functions as F

from citypulse.constants import TAXI_TIME_FORMATS
from citypulse.functions import parse_wallclock
from citypulse.operators import cleaning
from citypulse.plans import catalog
from citypulse.schemas import FLIGHTS_RAW, LICENCES_RAW, LYFT_RAW, PERMITS_RAW, TAXI_RAW, UBER_RAW


def taxi(spark, rows):
    full = [tuple(list(r) + [None] * (17 - len(r))) for r in rows]
    return spark.createDataFrame(full, TAXI_RAW)


def test_taxi_layouts_and_rejects(spark):
    raw = taxi(spark, [
        ("1", "1/2/2018 3:04:05 PM", "1/2/2018 3:40:00 PM", "2", "9.1", "1", "N", "132", "48"),
        ("2", "2018-01-31 23:50:00", "2018-02-01 00:20:00", "1", "8.0", "1", "N", "48", "138"),
        ("1", "1/2/2018 3:04:05 PM", "2018-01-02 15:40:00", " 1 ", "1", "1", "N", "5", "6"),
        ("1", "1/2/2014 3:04:05 PM", "1/2/2018 3:40:00 PM", "2", "1", "1", "N", "5", "6"),
        ("1", "1/2/2018 3:04:05 PM", "1/2/2021 3:40:00 PM", "2", "1", "1", "N", "5", "6"),
        ("1", "2/30/2019 10:15:00 AM", "3/1/2019 10:15:00 AM", "2", "1", "1", "N", "5", "6"),
        ("1", "1/2/2018 3:04:05 PM", "1/2/2018 3:40:00 PM", "", "1", "1", "N", "5", "6"),
        ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
         "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID"),
        ("1", "1/2/2018 3:04:05 PM", "1/2/2018 3:40:00 PM", "2", None),
        ("1", "1/2/2018 3:04:05 PM", "1/2/2018 3:40:00 PM", "1.0", "1", "1", "N", "5", "6"),
        ("2", "2018-03-01 10:00:00", "2018-03-01 09:00:00", "0", "1", "1", "N", "264", "265"),
    ])
    kept = cleaning.clean_taxi_trips(raw).collect()
    assert len(kept) == 4
    first = kept[0]
    assert first.pickup_ts == dt.datetime(2018, 1, 2, 15, 4, 5) and first.pu_zone == 132
    assert kept[1].dropoff_ts.month == 2
    assert kept[2].passengers == 1
    assert kept[3].passengers == 0 and kept[3].pu_zone == 264
    rejects = cleaning.taxi_rejects(raw)
    assert rejects.count() == raw.count() - len(kept)
    assert rejects.where(F.col("reason").isNull()).count() == 0


def test_wall_clock_kept_in_any_session_zone(spark):
    raw = taxi(spark, [("1", "3/11/2018 2:30:00 AM", "2018-03-11 02:45:00", "1", "1", "1", "N", "5", "6")])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = cleaning.clean_taxi_trips(raw).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.pickup_ts == dt.datetime(2018, 3, 11, 2, 30)
    assert row.dropoff_ts == dt.datetime(2018, 3, 11, 2, 45)


def test_plain_times_are_read_strictly(spark):
    good = ["2018-03-11 02:30:00", "2016-02-29 00:00:00", "2019-12-31 23:59:59"]
    bad = ["2018-02-29 10:00:00", "2018-13-01 10:00:00", "2018-00-10 10:00:00", "2018-01-01 24:00:00", "2018-01-01 10:60:00",
           "2018-01-01 10:00:60", "2018-01-01 10:00:00\n", " 2018-01-01 10:00:00", "2018-01-01 10:00:00 ", "2018-01-01T10:00:00",
           "2018-1-1 10:00:00", "2018-01-01 10:00", "2018-01-01 10:00:00Z", "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select(
        "t", parse_wallclock(F.col("t"), TAXI_TIME_FORMATS).alias("ts")).collect()
    assert {r["t"]: str(r["ts"]) for r in rows if r["ts"] is not None} == {t: t for t in good}


def test_rides(spark):
    uber = spark.createDataFrame([
        ('"4/1/2014 0:11:00"', "40.75", "-73.99", '"B001"'),
        ('"Date/Time"', '"Lat"', '"Lon"', '"Base"'),
        ('"4/1/2014 0:11:00"', "x", "-73.99", '"B001"'),
        ('"4/1/2014 0:11:00"', "0.0", None, '"B001"'),
        ('"4/1/2014 0:11:00"', "0.0", "-73.99", '"B001"'),
    ], UBER_RAW)
    u = cleaning.clean_uber_pickups(uber).collect()
    assert [(r.provider, r.lat) for r in u] == [("uber", 40.75), ("uber", 0.0)]
    assert u[0].pickup_ts == dt.datetime(2014, 4, 1, 0, 11)
    lyft = spark.createDataFrame([
        ("9/4/2014 9:51", "40.64", "-73.78"), ("9/4/2014 9:51", "x", "-73.78"),
        ("9/31/2014 9:51", "40.64", "-73.78"), ("9/4/2014 9:51", "40.64", ""),
    ], LYFT_RAW)
    rows = cleaning.clean_lyft_pickups(lyft).collect()
    assert len(rows) == 1 and rows[0].pickup_ts == dt.datetime(2014, 9, 4, 9, 51)


def permit_row(event_id=7, name="Fair", start="06/01/2018 10:00:00 AM", end="06/01/2018 02:00:00 PM",
               location='"Elm Park: Lawn-2, Elm Park: Gate"', borough="Queens"):
    return (event_id, name, start, end, "Parks", "Special", borough, location, "N", "None", "1", "2")


def test_permits(spark):
    raw = spark.createDataFrame([
        permit_row(), permit_row(),
        permit_row(name="Other"),
        permit_row(event_id=8, location="   "),
        permit_row(event_id=9, start="06-01-2018 14:00", end="06/01/2018 16:00"),
        permit_row(event_id=10, start="TBD"),
        permit_row(event_id=11, location="  12  Oak  St/Ave#3 "),
    ], PERMITS_RAW)
    rows = cleaning.clean_permits(raw).orderBy("permit_id").collect()
    assert [r.permit_id for r in rows] == [7, 7, 9, 11]
    assert rows[0].address == "Elm Park: Lawn 2" and rows[0].kind == "Special"
    assert rows[2].start_ts == dt.datetime(2018, 6, 1, 14, 0)
    assert rows[3].address == "12 Oak St Ave 3"


def licence_row(**kw):
    base = dict(license_nbr="L1", license_type="Business", license_expiration_date="12-31-2019",
                license_status="Active", license_creation_date="01/15/2016", industry="Shop",
                business_name='"Acme, Inc"', business_name_2=None, address_building=None,
                address_street_name="Elm St", address_street_name_2=None, address_city="Newark",
                address_state="NJ", address_zip="07114", contact_phone="5550000000",
                address_borough=None, location=None)
    base.update(kw)
    return tuple(base[c] for c in LICENCES_RAW.names)


def test_licences(spark):
    raw = spark.createDataFrame([
        licence_row(),
        licence_row(license_nbr="L2", license_type="Individual"),
        licence_row(license_nbr="L3", address_zip=""),
        licence_row(license_nbr="L4", license_expiration_date=""),
        licence_row(license_nbr="L5", license_status="Inactive"),
        licence_row(license_nbr="L6", address_zip="7114"),
        licence_row(license_nbr="L7", address_zip="10001.0", address_building="12"),
        licence_row(license_nbr="L8", address_zip="10001-1234"),
        licence_row(license_nbr="L9", address_zip="N/A"),
        licence_row(license_nbr="L10", license_creation_date="00/00/0000"),
        licence_row(license_nbr="L11", address_zip=" 10002 "),
    ], LICENCES_RAW)
    rows = {r.license_nbr: r for r in cleaning.clean_licences(raw).collect()}
    assert sorted(rows) == ["L1", "L11", "L5", "L6", "L7", "L8"]
    assert rows["L1"].address == "Elm St" and rows["L1"].zip == "07114"
    assert rows["L1"].end_date == dt.date(2019, 12, 31) and rows["L1"].start_date == dt.date(2016, 1, 15)
    assert rows["L6"].zip == "07114" and rows["L7"].zip == "10001" and rows["L8"].zip == "10001"
    assert rows["L7"].address == "12 Elm St" and rows["L11"].zip == "10002"


def flight_row(fl_date, origin, dest):
    return (2018, 1, 1, fl_date, "XX", 1, 1, 1, origin, "A", 2, 2, 2, dest, "B", "0900", "0905", "1100", "1101")


def test_flights(spark):
    raw = spark.createDataFrame([
        flight_row("2018-01-01", "JFK", "LGA"), flight_row("2018-01-01", "ORD", "LAX"),
        flight_row(None, "ORD", "JFK"), flight_row("2018-1-1", "EWR", "ORD"),
        flight_row("2018-01-02", " EWR ", "ORD"),
    ], FLIGHTS_RAW)
    rows = cleaning.clean_flights(raw).collect()
    assert [(r.origin_zone, r.dest_zone) for r in rows] == [(132, 138), (1, None)]
    assert rows[1].origin == "EWR"


def test_licence_points(spark):
    raw = spark.createDataFrame([
        licence_row(license_nbr="A", location="(40.5, -73.9)"),
        licence_row(license_nbr="B", location=None),
        licence_row(license_nbr="C", location="(40.5)"),
        licence_row(license_nbr="D", location="(1, 2, 3)"),
        licence_row(license_nbr="E", location="(x, 2)"),
        licence_row(license_nbr="F", location=""),
    ], LICENCES_RAW)
    assert [tuple(r) for r in cleaning.licence_points(raw).collect()] == [("A", 40.5, -73.9)]


def test_quarantine_law(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet").count()
    kept = catalog.clean_taxi_trips(spark, sf001).count()
    rejected = catalog.quarantine_taxi_rejects(spark, sf001).count()
    assert kept + rejected == raw
