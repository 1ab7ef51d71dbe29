"""Stored geocoder replies: extraction, latest usable reply, point fallback."""

import datetime as dt
import json

from citypulse.operators import geocoding
from citypulse.schemas import GEOCODE_REPLIES_RAW
from tests.test_spatial import shapes_df


def reply(lat=None, lon=None, postal=None, locality="Queens", resources=True):
    res = {}
    if lat is not None:
        res["point"] = {"type": "Point", "coordinates": [lat, lon]}
    res["address"] = {"locality": locality} | ({"postalCode": postal} if postal else {})
    sets = [{"resources": [res] if resources else []}]
    return json.dumps({"resourceSets": sets, "statusCode": 200})


T0 = dt.datetime(2019, 7, 1, 8, 0, 0)
T1 = dt.datetime(2019, 7, 2, 8, 0, 0)


def replies(spark, rows):
    return spark.createDataFrame(rows, GEOCODE_REPLIES_RAW)


def test_extract(spark):
    # Made-up replies of a geocoding service, including a cut-off body.
    df = replies(spark, [
        ("a,B,USA", T0, 200, reply(40.5, -73.9, "10001")),
        ("b,B,USA", T0, 200, reply(40.5, -73.9)),
        ("c,B,USA", T0, 200, reply(resources=False)),
        ("d,B,USA", T0, 200, reply(40.5, -73.9, "10001")[:40]),
        ("e,B,USA", T0, 429, ""),
    ])
    rows = {r.query: r for r in geocoding.extract_geocodes(df).collect()}
    assert (rows["a,B,USA"].lat, rows["a,B,USA"].lon, rows["a,B,USA"].zip) == (40.5, -73.9, "10001")
    assert rows["b,B,USA"].zip is None and rows["b,B,USA"].lat == 40.5
    for q in ("c,B,USA", "d,B,USA", "e,B,USA"):
        r = rows[q]
        assert (r.lat, r.lon, r.zip, r.locality) == (None, None, None, None)


def test_resolve(spark):
    addresses = spark.createDataFrame([
        ("B", "a", "a,B,USA"), ("B", "b", "b,B,USA"), ("B", "c", "c,B,USA"), ("B", "d", "d,B,USA"),
        ("B", "f", "f,B,USA"), (None, "a", "a,,USA"),
    ], "borough string, address string, query string")
    df = replies(spark, [
        ("a,B,USA", T0, 200, reply(40.5, -73.9, "99999")),
        ("a,B,USA", T1, 200, reply(40.5, -73.9, "7114")),
        ("b,B,USA", T0, 200, reply(1.5, 0.2)),
        ("c,B,USA", T0, 200, reply(resources=False)),
        ("d,B,USA", T0, 200, "{not json"),
        ("f,B,USA", T1, 429, ""),
        ("f,B,USA", T0, 200, reply(9.0, 9.0)),
        ("a,,USA", T0, 200, reply(40.5, -73.9, "10001")),
    ])
    got = {(r.borough, r.address): (r.zip, r.source)
           for r in geocoding.resolve_addresses(addresses, df, shapes_df(spark)).collect()}
    assert got == {("B", "a"): ("07114", "reply"), ("B", "b"): ("A", "point")}
