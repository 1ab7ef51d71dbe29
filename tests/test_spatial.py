"""Point-in-polygon and zone-to-ZIP resolution against brute-force checks."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citypulse.operators import spatial
from citypulse.operators.polygons import polygon_overlap_fraction, region_overlap_area
from citypulse.plans import catalog


def ring(points):
    return [{"x": float(x), "y": float(y)} for x, y in points + [points[0]]]


def square(x0, y0, x1, y1):
    return ring([(x0, y0), (x1, y0), (x1, y1), (x0, y1)])


SHAPES = [
    (1, "A", [square(0, 0, 2, 2), square(0.5, 0.5, 1, 1)]),
    (2, "B", [square(2, 0, 4, 2)]),
    (3, "C", [ring([(0, 3), (3, 3), (3, 5), (2, 5), (2, 4), (1, 4), (1, 5), (0, 5)])]),
    (4, "D", [square(0.5, 0.5, 1, 1)]),
]


def shapes_df(spark):
    return spark.createDataFrame(SHAPES, "object_id long, zipcode string, rings array<array<struct<x:double,y:double>>>")


def even_odd(px, py, pts):
    inside = False
    n = len(pts)
    for i in range(n):
        x1, y1 = pts[i]["x"], pts[i]["y"]
        x2, y2 = pts[(i + 1) % n]["x"], pts[(i + 1) % n]["y"]
        if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * ((x2 - x1) / (y2 - y1)):
            inside = not inside
    return inside


def brute(px, py):
    keys = sorted({k for _, k, rings in SHAPES
                   if even_odd(px, py, rings[0]) and not any(even_odd(px, py, h) for h in rings[1:])})
    return (keys[0] if keys else None), len(keys)


def locate(spark, pts):
    df = spark.createDataFrame(pts, "lon double, lat double")
    out = spatial.locate_points(df, shapes_df(spark), "zipcode", "lon", "lat", cell=0.7).collect()
    return {(r.lon, r.lat): (r.match, r.match_count) for r in out}


def test_named_cases(spark):
    got = locate(spark, [(0.2, 0.2), (0.7, 0.7), (1.5, 4.5), (0.5, 4.5), (2.0, 1.0), (4.0, 1.0),
                         (1.0, 0.0), (9.0, 9.0)])
    assert got[(0.2, 0.2)] == ("A", 1)
    assert got[(0.7, 0.7)] == ("D", 1)          # in A's hole, inside the building ZIP
    assert got[(1.5, 4.5)] == (None, 0)         # in C's concave notch
    assert got[(0.5, 4.5)] == ("C", 1)
    assert got[(2.0, 1.0)] == ("B", 1)          # shared edge: exactly one
    assert got[(4.0, 1.0)] == (None, 0)         # right edge is outside
    assert got[(1.0, 0.0)] == ("A", 1)          # bottom edge is inside
    assert got[(9.0, 9.0)] == (None, 0)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10, 50), st.integers(-10, 60)), min_size=20, max_size=60))
def test_grid_join_equals_brute_force(spark, pts):
    rnd = random.Random(len(pts))
    pts = [(x / 10, y / 10) for x, y in pts] + [(rnd.uniform(-1, 5), rnd.uniform(-1, 6)) for _ in range(30)]
    got = locate(spark, pts)
    for p in pts:
        assert got[p] == brute(*p), p


def xy(rings):
    return [[p["x"] for p in r] for r in rings], [[p["y"] for p in r] for r in rings]


def test_overlap_fraction():
    a = xy([square(0, 0, 2, 2)])
    assert abs(polygon_overlap_fraction(*a, *xy([square(1, 0, 3, 2)])) - 0.5) < 1e-12
    assert polygon_overlap_fraction(*a, *xy([square(2, 0, 4, 2)])) == 0.0
    assert abs(polygon_overlap_fraction(*a, *xy([square(0, 0, 2, 2)])) - 1.0) < 1e-12
    holed = xy([square(0, 0, 2, 2), square(0.5, 0.5, 1.5, 1.5)])
    assert polygon_overlap_fraction(*holed, *xy([square(0.6, 0.6, 1.4, 1.4)])) == 0.0
    notch = xy([SHAPES[2][2][0]])
    assert polygon_overlap_fraction(*notch, *xy([square(1.2, 4.2, 1.8, 4.8)])) == 0.0
    assert abs(polygon_overlap_fraction(*notch, *xy([square(0, 3, 1, 4)])) - 1.0) < 1e-12


def test_zones_to_zip(spark):
    zips = shapes_df(spark).where("zipcode in ('A', 'B')")
    zones = spark.createDataFrame([
        (10, 1, "inside A", "X", [square(0.1, 0.1, 0.4, 0.4)]),
        (11, 2, "across", "X", [square(1.0, 1.2, 3.8, 1.8)]),
        (12, 3, "touching", "X", [square(4.0, 0.0, 5.0, 1.0)]),
        (13, 4, "two pieces", "X", [square(0.1, 1.5, 0.3, 1.9)]),
        (14, 4, "two pieces", "X", [square(3.0, 0.1, 3.5, 0.3)]),
    ], "object_id long, location_id int, zone string, borough string, rings array<array<struct<x:double,y:double>>>")
    got = {r.location_id: (r.zip, r.match_count) for r in spatial.zones_to_zip(zones, zips, cell=0.5).collect()}
    assert got[1] == ("A", 1)
    assert got[2] == ("B", 2)       # the centroid (2.4, 1.5) lies in B
    assert got[3] == (None, 0)      # touches B along an edge only
    assert got[4] == ("A", 2)       # the centroid of both pieces, (1.89, 0.87), lies in A


def test_zones_to_zip_on_real_shapes_by_sampling(spark, sf001):
    """Points sampled inside a zone that fall in a ZIP area prove a positive overlap."""
    from pyspark.sql import functions as F

    zones = spark.read.parquet(f"{sf001}/taxi_zones.parquet")
    zips = spark.read.parquet(f"{sf001}/zip_areas.parquet")
    resolved = {r.location_id: (r.zip, r.match_count) for r in spatial.zones_to_zip(zones, zips).collect()}
    cands = spatial.zones_to_zip(zones, zips)
    assert len(resolved) == zones.select("location_id").distinct().count()
    boxes = zones.select(
        "location_id",
        F.array_min(F.transform(F.get("rings", 0), lambda p: p.x)).alias("x0"),
        F.array_max(F.transform(F.get("rings", 0), lambda p: p.x)).alias("x1"),
        F.array_min(F.transform(F.get("rings", 0), lambda p: p.y)).alias("y0"),
        F.array_max(F.transform(F.get("rings", 0), lambda p: p.y)).alias("y1"))
    cells = boxes.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(15 * 15 - 1))))
    grid = cells.withColumn("i", F.col("k") % 15).withColumn("j", (F.col("k") / 15).cast("int"))
    pts = grid.select(
        "location_id",
        (F.col("x0") + (F.col("x1") - F.col("x0")) * (F.col("i") + 0.37) / 15).alias("lon"),
        (F.col("y0") + (F.col("y1") - F.col("y0")) * (F.col("j") + 0.61) / 15).alias("lat"))
    in_zone = spatial.locate_points(pts, zones, "location_id", "lon", "lat").where(
        F.col("match") == F.col("location_id")).drop("match", "match_count")
    hits = spatial.locate_points(in_zone, zips, "zipcode", "lon", "lat").where(F.col("match").isNotNull())
    seen = {}
    for r in hits.select("location_id", "match").distinct().collect():
        seen.setdefault(r.location_id, set()).add(r.match)
    lists = {r.location_id: r for r in cands.collect()}
    for loc, zs in seen.items():
        assert lists[loc].match_count >= len(zs), loc
        assert resolved[loc][0] is not None
    assert sum(1 for v in resolved.values() if v[1] == 0) < len(resolved) / 4


def test_shuffled_index_matches_broadcast(spark, sf001):
    from citypulse.operators import cleaning
    pts = cleaning.clean_uber_pickups(spark.read.parquet(f"{sf001}/uber_pickups.parquet"))
    zips = spark.read.parquet(f"{sf001}/zip_areas.parquet")
    small = spatial.locate_points(pts, zips, "zipcode", "lon", "lat")
    big = spatial.locate_points(pts, zips, "zipcode", "lon", "lat", max_broadcast_edges=0)
    assert sorted(map(tuple, small.collect()), key=repr) == sorted(map(tuple, big.collect()), key=repr)
    assert spatial.index_edge_bound(zips) > 0


def _box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def test_region_overlap_areas_by_hand():
    square, hole = _box(0, 0, 4, 4), _box(1, 1, 3, 3)
    area = lambda a, b: pytest.approx(region_overlap_area(a, b), abs=1e-12)
    assert 16 == area([[square]], [[square]])
    assert 12 == area([[square, hole]], [[square[::-1]]])
    assert 12 == area([[square, hole]], [[square, hole]])
    assert 4 == area([[square]], [[hole]]) and 0 == area([[square, hole]], [[hole]])
    assert 0 == area([[square]], [[_box(4, 0, 8, 4)]]) and 0 == area([[square]], [[_box(9, 9, 10, 10)]])
    # Two parts that overlap count once; a part may fill the hole of another.
    assert 14 == area([[_box(0, 0, 3, 4)], [_box(2, 0, 3.5, 4)]], [[square]])
    assert 16 == area([[square, hole], [hole]], [[square]])
    # A triangle through the middle, and a star-like crossing of two triangles.
    assert 8 == area([[square]], [[[(0, 0), (4, 0), (4, 4), (0, 0)]]])
    assert 1 == area([[[(0, 0), (4, 0), (2, 2), (0, 0)]]], [[[(2, 0), (4, 2), (2, 2), (2, 0)], ], [_box(0, 0, 2, 0.0)]])
    assert 0 == area([], [[square]])


def test_zone_zip_overlaps(spark):
    schema = "object_id long, {} , rings array<array<struct<x:double,y:double>>>"
    at = lambda *box: [_box(*[v / 100 for v in box])]
    zones = spark.createDataFrame([(1, 7, at(0, 0, 4, 4)), (2, 7, at(4, 0, 6, 4)), (3, 8, at(20, 0, 24, 4)), (3, 8, at(20, 0, 24, 4))],
                                  schema.format("location_id int"))
    zips = spark.createDataFrame([(1, "a", [*at(0, 0, 5, 4), *at(1, 1, 2, 2)]), (2, "b", at(1, 1, 2, 2)), (3, "c", at(6, 0, 20, 4)),
                                  (4, "a", at(23, 3, 30, 9)), (5, "d", at(0, 4, 6, 5))], schema.format("zipcode string"))
    found = {(r[0], r[1]): (round(r[2] * 1e4, 6), round(r[3], 6)) for r in spatial.zone_zip_overlaps(zones, zips).collect()}
    assert found == {(7, "a"): (19, round(19 / 24, 6)), (7, "b"): (1, round(1 / 24, 6)), (8, "a"): (1, 0.0625)}


def test_overlaps_agree_with_the_zone_mapping(spark, sf001):
    found = catalog.zone_zip_overlaps(spark, sf001).toPandas()
    mapped = catalog.zones_to_zip(spark, sf001).toPandas().set_index("location_id").match_count
    assert found.groupby("location_id").size().reindex(mapped.index, fill_value=0).tolist() == mapped.tolist()
    assert found.groupby("location_id").zone_share.sum().max() < 1 + 1e-9
