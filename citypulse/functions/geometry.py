"""Polygon geometry as Spark column expressions.

Rings are ``array<struct<x, y>>`` with x the longitude and y the latitude.
Containment uses the even-odd (ray crossing) rule with a half-open convention:
a point on a left or bottom edge is inside, one on a right or top edge is
outside, so a point on an edge shared by two areas lies in exactly one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ring_edges(ring: Column) -> Column:
    """Non-horizontal edges of a ring as structs (x1, y1, x2, y2, k).

    ``k`` is the inverse slope dx/dy. Horizontal edges never cross a horizontal
    ray and are dropped, so the crossing test needs no division per point. The
    edge from the last vertex back to the first is included, so rings need not be
    closed.
    """
    n = F.size(ring)

    def edge(i):
        a = F.get(ring, i)
        b = F.get(ring, F.pmod(i + 1, n))
        return F.struct(a.x.alias("x1"), a.y.alias("y1"), b.x.alias("x2"), b.y.alias("y2"),
                        F.try_divide(b.x - a.x, b.y - a.y).alias("k"))

    edges = F.transform(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), edge)
    return F.filter(edges, lambda e: e.y1 != e.y2)


def crosses(e: Column, px: Column, py: Column) -> Column:
    """Does the ray from (px, py) towards +x cross edge ``e``?"""
    return ((e.y1 > py) != (e.y2 > py)) & (px < e.x1 + (py - e.y1) * e.k)


def inside_edges(edges: Column, px: Column, py: Column) -> Column:
    """Even-odd test of a point against a ring given by its edge list."""
    return F.aggregate(edges, F.lit(False), lambda acc, e: acc != crosses(e, px, py))


def ring_area_centroid(ring: Column) -> Column:
    """Struct (twice_area, cx, cy) of a ring; twice_area is signed by orientation.

    Coordinates are taken relative to the ring's first vertex for precision.
    """
    n = F.size(ring)
    x0 = F.get(ring, 0).x
    y0 = F.get(ring, 0).y

    def step(acc, i):
        a = F.get(ring, i)
        b = F.get(ring, F.pmod(i + 1, n))
        ax, ay, bx, by = a.x - x0, a.y - y0, b.x - x0, b.y - y0
        cr = ax * by - bx * ay
        return F.struct((acc.a + cr).alias("a"), (acc.sx + (ax + bx) * cr).alias("sx"),
                        (acc.sy + (ay + by) * cr).alias("sy"))

    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy"))
    s = F.aggregate(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), zero, step)
    return F.struct(s.a.alias("twice_area"),
                    (x0 + F.try_divide(s.sx, 3 * s.a)).alias("cx"),
                    (y0 + F.try_divide(s.sy, 3 * s.a)).alias("cy"))
