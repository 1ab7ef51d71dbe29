"""Spatial joins without a geometry library: grid-cell equi-joins plus exact tests.

Shapes are cut into square grid cells of their bounding boxes. Each cell keeps,
per shape, only the edges that can matter to a crossing ray from a point in that
cell. A point finds its cell by arithmetic, joins the cell index on the cell key
and tests only the shapes listed there. Because every candidate of a point sits
in one array on the point's row, placing points needs no point id and no second
shuffle: with a broadcast index the point side is never shuffled at all.
"""

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from citypulse.functions.geometry import inside_edges, ring_area_centroid, ring_edges
from citypulse.operators.polygons import polygon_overlap_fraction, region_overlap_area

# Side of a grid cell, in degrees (about 1 km at New York's latitude).
DEFAULT_CELL = 0.01
# An index with at most this many edge entries is broadcast to every task.
MAX_BROADCAST_EDGES = 4_000_000
# Overlaps smaller than this fraction of the smaller shape count as touching only.
MIN_OVERLAP_FRACTION = 1e-9
_EPS = 1e-9


def _bbox(ring: Column, axis: str, fn) -> Column:
    return fn(F.transform(ring, lambda p: p[axis]))


def shape_cells(shapes: DataFrame, key: str, cell: float = DEFAULT_CELL) -> DataFrame:
    """One row per (shape row, grid cell its outer ring's bounding box touches)."""
    s = shapes.select(
        F.col(key).alias("key"), "object_id", "rings",
        _bbox(F.get(F.col("rings"), 0), "x", F.array_min).alias("minx"),
        _bbox(F.get(F.col("rings"), 0), "x", F.array_max).alias("maxx"),
        _bbox(F.get(F.col("rings"), 0), "y", F.array_min).alias("miny"),
        _bbox(F.get(F.col("rings"), 0), "y", F.array_max).alias("maxy"),
    ).where(F.col("minx").isNotNull())
    return (s.withColumn("cx", F.explode(F.sequence(F.floor(F.col("minx") / cell),
                                                    F.floor(F.col("maxx") / cell))))
             .withColumn("cy", F.explode(F.sequence(F.floor(F.col("miny") / cell),
                                                    F.floor(F.col("maxy") / cell)))))


def shape_index(shapes: DataFrame, key: str, cell: float = DEFAULT_CELL) -> DataFrame:
    """Grid-cell index of ``shapes``: one row per cell with its candidate shapes.

    ``shapes`` has ``object_id``, the key column and ``rings`` (outer ring first,
    then holes). Each candidate carries its bounding box, its outer ring's edges
    and its holes' edges, all limited to edges that reach the cell's row band and
    are not wholly left of the cell; dropped edges cannot be crossed by a ray
    from any point of the cell, so the test stays exact.
    """
    cells = shape_cells(shapes, key, cell)
    lo_x = F.col("cx") * cell - _EPS
    lo_y = F.col("cy") * cell - _EPS
    hi_y = (F.col("cy") + 1) * cell + _EPS

    def keep(e):
        return (F.greatest(e.y1, e.y2) >= lo_y) & (F.least(e.y1, e.y2) <= hi_y) & \
            (F.greatest(e.x1, e.x2) >= lo_x)

    banded = cells.select(
        "cx", "cy", "key", "minx", "maxx", "miny", "maxy",
        F.filter(ring_edges(F.get(F.col("rings"), 0)), keep).alias("shell"),
        F.filter(F.transform(F.slice(F.col("rings"), 2, 1 << 30), lambda r: F.filter(ring_edges(r), keep)),
                 lambda h: F.size(h) > 0).alias("holes"),
    ).where(F.size("shell") > 0)
    return banded.groupBy("cx", "cy").agg(F.collect_list(F.struct(
        "key", "minx", "maxx", "miny", "maxy", "shell", "holes")).alias("cands"))


def index_edge_bound(shapes: DataFrame, cell: float = DEFAULT_CELL) -> int:
    """Upper bound on the edge entries of ``shape_index(shapes)``.

    Each shape row contributes at most its vertex count once per grid cell of its
    bounding box, so the bound needs one small aggregate over the shapes only.
    """
    outer = F.get(F.col("rings"), 0)
    xs, ys = F.transform(outer, lambda p: p["x"]), F.transform(outer, lambda p: p["y"])
    cells = ((F.floor(F.array_max(xs) / cell) - F.floor(F.array_min(xs) / cell) + 1)
             * (F.floor(F.array_max(ys) / cell) - F.floor(F.array_min(ys) / cell) + 1))
    vertices = F.aggregate("rings", F.lit(0).cast("long"), lambda acc, r: acc + F.size(r))
    return shapes.select(F.sum(cells * vertices)).first()[0] or 0


def locate_points(points: DataFrame, shapes: DataFrame, key: str, x: str, y: str,
                  cell: float = DEFAULT_CELL, max_broadcast_edges: int = MAX_BROADCAST_EDGES,
                  keep_keys: bool = False) -> DataFrame:
    """Add ``match_count`` (distinct shape keys containing the point) and ``match``.

    ``match`` is the smallest such key, null when none. Every input row is kept.
    With ``keep_keys`` the sorted list of matching keys stays as ``match_keys``.
    Beyond the broadcast bound the index is joined by a shuffle on the cell key;
    adaptive execution then splits cells that hold many points.
    """
    index = shape_index(shapes, key, cell).withColumnRenamed("cx", "_cx").withColumnRenamed("cy", "_cy")
    if index_edge_bound(shapes, cell) <= max_broadcast_edges:
        index = F.broadcast(index)
    p = (points.withColumn("_cx", F.floor(F.col(x) / cell))
         .withColumn("_cy", F.floor(F.col(y) / cell)))
    px, py = F.col(x), F.col(y)
    joined = p.join(index, ["_cx", "_cy"], "left")

    def hit(c):
        return ((px >= c.minx) & (px <= c.maxx) & (py >= c.miny) & (py <= c.maxy)
                & inside_edges(c["shell"], px, py)
                & ~F.exists(c["holes"], lambda h: inside_edges(h, px, py)))

    keys = F.array_sort(F.array_distinct(F.transform(F.filter("cands", hit), lambda c: c.key)))
    out = joined.withColumn("_keys", keys).withColumn(
        "match_count", F.when(F.col("_keys").isNull(), 0).otherwise(F.size("_keys")).cast("int")
    ).withColumn("match", F.get(F.col("_keys"), 0))
    cols = [c for c in points.columns] + ["match_count", "match"]
    if keep_keys:
        out = out.withColumn("match_keys", F.coalesce(F.col("_keys"), F.array().cast("array<string>")))
        cols.append("match_keys")
    return out.select(*cols)


def _overlap_batch(ax: pd.Series, ay: pd.Series, bx: pd.Series, by: pd.Series) -> pd.Series:
    return pd.Series([polygon_overlap_fraction(a1, a2, b1, b2) for a1, a2, b1, b2 in zip(ax, ay, bx, by)],
                     dtype="float64")


def _overlap_fraction(*cols: str) -> Column:
    """Arrow-batched overlap fraction of candidate shape pairs."""
    return pandas_udf(_overlap_batch, "double")(*cols)


def _coords(rings: Column, axis: str) -> Column:
    return F.transform(rings, lambda r: F.transform(r, lambda p: p[axis]))


def area_centroids(shapes: DataFrame, key: str) -> DataFrame:
    """Centroid of each key's whole area (all its rows, holes subtracted)."""
    rings = shapes.select(F.col(key).alias("key"), F.posexplode("rings").alias("ring_idx", "ring"))
    rc = rings.select("key", "ring_idx", ring_area_centroid(F.col("ring")).alias("g")).where(
        F.col("g.twice_area") != 0)
    w = F.when(F.col("ring_idx") == 0, F.lit(1.0)).otherwise(F.lit(-1.0)) * F.abs(F.col("g.twice_area")) / 2
    agg = rc.groupBy("key").agg(F.sum(w).alias("w"), F.sum(w * F.col("g.cx")).alias("wx"),
                                F.sum(w * F.col("g.cy")).alias("wy"))
    return agg.select("key", F.try_divide("wx", "w").alias("cx"), F.try_divide("wy", "w").alias("cy"))


def zones_to_zip(zones: DataFrame, zips: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """One ZIP code per taxi zone from the overlap of zone and ZIP shapes.

    Candidates are the ZIP codes overlapping the zone with positive area. The
    chosen ZIP contains the centroid of the zone's whole area, else it is the
    smallest candidate. Both inputs are shape tables of fixed size; candidate
    pairs come from an equi-join on grid cells, and only those pairs reach the
    exact area helper.
    """
    zc = shape_cells(zones, "location_id", cell).select(
        F.col("key").alias("location_id"), F.col("object_id").alias("zone_obj"), "cx", "cy",
        F.col("minx").alias("zminx"), F.col("maxx").alias("zmaxx"),
        F.col("miny").alias("zminy"), F.col("maxy").alias("zmaxy"))
    pc = shape_cells(zips, "zipcode", cell).select(
        F.col("key").alias("zipcode"), F.col("object_id").alias("zip_obj"), "cx", "cy",
        "minx", "maxx", "miny", "maxy")
    pairs = (zc.join(pc, ["cx", "cy"])
             .where((F.col("minx") < F.col("zmaxx")) & (F.col("zminx") < F.col("maxx"))
                    & (F.col("miny") < F.col("zmaxy")) & (F.col("zminy") < F.col("maxy")))
             .select("location_id", "zone_obj", "zipcode", "zip_obj").distinct())
    zr = zones.select(F.col("object_id").alias("zone_obj"), _coords(F.col("rings"), "x").alias("ax"),
                      _coords(F.col("rings"), "y").alias("ay"))
    pr = zips.select(F.col("object_id").alias("zip_obj"), _coords(F.col("rings"), "x").alias("bx"),
                     _coords(F.col("rings"), "y").alias("by"))
    # The pair table is small, so adaptive execution would pack it into one task;
    # an explicit partition count keeps the exact area work spread over all cores.
    spread = zones.sparkSession.sparkContext.defaultParallelism * 2
    scored = (pairs.join(zr, "zone_obj").join(pr, "zip_obj")
              .repartition(spread, "zone_obj", "zip_obj")
              .withColumn("frac", _overlap_fraction("ax", "ay", "bx", "by")))
    candidates = (scored.where(F.col("frac") > MIN_OVERLAP_FRACTION)
                  .groupBy("location_id").agg(F.array_sort(F.collect_set("zipcode")).alias("cands")))
    # ZIP pieces containing the zone's centroid: the centroid's grid cell is joined
    # to the pieces' cells, then tested against that piece's rings.
    centroids = (area_centroids(zones, "location_id").withColumnRenamed("key", "location_id")
                 .withColumn("cx_cell", F.floor(F.col("cx") / cell)).withColumn("cy_cell", F.floor(F.col("cy") / cell)))
    cx, cy = F.col("cx"), F.col("cy")
    piece_cells = pc.select("zipcode", "zip_obj", F.col("cx").alias("cx_cell"), F.col("cy").alias("cy_cell"))
    tested = (centroids.join(piece_cells, ["cx_cell", "cy_cell"])
              .join(zips.select(F.col("object_id").alias("zip_obj"), "rings"), "zip_obj")
              .where(inside_edges(ring_edges(F.get(F.col("rings"), 0)), cx, cy)
                     & ~F.exists(F.slice(F.col("rings"), 2, 1 << 30), lambda r: inside_edges(ring_edges(r), cx, cy))))
    holders = tested.groupBy("location_id").agg(F.collect_set("zipcode").alias("match_keys"))
    attrs = zones.groupBy("location_id").agg(F.first("zone").alias("zone"), F.first("borough").alias("borough"))
    j = attrs.join(candidates, "location_id", "left").join(holders, "location_id", "left")
    inside = F.array_sort(F.array_intersect(F.coalesce("cands", F.array().cast("array<string>")),
                                            F.coalesce("match_keys", F.array().cast("array<string>"))))
    return j.select(
        "location_id", "zone", "borough",
        F.coalesce(F.get(inside, 0), F.get(F.col("cands"), 0)).alias("zip"),
        F.when(F.col("cands").isNull(), 0).otherwise(F.size("cands")).cast("int").alias("match_count"),
    )


def _corners(parts: list) -> list:
    return [[[(p["x"], p["y"]) for p in ring] for ring in part] for part in parts]


def _region_overlaps(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([region_overlap_area(_corners(x), _corners(y)) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())


def _regions(shapes: DataFrame, key: str) -> DataFrame:
    """Each key with all its polygons and the area of their union. A key has a handful of rows."""
    parts = shapes.where(F.size("rings") > 0).groupBy(F.col(key).alias("key")).agg(F.collect_set("rings").alias("parts"))
    return parts.withColumn("area", F.arrow_udf(_region_overlaps, "double")("parts", "parts"))


def zone_zip_overlaps(zones: DataFrame, zips: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """Every taxi zone and ZIP code whose areas overlap, with the shared area and the zone's share in it.

    The area of a zone or ZIP is the union of its polygons, in square degrees. Areas that only touch
    give no row. Only pairs whose bounding boxes meet in a grid cell are measured.
    """
    cells = lambda shapes, key, name: shape_cells(shapes, key, cell).select(F.col("key").alias(name), "cx", "cy").distinct()
    pairs = cells(zones, "location_id", "location_id").join(cells(zips, "zipcode", "zipcode"), ["cx", "cy"]).select(
        "location_id", "zipcode").distinct()
    a = _regions(zones, "location_id").select(F.col("key").alias("location_id"), F.col("parts").alias("a"), F.col("area").alias("zone_area"))
    b = _regions(zips, "zipcode").select(F.col("key").alias("zipcode"), F.col("parts").alias("b"), F.col("area").alias("zip_area"))
    # Few rows with much work each: spread over all cores, which adaptive execution would not do.
    spread = zones.sparkSession.sparkContext.defaultParallelism * 2
    measured = (pairs.join(a, "location_id").join(b, "zipcode").repartition(spread, "location_id", "zipcode")
                .withColumn("overlap_area", F.arrow_udf(_region_overlaps, "double")("a", "b")))
    return measured.where(F.col("overlap_area") > MIN_OVERLAP_FRACTION * F.least("zone_area", "zip_area")).select(
        "location_id", "zipcode", "overlap_area", (F.col("overlap_area") / F.col("zone_area")).alias("zone_share"))


# Coordinates match a stored point mapping at this many decimals.
COORDINATE_DECIMALS = 4


def rounded_points(points: DataFrame, decimals: int = COORDINATE_DECIMALS) -> DataFrame:
    """``points`` with lat and lon rounded half away from zero, as stored point tables have them."""
    return points.withColumns({c: F.round(c, decimals) for c in ("lat", "lon")})


def join_points_by_coordinate(points: DataFrame, point_zip: DataFrame, x: str = "lon", y: str = "lat",
                              decimals: int = COORDINATE_DECIMALS) -> DataFrame:
    """Points with the ZIP of an already resolved point table, matched on equal coordinates.

    ``point_zip`` has (lon, lat, zip) for points placed elsewhere. Coordinates are
    compared as integers scaled by 10^decimals, so equality does not depend on
    binary rounding. Each coordinate keeps its lowest ZIP, so duplicates in the
    mapping never multiply points; points without a match are dropped.
    """
    scale = 10 ** decimals

    def key(df, cx, cy):
        return (df.withColumn("_kx", F.round(F.col(cx) * scale).cast("long"))
                .withColumn("_ky", F.round(F.col(cy) * scale).cast("long")))

    mapping = (key(point_zip.where(F.col("zip").isNotNull()), "lon", "lat")
               .groupBy("_kx", "_ky").agg(F.min("zip").alias("zip")))
    return key(points, x, y).join(mapping, ["_kx", "_ky"], "inner").drop("_kx", "_ky")
