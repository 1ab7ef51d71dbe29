"""Ordering helpers and the coordinate-key join."""

from citypulse.operators import ordering, spatial


def test_sort_orders(spark):
    df = spark.createDataFrame([(None, 1), ("10002", 5), ("10001", 5)], "zip string, n long")
    assert [r.zip for r in ordering.sort_nulls_last(df, ["zip"]).collect()] == ["10001", "10002", None]
    assert [r.zip for r in ordering.sort_nulls_first(df, ["zip"]).collect()] == [None, "10001", "10002"]
    assert [r.zip for r in ordering.busiest_first(df, "n", "zip").collect()] == ["10001", "10002", None]
    assert [r.zip for r in ordering.preview(df, ["zip"], 1).collect()] == [None]


def test_join_points_by_coordinate(spark):
    pts = spark.createDataFrame([(-73.95485, 40.7), (-73.9, 40.75), (-73.0, 40.0)], "lon double, lat double")
    mapping = spark.createDataFrame([(-73.95485, 40.7, "11211"), (-73.95485, 40.7, "11206"),
                                     (-73.9, 40.75, None)], "lon double, lat double, zip string")
    got = [tuple(r) for r in spatial.join_points_by_coordinate(pts, mapping).collect()]
    assert got == [(-73.95485, 40.7, "11206")]
