"""ZIP enrichment keeps every fact row; lookups answer exactly; ranks share ties."""

from pyspark.sql import functions as F

from citypulse.operators import zips
from citypulse.plans import catalog


def test_enrichment_keeps_rows(spark, sf001):
    trips = catalog.clean_taxi_trips(spark, sf001).count()
    assert catalog.enrich_trips_with_zips(spark, sf001).count() == trips
    permits = catalog.clean_permits(spark, sf001).count()
    assert catalog.enrich_permits_with_zips(spark, sf001).count() == permits


def test_zip_counts_sum_to_totals(spark, sf001):
    counts = catalog.counts_by_zip(spark, sf001)
    taxi = counts.where(F.col("dataset") == "taxi").agg(F.sum("n")).first()[0]
    assert taxi == catalog.clean_taxi_trips(spark, sf001).count()
    permits = counts.where(F.col("dataset") == "permits").agg(F.sum("n")).first()[0]
    assert permits == catalog.clean_permits(spark, sf001).count()
    by_row = (catalog.enrich_trips_with_zips(spark, sf001).groupBy(F.col("pu_zip").alias("zip")).count()
              .withColumnRenamed("count", "n"))
    got = {r.zip: r.n for r in counts.where(F.col("dataset") == "taxi").collect()}
    assert got == {r.zip: r.n for r in by_row.collect()}


def test_daily_zip_subtotals(spark, sf001):
    d = catalog.daily_zip_counts(spark, sf001)
    detail = d.where(~F.col("is_subtotal")).groupBy("dataset", "zip").agg(F.sum("n").alias("n"))
    sub = d.where(F.col("is_subtotal")).select("dataset", "zip", "n")
    assert sorted(map(tuple, detail.collect()), key=repr) == sorted(map(tuple, sub.collect()), key=repr)
    assert d.where(F.col("is_subtotal") & F.col("day").isNotNull()).count() == 0


def test_lookups(spark):
    counts = spark.createDataFrame([("taxi", "10001", 5), ("taxi", None, 2)], "dataset string, zip string, n long")
    assert zips.lookup_by_zip(counts, "taxi", " 10001 ").collect()[0].n == 5
    assert zips.lookup_by_zip(counts, "taxi", "99999").count() == 0
    assert zips.lookup_by_zip(counts, "taxi", "10001' OR '1'='1").count() == 0
    years = spark.createDataFrame([("taxi", 2018, 5)], "dataset string, year int, n long")
    assert zips.lookup_by_year(years, "taxi", 2019).count() == 0


def test_rank_ties(spark):
    p = spark.createDataFrame([("a", 5, 1), ("b", 5, 2), ("c", 3, 3)], "zip string, permits long, pickups long")
    lic = spark.createDataFrame([], "zip string, licences long, pickups long")
    got = {r.zip: r.rank for r in zips.rank_by_activity(p, lic).collect()}
    assert got == {"a": 1, "b": 1, "c": 3}


def test_top_pickup_zips(spark, sf001):
    top = catalog.top_pickup_zips(spark, sf001).orderBy("position").collect()
    assert [r.position for r in top] == list(range(1, len(top) + 1)) and len(top) <= 20
    keys = [(-r.pickups, r.zip) for r in top]
    assert keys == sorted(keys)


def test_series_zscores_are_standardised(spark, sf001):
    for name, col in (("permit_trip_series", "permits"), ("permit_trip_series_outer", "permits")):
        s = getattr(catalog, name)(spark, sf001)
        for c in (col, "pickups"):
            m = s.agg(F.avg(c + "_z").alias("m"), F.stddev_samp(c + "_z").alias("sd"),
                      F.count(c).alias("n"), F.count(c + "_z").alias("nz")).first()
            assert m.n == m.nz
            if m.n > 1:
                assert abs(m.m) < 1e-9 and abs(m.sd - 1.0) < 1e-9
    outer = catalog.permit_trip_series_outer(spark, sf001)
    inner = catalog.permit_trip_series(spark, sf001)
    both = outer.where(F.col("permits").isNotNull() & F.col("pickups").isNotNull())
    assert both.count() == inner.count()
    assert outer.where(F.col("zip").isNull()).count() == 0


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_zone_first_counts_equal_row_level_counts(spark, sf001):
    """Counting trips per zone before mapping zones to ZIPs gives the row-level answers."""
    enriched = catalog.enrich_trips_with_zips(spark, sf001)
    daily = catalog.daily_zip_counts(spark, sf001)
    taxi_daily = daily.where((F.col("dataset") == "taxi") & ~F.col("is_subtotal")).select("day", "zip", "n")
    row_level = enriched.groupBy(F.to_date("pickup_ts").alias("day"), F.col("pu_zip").alias("zip")).agg(
        F.count(F.lit(1)).alias("n"))
    assert _sorted(taxi_daily) == _sorted(row_level)
    airport = catalog.airport_zip_pickups_daily(spark, sf001)
    airport_rows = (enriched.where(F.col("pu_zip").isin("11371", "11430", "07114"))
                    .groupBy(F.to_date("pickup_ts").alias("day"), F.col("pu_zip").alias("zip"))
                    .agg(F.count(F.lit(1)).alias("n")))
    assert _sorted(airport) == _sorted(airport_rows)
    in_year = catalog.permits_vs_pickups_in_year(spark, sf001).select("zip", "pickups")
    pickups_2018 = (enriched.where((F.year("pickup_ts") == 2018) & F.col("pu_zip").isNotNull())
                    .groupBy(F.col("pu_zip").alias("zip")).agg(F.count(F.lit(1)).alias("pickups")))
    got = dict(_sorted(in_year))
    want = dict(_sorted(pickups_2018))
    assert got and all(want[z] == n for z, n in got.items())
