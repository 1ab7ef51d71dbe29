"""Correlation, regression and z-score rules on small series."""

import datetime as dt

from pyspark.sql import functions as F

from citypulse.operators import airports as air
from citypulse.operators import series

PAIRED = "day date, month int, zone int, airport string, trips bigint, passengers bigint, flights bigint"


def paired(spark, rows):
    return spark.createDataFrame(rows, PAIRED)


def day(m, d, y=2018):
    return dt.date(y, m, d)


def test_correlation_cells(spark):
    rows = [(day(1, d), 1, 132, "JFK", t, p, f) for d, (f, t, p) in enumerate([(1, 2, 9), (2, 4, 8), (3, 6, 7)], 1)]
    rows += [(day(2, 1), 2, 1, "EWR", 5, 5, 1)]
    rows += [(day(3, d), 3, 138, "LGA", 3, d, d) for d in (1, 2, 3)]
    out = {(r.month, r.airport): r for r in air.monthly_correlation(paired(spark, rows)).collect()}
    assert len(out) == 36
    assert abs(out[(1, "JFK")].trip_corr - 1.0) < 1e-12 and abs(out[(1, "JFK")].passenger_corr + 1.0) < 1e-12
    assert out[(2, "EWR")].trip_corr == 0.0 and out[(2, "EWR")].n_days == 1
    assert out[(3, "LGA")].trip_corr == 0.0 and abs(out[(3, "LGA")].passenger_corr - 1.0) < 1e-12
    assert out[(4, "JFK")].n_days == 0 and out[(4, "JFK")].trip_corr == 0.0
    assert all(-1.0 <= r.trip_corr <= 1.0 for r in out.values())


def test_year_filter(spark):
    rows = [(day(1, d, 2017), 1, 132, "JFK", d, d, d) for d in (1, 2, 3)]
    rows += [(day(1, d, 2018), 1, 132, "JFK", 4 - d, d, d) for d in (1, 2, 3)]
    pooled = {(r.month, r.airport): r for r in air.monthly_correlation(paired(spark, rows)).collect()}
    y2018 = {(r.month, r.airport): r for r in air.monthly_correlation(paired(spark, rows), 2018).collect()}
    assert pooled[(1, "JFK")].n_days == 6 and y2018[(1, "JFK")].n_days == 3
    assert abs(y2018[(1, "JFK")].trip_corr + 1.0) < 1e-12


def test_regression(spark):
    pu = paired(spark, [(day(1, d), 1, 132, "JFK", 2 * d + 1, d, d) for d in (1, 2, 3, 4)]
                + [(day(1, 1), 1, 1, "EWR", 3, 3, 2), (day(1, 2), 1, 1, "EWR", 5, 5, 2)]
                + [(day(1, d), 1, 138, "LGA", 7, 7, d) for d in (1, 2)])
    do = paired(spark, [])
    out = {(r.direction, r.airport): r for r in air.airport_regression(pu, do).collect()}
    assert len(out) == 6
    jfk = out[("pickup", "JFK")]
    assert abs(jfk.slope - 2.0) < 1e-12 and abs(jfk.intercept - 1.0) < 1e-12 and abs(jfk.r2 - 1.0) < 1e-12
    ewr = out[("pickup", "EWR")]
    assert ewr.slope is None and ewr.intercept is None and ewr.r2 is None
    lga = out[("pickup", "LGA")]
    assert lga.slope == 0.0 and lga.r2 is None
    assert out[("dropoff", "JFK")].n_days == 0 and out[("dropoff", "JFK")].slope is None


def test_zscores(spark):
    df = spark.createDataFrame([(1, 5, 1), (2, 5, None), (3, 5, 3)], "a long, b long, c long")
    out = series.with_zscores(df, ["a", "b", "c"]).orderBy("a").collect()
    assert [r.a_z for r in out] == [-1.0, 0.0, 1.0]
    assert all(r.b_z is None for r in out)
    assert out[1].c_z is None and abs(out[0].c_z + 0.7071067811865475) < 1e-12


def test_matrices_carry_passengers(spark):
    rows = [(day(1, d), 1, 132, "JFK", t, p, f) for d, (f, t, p) in enumerate([(1, 2, 9), (2, 4, 8), (3, 6, 7)], 1)]
    corr = air.monthly_correlation(paired(spark, rows))
    m = air.correlation_matrices(corr, corr)
    assert m.count() == 48
    jan = {(r.direction, r.measure): r.JFK for r in m.where(F.col("month") == 1).collect()}
    assert abs(jan[("pickup", "trips")] - 1.0) < 1e-12 and abs(jan[("pickup", "passengers")] + 1.0) < 1e-12
