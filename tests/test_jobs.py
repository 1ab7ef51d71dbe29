"""Stage reruns and resumes, incremental upkeep, and streaming restarts."""

import os

from pyspark.sql import functions as F

from citypulse.operators import zips
from citypulse.plans import catalog, incremental, stages
from citypulse.plans.inputs import Inputs
from citypulse.streaming import jobs
from tests.helpers import same_rows


def rows(df):
    return df.collect()


def test_cleaning_rerun_replaces(spark, sf001, scratch):
    first = sorted(map(tuple, stages.run_cleaning(spark, sf001, f"{scratch}/1").collect()))
    second = sorted(map(tuple, stages.run_cleaning(spark, sf001, f"{scratch}/2").collect()))
    assert first == second
    assert dict((d, out) for d, _, out in first)["taxi"] == catalog.clean_taxi_trips(spark, sf001).count()


def test_run_all_resumes(spark, sf001, scratch):
    partial = stages.run_all(spark, sf001, f"{scratch}/a", stop_after="clean")
    assert {r.stage for r in partial.collect()} == {"clean"}
    resumed = stages.run_all(spark, sf001, f"{scratch}/a")
    straight = stages.run_all(spark, sf001, f"{scratch}/b")
    ok, msg = same_rows(resumed.collect(), straight.collect())
    assert ok, msg
    assert resumed.count() == 21


def test_published_tables_hold_their_reports(spark, sf001):
    first = dict(map(tuple, stages.publish_series_and_maps(spark, sf001).collect()))
    assert len(first) == 8 and first["zip_activity_map"] > 0
    assert dict(map(tuple, stages.publish_series_and_maps(spark, sf001).collect())) == first
    for name in ("permit_trip_series_outer_normalised", "zone_airport_activity"):
        stored = stages.stored_output(spark, "publish", sf001, name)
        ok, msg = same_rows(stored.collect(), getattr(catalog, name.removesuffix("_normalised"))(spark, sf001).collect())
        assert ok, msg
    raw = stages.stored_output(spark, "publish", sf001, "licence_trip_series_raw")
    assert raw.columns == ["day", "zip", "licences", "pickups"] and raw.count() == first["licence_trip_series_normalised"]


def test_busiest_zips(spark, sf001):
    table = lambda *rows: spark.createDataFrame(rows, "zip string, n long")
    found = zips.busiest_zips(table(("2", 5), ("1", 5), ("3", 9), (None, 4)), table(("2", 1), ("9", 8)), table(("8", 7)))
    assert sorted(map(tuple, found.collect())) == [
        (1, "3", 9, None, None), (2, "1", 5, None, None), (3, "2", 5, 1, None), (4, "8", None, None, 7), (5, "9", None, 8, None)]
    report = stages.busiest_zips_report(spark, sf001)
    lines = stages.stored_output(spark, "busiest_zips", sf001, "report")
    assert report.count() == lines.count() > 20


def test_rewrite_months_replaces_only_present_months(spark, sf001, scratch):
    raw = Inputs(spark, sf001).raw("taxi_trips")
    store = f"{scratch}/months"
    full = incremental.rewrite_months(raw, store).count()
    only_2016 = raw.where(F.col("pickup_datetime").contains("2016"))
    incremental.rewrite_months(only_2016, store)
    incremental.rewrite_months(only_2016, store)
    after = incremental.stored_months(spark, store)
    assert after.count() == full
    assert after.count() == catalog.clean_taxi_trips(spark, sf001).count()
    assert after.columns[-2:] == ["year", "month"]


def _split(df, n):
    key = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    return [df.where(key == b) for b in range(n)]


def test_merge_daily_counts(spark, sf001, scratch):
    raw = Inputs(spark, sf001).raw("taxi_trips")
    store = f"{scratch}/daily"
    parts = _split(raw, 3)
    for b, part in enumerate(parts):
        assert incremental.merge_daily_pickups(spark, store, part, f"b{b}")
    assert not incremental.merge_daily_pickups(spark, store, parts[0], "b0")
    ok, msg = same_rows(rows(incremental.daily_pickups_table(spark, store)),
                        rows(catalog.airport_pickups_daily(spark, sf001)))
    assert ok, msg


def test_upsert_address_map(spark, sf001, scratch):
    i = Inputs(spark, sf001)
    store = f"{scratch}/addr"
    permits = _split(i.raw("permits"), 3)
    replies = _split(i.raw("geocode_replies"), 3)
    for b in (2, 0, 1):
        incremental.upsert_address_batch(spark, store, permits[b], replies[b], i.zip_areas, f"b{b}")
    incremental.upsert_address_batch(spark, store, permits[0], replies[0], i.zip_areas, "b0")
    ok, msg = same_rows(rows(incremental.address_zip_table(spark, store)),
                        rows(catalog.build_address_zip_map(spark, sf001)))
    assert ok, msg


def _land(spark, df, folder, n):
    """Write ``df`` as ``n`` parquet files into ``folder``, as landing batches."""
    for b, part in enumerate(_split(df, n)):
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp-{b}")
    for b in range(n):
        src = f"{folder}/tmp-{b}"
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.replace(os.path.join(src, f), os.path.join(folder, f"part-{b}.parquet"))


def test_stream_restarts(spark, sf001, scratch):
    raw = Inputs(spark, sf001).raw("taxi_trips")
    first, second = _split(raw, 2)
    src = f"{scratch}/landing"
    os.makedirs(src)
    _land(spark, first, src, 2)
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    store, ckpt2 = f"{scratch}/daily", f"{scratch}/ckpt2"
    jobs.stream_clean_trips(spark, src, sink, ckpt, files_per_batch=1, pattern="part-*.parquet")
    jobs.stream_airport_pickups_daily(spark, src, store, ckpt2, files_per_batch=1, pattern="part-*.parquet")
    second_dir = f"{scratch}/landing2"
    os.makedirs(second_dir)
    _land(spark, second, second_dir, 2)
    for f in sorted(os.listdir(second_dir)):
        if f.endswith(".parquet"):
            os.replace(os.path.join(second_dir, f), os.path.join(src, "late-" + f))
    out = jobs.stream_clean_trips(spark, src, sink, ckpt, files_per_batch=1, pattern="*.parquet")
    again = jobs.stream_clean_trips(spark, src, sink, ckpt, files_per_batch=1, pattern="*.parquet")
    ok, msg = same_rows(rows(out), rows(catalog.clean_taxi_trips(spark, sf001)))
    assert ok, msg
    assert again.count() == out.count()
    daily = jobs.stream_airport_pickups_daily(spark, src, store, ckpt2, files_per_batch=1, pattern="*.parquet")
    ok, msg = same_rows(rows(daily), rows(catalog.airport_pickups_daily(spark, sf001)))
    assert ok, msg


def test_stream_dedup_permits(spark, sf001, scratch):
    raw = Inputs(spark, sf001).raw("permits")
    src = f"{scratch}/permits"
    os.makedirs(src)
    _land(spark, raw.unionAll(raw.limit(50)), src, 3)
    out = jobs.stream_dedup_permits(spark, src, f"{scratch}/sink", f"{scratch}/ckpt", files_per_batch=1,
                                    pattern="part-*.parquet")
    ok, msg = same_rows(rows(out), rows(catalog.clean_permits(spark, sf001)))
    assert ok, msg


def test_stage_outputs_equal_reports(spark, sf001, scratch):
    clean_dir, analysis_dir, compare_dir = f"{scratch}/c", f"{scratch}/a", f"{scratch}/m"
    stages.run_cleaning(spark, sf001, clean_dir, with_address_map=True).collect()
    counts = {r.output: r.rows for r in stages.run_analysis(spark, sf001, clean_dir, analysis_dir).collect()}
    assert set(counts) == set(stages.ANALYTICS_OUTPUTS)
    for name in ("airport_pickups_daily", "flight_departures_daily", "pickups_vs_active_licences"):
        ok, msg = same_rows(rows(spark.read.parquet(f"{analysis_dir}/{name}")), rows(getattr(catalog, name)(spark, sf001)))
        assert ok, (name, msg)
        assert any(f.endswith(".csv") for f in os.listdir(f"{analysis_dir}/csv/{name}"))
    stored = spark.read.parquet(f"{analysis_dir}/counts_by_zip").select("dataset", "zip", "n")
    ok, msg = same_rows(rows(stored), rows(catalog.counts_by_zip(spark, sf001)))
    assert ok, msg
    assert sorted(os.listdir(f"{analysis_dir}/enrich_rides_with_zips"))[-2:] == ["provider=lyft", "provider=uber"]
    cmp = {r.output: r.rows for r in stages.run_comparison_stage(spark, clean_dir, analysis_dir, compare_dir).collect()}
    assert cmp["correlation_report"] == 48
    ok, msg = same_rows(rows(spark.read.parquet(f"{compare_dir}/correlation_report")),
                        rows(catalog.correlation_report(spark, sf001)))
    assert ok, msg
    ok, msg = same_rows(rows(spark.read.parquet(f"{compare_dir}/permits_vs_pickups_in_year")),
                        rows(catalog.permits_vs_pickups_in_year(spark, sf001)))
    assert ok, msg
    for d in ("pickup_trips", "pickup_passengers", "dropoff_trips", "dropoff_passengers"):
        files = [f for f in os.listdir(f"{compare_dir}/csv/{d}") if f.endswith(".csv")]
        assert len(files) == 1
        lines = open(os.path.join(f"{compare_dir}/csv/{d}", files[0])).read().splitlines()
        assert lines[0] == "month,EWR,JFK,LGA" and len(lines) == 13


def test_profile_report(spark, sf001, scratch):
    clean_dir = f"{scratch}/c"
    counts = {r.dataset: (r.rows_in, r.rows_out) for r in stages.run_cleaning(spark, sf001, clean_dir).collect()}
    report = stages.run_profile(spark, sf001, clean_dir, f"{scratch}/p")
    got = {(r.dataset, r.metric, r.key): r.value for r in report.collect()}
    for d, (rows_in, rows_out) in counts.items():
        assert got[(d, "rows_raw", "")] == rows_in and got[(d, "rows_clean", "")] == rows_out
    assert got[("taxi", "column_raw", "vendor_id")] == 0 and got[("taxi", "column_clean", "do_zone")] == 5
    months = {k: v for (d, m, k), v in got.items() if d == "taxi" and m == "month" and k.startswith("pickup_ts:")}
    assert sum(months.values()) == counts["taxi"][1] and "pickup_ts:JANUARY" in months
    zips = sum(v for (d, m, _), v in got.items() if d == "licences" and m == "zip")
    assert zips == counts["licences"][1]


def test_stream_zip_pickup_counts(spark, sf001, scratch):
    i = Inputs(spark, sf001)
    src = f"{scratch}/landing"
    os.makedirs(src)
    _land(spark, i.raw("taxi_trips"), src, 3)
    dim = i.zones_to_zip.select("location_id", "zip")
    out = jobs.stream_zip_pickup_counts(spark, src, dim, f"{scratch}/store", f"{scratch}/ckpt",
                                        files_per_batch=1, pattern="part-*.parquet")
    daily = catalog.daily_zip_counts(spark, sf001)
    expected = daily.where((F.col("dataset") == "taxi") & ~F.col("is_subtotal")).select("day", "zip", "n")
    ok, msg = same_rows(rows(out), rows(expected))
    assert ok, msg
