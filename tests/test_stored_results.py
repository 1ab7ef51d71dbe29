"""Jobs that build on what is stored: look-ups, exports, placed points, deliveries of CSV files and joint streams."""

import os

import pytest
from pyspark.sql import functions as F

from citypulse.plans import catalog, stages
from citypulse.plans.inputs import Inputs
from citypulse.plans.points import store_placed_points
from citypulse.schemas import RAW_SCHEMAS
from citypulse.sources.sinks import write_csv_parts
from citypulse.sources.tables import read_raw_csv
from citypulse.streaming import jobs
from tests.helpers import same_rows


def equal(a, b):
    ok, msg = same_rows(a.collect(), b.collect())
    assert ok, msg


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_lookups_read_stored_tables_only(spark, small):
    first = stages.run_lookups(spark, small, " 10001 ", 2019)
    counts = catalog.counts_by_zip(spark, small).where("zip = '10001'").select(
        F.lit("zip").alias("question"), F.col("dataset").alias("item"), F.col("n").cast("double").alias("value"))
    equal(first.where("question = 'zip'"), counts)
    years = catalog.counts_by_year(spark, small).where("year = 2019 and dataset in ('taxi', 'permits', 'licences')")
    assert {(r["item"], r["value"]) for r in first.where("question = 'year'").collect()} == {
        (r["dataset"], float(r["n"])) for r in years.collect()}
    report = {(r["direction"], r["measure"], r["month"]): r for r in catalog.correlation_report(spark, small).collect()}
    cells = [r for r in first.collect() if r["question"] not in ("zip", "year")]
    assert len(cells) == len({(r["question"], r["item"]) for r in cells}) == 144
    for question, item, value in cells:
        direction, measure = question.split("_")
        month, airport = item.split("_")
        assert value == pytest.approx(report[direction, measure, int(month)][airport], abs=1e-9)
    again = stages.run_lookups(spark, small, "00000", 1900)
    assert again.count() == 144
    files = first.inputFiles()
    assert files and not any(f"/{small.strip('/')}/" in f for f in files)


def test_stages_clean_and_place_rides_once(spark, small, scratch, monkeypatch):
    read = {}
    write = stages.write_table
    monkeypatch.setattr(stages, "write_table", lambda df, path, *a: (
        read.update({path.rsplit("/", 1)[-1]: " ".join(df.inputFiles())}), write(df, path, *a)))
    stages.run_cleaning(spark, small, f"{scratch}/clean", with_address_map=True)
    stages.run_analysis(spark, small, f"{scratch}/clean", f"{scratch}/analysis")
    assert "zip_areas" in read["enrich_rides_with_zips"] and "/permits.parquet" in read["permits"]
    assert "/permits.parquet" not in read["address_zip"]
    assert "zip_areas" not in read["counts_by_zip"] + read["counts_by_year"]


def test_exported_files(spark, small):
    lines = stages.export_exploration_counts(spark, small).collect()
    folder = stages.exported_files(spark, small).removeprefix("file:")
    names = {f"{n}_{k}.csv" for n in ("events", "business", "uber", "taxi", "lyft") for k in ("zip", "year")}
    assert {f for f in os.listdir(folder) if not f.startswith(".")} == names
    stages.export_exploration_counts(spark, small)
    assert stages.exported_files(spark, small).removeprefix("file:") != folder  # the rerun's files are the current ones
    of_zip = {(r["dataset"], r["zip"]): r["n"] for r in catalog.counts_by_zip(spark, small).collect()}
    assert len([r for r in lines if "_zip" in r["file"]]) == len(of_zip)
    taxi = sorted((r for r in lines if r["file"] == "taxi_zip.csv"), key=lambda r: r["line"])
    assert [r["line"] for r in taxi] == list(range(1, len(taxi) + 1))
    assert [r["item"] for r in taxi] == sorted((z for d, z in of_zip if d == "taxi"), key=lambda z: (z is None, z))
    assert all(r["n"] == of_zip["taxi", r["item"]] for r in taxi)
    with open(f"{folder}/events_year.csv") as f:
        assert f.readline() == "event_count,year\n"


def test_files_without_rows_have_a_header(spark, scratch):
    none = spark.createDataFrame([], "dataset string, zip string, year int, n long")
    one = spark.createDataFrame([("taxi", None, 3), ("taxi", "07114", 2)], "dataset string, zip string, n long")
    stages.write_exploration_files(one, none, f"{scratch}/x")
    with open(f"{scratch}/x/uber_zip.csv") as f:
        assert f.read() == "uber_count,zip\n"
    assert sorted(map(tuple, stages.read_exploration_files(spark, f"{scratch}/x").collect())) == [
        ("taxi_zip.csv", 1, "07114", 2), ("taxi_zip.csv", 2, None, 3)]
    with pytest.raises(FileExistsError):
        stages.write_exploration_files(one, none, f"{scratch}/x")


def test_points_are_placed_once(spark, scratch):
    square = [[(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0)]]
    areas = spark.createDataFrame([(1, "10001", square)], "object_id long, zipcode string, rings array<array<struct<x:double,y:double>>>")
    points = lambda *rows: spark.createDataFrame(rows, "lat double, lon double")
    parts = lambda: sum(name.startswith("v-") for name in os.listdir(f"{scratch}/points"))
    stored = store_placed_points(spark, points((0.5, 0.5), (0.5, 0.5), (5.0, 5.0)), areas, f"{scratch}/points")
    assert sorted(map(tuple, stored.collect())) == [(0.5, 0.5, "10001"), (5.0, 5.0, None)]
    # Other areas show whether a point is placed again.
    nowhere = areas.limit(0)
    again = store_placed_points(spark, points((0.5, 0.5), (0.25, 0.5)), nowhere, f"{scratch}/points")
    assert sorted(map(tuple, again.collect())) == [(0.25, 0.5, None), (0.5, 0.5, "10001"), (5.0, 5.0, None)]
    assert store_placed_points(spark, points((5.0, 5.0)), areas, f"{scratch}/points").count() == 3 and parts() == 3


def test_csv_values_read_back_unchanged(spark, scratch):
    # Invented values with everything that CSV can trip over.
    odd = ["", None, " a ", '"B02598"', 'say "hi", ok', "two\nlines", "win\r\ndows", "\\", 'a\\"b', ",", "#x", "null", "''", '"', "é\t|"]
    schema = RAW_SCHEMAS["permits"]
    rows = [(i, *[odd[(i * 3 + j) % len(odd)] for j in range(len(schema) - 1)]) for i in range(60)]
    table = spark.createDataFrame(rows, schema)
    write_csv_parts(table.repartition(4), f"{scratch}/permits")
    assert sorted(read_raw_csv(spark, f"{scratch}/permits/*.csv", "permits").collect()) == sorted(table.collect())


def test_csv_deliveries_clean_like_tables(spark, small, scratch):
    raw = Inputs(spark, small)
    for name, _ in stages.CLEANED.values():
        write_csv_parts(raw.raw(name).repartition(2), f"{scratch}/{name}")
    for _ in range(2):
        equal(stages.clean_csv_files(spark, scratch), stages.clean_all_datasets(spark, small))
    for name in ("permits", "licences"):
        equal(stages.stored_output(spark, "clean_csv", scratch, name), stages.stored_output(spark, "clean", small, name))


def test_joint_streams_equal_the_counts(spark, sf001, scratch):
    i = Inputs(spark, sf001)
    tables = ("taxi_trips", "uber_pickups", "lyft_pickups", "permits")

    def deliver(part):
        for name in tables:
            raw = i.raw(name)
            rows = raw.where(F.pmod(F.xxhash64(*raw.columns), F.lit(3)) == part)
            # Permit lines of the first part come again with every delivery.
            if name == "permits" and part:
                rows = rows.union(raw.where(F.pmod(F.xxhash64(*raw.columns), F.lit(3)) == 0))
            rows.repartition(2).write.mode("append").parquet(f"{scratch}/{name}")

    def run():
        return jobs.stream_counts_by_zip(
            spark, {n: (f"{scratch}/{n}", None) for n in tables}, i.zones_to_zip.select("location_id", "zip"), i.query_zips,
            i.zip_areas, f"{scratch}/out", f"{scratch}/checkpoint", files_per_batch=3)

    deliver(0)
    first = run().groupBy().sum("n").first()[0]
    deliver(1)
    deliver(2)
    run()
    last = run()
    assert last.groupBy().sum("n").first()[0] > first > 0
    equal(last, i.counts_by_zip.where("dataset <> 'licences'"))
