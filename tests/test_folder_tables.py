"""Tables stored as folders of several files, as large ones always are."""

import os

import pytest
from pyspark.sql import functions as F

from citypulse.operators.cleaning import clean_permits
from citypulse.plans import catalog, incremental, stages
from citypulse.plans.inputs import Inputs
from citypulse.schemas import RAW_SCHEMAS
from citypulse.sources.tables import read_stored
from citypulse.streaming import entry
from tests.helpers import same_rows


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    base = tmp_path_factory.mktemp("raw")
    for name in RAW_SCHEMAS:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{base}/{name}.parquet")
    return str(base)


@pytest.mark.parametrize(("stream", "batch"), [
    (entry.stream_clean_trips, catalog.clean_taxi_trips), (entry.stream_dedup_permits, catalog.clean_permits),
    (entry.stream_airport_pickups_daily, catalog.airport_pickups_daily),
    (entry.stream_flight_arrivals_daily, catalog.flight_arrivals_daily)])
def test_streams_read_every_file(spark, folders, stream, batch):
    wanted = batch(spark, folders)
    found = stream(spark, folders).select(*wanted.columns).collect()
    assert found
    ok, message = same_rows(found, wanted.collect())
    assert ok, message


def test_zip_stream_counts_every_trip(spark, folders):
    found = entry.stream_zip_pickup_counts(spark, folders)
    counted = [c for c, kind in found.dtypes if kind == "bigint"][0]
    assert found.agg(F.sum(counted)).first()[0] == catalog.clean_taxi_trips(spark, folders).count()


def test_runs_follow_the_year(spark, folders, scratch):
    first = stages._run_folder(spark, folders, scratch, 2018)
    assert stages._run_folder(spark, folders, scratch, 2018) == first
    assert stages._run_folder(spark, folders, scratch, 2014) != first


def test_a_refused_read_is_not_an_empty_table(spark, scratch):
    assert read_stored(spark, f"{scratch}/none", "a int").collect() == []
    os.makedirs(f"{scratch}/broken")
    with open(f"{scratch}/broken/part-0.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception, match="."):
        read_stored(spark, f"{scratch}/broken", "a int").collect()


def test_plans(spark, folders):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    permits = plan(clean_permits(Inputs(spark, folders).raw("permits")))
    assert "Sort" not in permits and "RoundRobin" not in permits
    assert incremental.rewrite_trip_months(spark, folders).count() == catalog.clean_taxi_trips(spark, folders).count()
