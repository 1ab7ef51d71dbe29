"""Every report runs on the small table copy with nulls and repeats; hot plans stay JVM-side."""

import os

import pytest

from citypulse.plans import catalog

REPORTS = sorted(n for n in dir(catalog) if not n.startswith("_") and callable(getattr(catalog, n))
                 and n not in {"DataFrame", "SparkSession", "Inputs", "F"} and n[0].islower())


def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("name", REPORTS)
def test_runs_on_odd_rows(spark, name):
    getattr(catalog, name)(spark, odd_dir()).collect()


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["clean_taxi_trips", "pickup_arrival_correlation", "correlation_report",
                                  "pickup_points_to_zip", "build_address_zip_map", "counts_by_year", "daily_counts"])
def test_hot_plans(spark, sf001, name):
    plan = plan_text(getattr(catalog, name)(spark, sf001))
    assert "EvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_scan_prunes_columns(spark, sf001):
    df = catalog.clean_taxi_trips(spark, sf001)
    scan = [line for line in plan_text(df).splitlines() if "FileScan parquet" in line][0]
    assert "trip_distance" not in scan and "pickup_datetime" in scan
