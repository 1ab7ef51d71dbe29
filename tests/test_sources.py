"""Sources and sinks round-trip through fresh folders."""

import os

from pyspark.sql import functions as F

from citypulse.operators import cleaning
from citypulse.schemas import PERMITS_RAW, TAXI_RAW
from citypulse.sources import sinks, tables
from tests.helpers import same_rows


def test_csv_round_trip_keeps_quoted_commas(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/permits.parquet")
    sinks.write_csv_parts(raw, f"{scratch}/permits")
    back = tables.read_raw_csv(spark, f"{scratch}/permits", "permits")
    ok, msg = same_rows(back.collect(), raw.collect())
    assert ok, msg
    ok, msg = same_rows(cleaning.clean_permits(back).collect(), cleaning.clean_permits(raw).collect())
    assert ok, msg


def test_convert_csv_folders(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    sinks.write_csv_parts(raw.repartition(3), f"{scratch}/csv/taxi_trips")
    tables.csv_to_raw_tables(spark, f"{scratch}/csv", f"{scratch}/tables", ["taxi_trips"])
    back = tables.read_raw(spark, f"{scratch}/tables", "taxi_trips")
    assert back.count() == raw.count()
    assert cleaning.clean_taxi_trips(back).count() == cleaning.clean_taxi_trips(raw).count()


def test_lines_to_table_drops_repeated_headers(spark):
    # Made-up raw lines, one of them a repeated header.
    lines = spark.createDataFrame([
        ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count",),
        ('1,1/2/2018 3:04:05 PM,1/2/2018 3:40:00 PM,2,9.1,1,N,132,48',),
    ], "value string")
    t = tables.lines_to_table(lines, TAXI_RAW, "VendorID")
    rows = t.collect()
    assert len(rows) == 1 and rows[0].pu_location_id == "132" and rows[0].trip_distance == "9.1"
    quoted = spark.createDataFrame([('7,"Fair, big",06/01/2018 10:00:00 AM,x,a,b,c,"Elm Park: Lawn-2, Gate",e,f,g,h',)],
                                   "value string")
    p = tables.lines_to_table(quoted, PERMITS_RAW).collect()[0]
    assert p.event_name == "Fair, big" and p.event_location == "Elm Park: Lawn-2, Gate"


def test_single_csv_and_lines(spark, scratch):
    df = spark.createDataFrame([(3, "c"), (1, "a, b"), (2, None)], "k int, v string")
    sinks.write_single_csv(df, f"{scratch}/one", ["k"])
    files = [f for f in os.listdir(f"{scratch}/one") if f.endswith(".csv")]
    assert len(files) == 1
    text = open(os.path.join(f"{scratch}/one", files[0])).read().splitlines()
    assert text[0] == "k,v" and text[1].startswith("1,") and len(text) == 4
    sinks.write_lines(df, f"{scratch}/lines")
    back = spark.read.text(f"{scratch}/lines").collect()
    assert sorted(r.value for r in back) == sorted(['1,"a, b"', "2,", "3,c"])


def test_sinks_never_overwrite(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    path = f"{scratch}/t"
    sinks.write_table(spark.range(5), path)
    with pytest.raises(AnalysisException):
        sinks.write_table(spark.range(3), path)
    assert spark.read.parquet(path).count() == 5
    sinks.write_table(spark.range(4).withColumn("p", F.col("id") % 2), f"{scratch}/parts", ["p"])
    assert {"p=0", "p=1"} <= set(os.listdir(f"{scratch}/parts"))


def test_versions_replace_logically(spark, scratch):
    from citypulse.sources.versioned import SlotTable

    table = SlotTable(spark, f"{scratch}/v", "id long")
    assert table.commit(spark.range(5), "a")
    assert table.commit(spark.range(2), "b")
    assert not table.commit(spark.range(9), "a")
    assert sorted(r.id for r in table.read().collect()) == [0, 1]
    assert len([d for d in os.listdir(f"{scratch}/v") if d.startswith("v-")]) == 2
