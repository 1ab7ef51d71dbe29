"""Declared schemas of the raw inputs and the column lists of cleaned tables."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

POINT = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
RINGS = ArrayType(ArrayType(POINT))


def _strings(names):
    return StructType([StructField(n, StringType()) for n in names])


TAXI_RAW = _strings([
    "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
    "ratecode_id", "store_and_fwd_flag", "pu_location_id", "do_location_id", "payment_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "total_amount",
])

UBER_RAW = _strings(["date_time", "lat", "lon", "base"])

LYFT_RAW = _strings(["time_of_trip", "start_lat", "start_lng"])

FLIGHTS_RAW = StructType([
    StructField("year", IntegerType()), StructField("month", IntegerType()),
    StructField("day_of_month", IntegerType()), StructField("fl_date", StringType()),
    StructField("op_unique_carrier", StringType()), StructField("origin_airport_id", LongType()),
    StructField("origin_airport_seq_id", LongType()), StructField("origin_city_market_id", LongType()),
    StructField("origin", StringType()), StructField("origin_city_name", StringType()),
    StructField("dest_airport_id", LongType()), StructField("dest_airport_seq_id", LongType()),
    StructField("dest_city_market_id", LongType()), StructField("dest", StringType()),
    StructField("dest_city_name", StringType()), StructField("crs_dep_time", StringType()),
    StructField("dep_time", StringType()), StructField("crs_arr_time", StringType()),
    StructField("arr_time", StringType()),
])

PERMITS_RAW = StructType(
    [StructField("event_id", LongType())]
    + [StructField(n, StringType()) for n in [
        "event_name", "start_date_time", "end_date_time", "event_agency", "event_type",
        "event_borough", "event_location", "event_street_side", "street_closure_type",
        "community_board", "police_precinct",
    ]]
)

LICENCES_RAW = _strings([
    "license_nbr", "license_type", "license_expiration_date", "license_status",
    "license_creation_date", "industry", "business_name", "business_name_2", "address_building",
    "address_street_name", "address_street_name_2", "address_city", "address_state",
    "address_zip", "contact_phone", "address_borough", "location",
])

GEOCODE_REPLIES_RAW = StructType([
    StructField("query", StringType()), StructField("fetched_at", TimestampNTZType()),
    StructField("status_code", IntegerType()), StructField("reply", StringType()),
])

ZIP_AREAS_RAW = StructType([
    StructField("object_id", LongType()), StructField("zipcode", StringType()),
    StructField("bldgzip", StringType()), StructField("po_name", StringType()),
    StructField("population", DoubleType()), StructField("area", DoubleType()),
    StructField("state", StringType()), StructField("county", StringType()),
    StructField("st_fips", StringType()), StructField("cty_fips", StringType()),
    StructField("shape_area", DoubleType()), StructField("shape_len", DoubleType()),
    StructField("rings", RINGS),
])

TAXI_ZONES_RAW = StructType([
    StructField("object_id", LongType()), StructField("shape_leng", DoubleType()),
    StructField("shape_area", DoubleType()), StructField("zone", StringType()),
    StructField("location_id", IntegerType()), StructField("borough", StringType()),
    StructField("rings", RINGS),
])

RAW_SCHEMAS = {
    "taxi_trips": TAXI_RAW,
    "uber_pickups": UBER_RAW,
    "lyft_pickups": LYFT_RAW,
    "flights": FLIGHTS_RAW,
    "permits": PERMITS_RAW,
    "licences": LICENCES_RAW,
    "geocode_replies": GEOCODE_REPLIES_RAW,
    "zip_areas": ZIP_AREAS_RAW,
    "taxi_zones": TAXI_ZONES_RAW,
}

TRIP_COLUMNS = ["vendor_id", "pickup_ts", "dropoff_ts", "passengers", "pu_zone", "do_zone"]
RIDE_COLUMNS = ["provider", "pickup_ts", "lat", "lon"]
PERMIT_COLUMNS = ["permit_id", "kind", "start_ts", "end_ts", "address", "borough"]
LICENCE_COLUMNS = ["license_nbr", "kind", "status", "start_date", "end_date", "address", "city", "state", "zip"]
FLIGHT_COLUMNS = ["flight_date", "origin", "dest", "origin_zone", "dest_zone"]
