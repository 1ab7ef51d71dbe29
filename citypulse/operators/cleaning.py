"""Cleaners: raw text tables to typed, filtered tables.

Every conversion uses a null-on-failure expression, so a malformed value rejects
its row instead of failing the job, and every cleaner is one narrow projection
and filter (the permit cleaner alone shuffles, to drop repeated raw lines).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.constants import (
    BUSINESS_TYPE,
    FLIGHT_DATE_FORMATS,
    LICENCE_DATE_FORMATS,
    LYFT_TIME_FORMATS,
    PERMIT_TIME_FORMATS,
    TAXI_TIME_FORMATS,
    TRIP_YEARS,
    UBER_TIME_FORMATS,
)
from citypulse.functions import (
    airport_zone,
    compose_address,
    normalise_address,
    normalise_zip,
    parse_date,
    parse_decimal,
    parse_int,
    parse_wallclock,
    strip_text,
)
from citypulse.schemas import (
    FLIGHT_COLUMNS,
    LICENCE_COLUMNS,
    PERMIT_COLUMNS,
    RIDE_COLUMNS,
    TAXI_RAW,
    TRIP_COLUMNS,
)


def parsed_once(*named: Column) -> Column:
    """Columns computed once per row, even when later filters test them.

    Filters are normally pushed below projections with the projected expressions
    substituted in, so each parse would run once per test that reads it. Emitting
    the values through a one-element ``inline`` keeps them behind a generator that
    filters on its outputs cannot pass.
    """
    return F.inline(F.array(F.struct(*named)))


def _in_years(ts, years):
    lo, hi = years
    # One membership test, so the parsed time is referenced once by the check.
    return F.year(ts).isin(list(range(lo, hi + 1)))


def checked_trips(raw: DataFrame, years=TRIP_YEARS) -> DataFrame:
    """Raw taxi columns plus the parsed trip columns and ``reason``.

    ``reason`` names the first check a line fails and is null for a kept line.
    """
    # Integer fields are cheap and parsed in a plain projection; filters on them
    # (a zone, say) are pushed below the time parsing, so only rows that pass
    # reach it. The times are parsed once, behind the generator.
    ints = raw.select(
        *[F.col(c) for c in TAXI_RAW.names],
        parse_int(F.col("vendor_id")).alias("_vendor_id"),
        parse_int(F.col("passenger_count")).alias("_passengers"),
        parse_int(F.col("pu_location_id")).alias("_pu_zone"),
        parse_int(F.col("do_location_id")).alias("_do_zone"),
    )
    parsed = ints.select("*", parsed_once(
        parse_wallclock(F.col("pickup_datetime"), TAXI_TIME_FORMATS).alias("_pickup_ts"),
        parse_wallclock(F.col("dropoff_datetime"), TAXI_TIME_FORMATS).alias("_dropoff_ts"),
    ))
    reason = (
        F.when(F.col("_vendor_id").isNull(), "bad vendor_id")
        .when(F.col("_pickup_ts").isNull(), "bad pickup_datetime")
        .when(F.col("_dropoff_ts").isNull(), "bad dropoff_datetime")
        .when(F.col("_passengers").isNull(), "bad passenger_count")
        .when(F.col("_pu_zone").isNull(), "bad pu_location_id")
        .when(F.col("_do_zone").isNull(), "bad do_location_id")
        .when(~_in_years(F.col("_pickup_ts"), years), "pickup year out of range")
        .when(~_in_years(F.col("_dropoff_ts"), years), "dropoff year out of range")
    )
    return parsed.withColumn("reason", reason)


def clean_taxi_trips(raw: DataFrame, years=TRIP_YEARS) -> DataFrame:
    """Typed yellow-taxi trips whose two times both fall in ``years`` (inclusive).

    The six used fields must parse; zero passengers, unknown zones and drop-offs
    before pickups are kept; repeated lines stay repeated.
    """
    return (checked_trips(raw, years).where(F.col("reason").isNull())
            .select(*[F.col("_" + c).alias(c) for c in TRIP_COLUMNS]))


def taxi_rejects(raw: DataFrame, years=TRIP_YEARS) -> DataFrame:
    """Every raw taxi line the trip cleaner drops, unchanged, with the failed check."""
    return (checked_trips(raw, years).where(F.col("reason").isNotNull())
            .select(*TAXI_RAW.names, "reason"))


def _clean_rides(raw: DataFrame, provider: str, time_col: str, lat_col: str, lon_col: str,
                 layouts) -> DataFrame:
    # The provider stands outside the generator, so that a filter on it can spare the whole table.
    rides = raw.select(F.lit(provider).alias("provider"), parsed_once(
        parse_wallclock(strip_text(F.col(time_col)), layouts).alias("pickup_ts"),
        parse_decimal(strip_text(F.col(lat_col))).alias("lat"),
        parse_decimal(strip_text(F.col(lon_col))).alias("lon"),
    ))
    return rides.where(F.col("pickup_ts").isNotNull() & F.col("lat").isNotNull()
                       & F.col("lon").isNotNull()).select(*RIDE_COLUMNS)


def clean_uber_pickups(raw: DataFrame) -> DataFrame:
    """Typed Uber pickups; the base is dropped and coordinates are not range-checked."""
    return _clean_rides(raw, "uber", "date_time", "lat", "lon", UBER_TIME_FORMATS)


def clean_lyft_pickups(raw: DataFrame) -> DataFrame:
    """Typed Lyft pickups, times to the minute."""
    return _clean_rides(raw, "lyft", "time_of_trip", "start_lat", "start_lng", LYFT_TIME_FORMATS)


def checked_permits(raw: DataFrame) -> DataFrame:
    """Raw permit lines that pass the checks, with the parsed columns beside them."""
    parsed = raw.select(*raw.columns, parsed_once(
        F.col("event_id").alias("_permit_id"),
        strip_text(F.col("event_type")).alias("_kind"),
        parse_wallclock(F.col("start_date_time"), PERMIT_TIME_FORMATS).alias("_start_ts"),
        parse_wallclock(F.col("end_date_time"), PERMIT_TIME_FORMATS).alias("_end_ts"),
        normalise_address(F.col("event_location")).alias("_address"),
        strip_text(F.col("event_borough")).alias("_borough"),
    ))
    return parsed.where(F.col("_start_ts").isNotNull() & F.col("_end_ts").isNotNull()
                        & F.col("_address").isNotNull())


def permit_output(checked: DataFrame) -> DataFrame:
    """The cleaned permit columns of checked lines."""
    return checked.select(*[F.col("_" + c).alias(c) for c in PERMIT_COLUMNS])


def clean_permits(raw: DataFrame) -> DataFrame:
    """Distinct raw permit lines, typed, with the event's first place as address.

    Exact repeats of a raw line (all columns, null equal to null) count once.
    They go before anything is parsed, by a hash aggregate on the raw columns.
    """
    return permit_output(checked_permits(raw.distinct()))


def clean_licences(raw: DataFrame) -> DataFrame:
    """Business licences with a valid ZIP and two valid dates; no de-duplication.

    Inactive and expired licences are kept; the comparisons choose among them.
    """
    return licences_with_industry(raw).select(*LICENCE_COLUMNS)


def licences_with_industry(raw: DataFrame) -> DataFrame:
    """The cleaned licences with their industry."""
    t = {c: strip_text(F.col(c)) for c in raw.columns}
    lic = raw.select(
        t["license_nbr"].alias("license_nbr"),
        t["license_type"].alias("kind"),
        t["license_status"].alias("status"),
        parse_date(t["license_creation_date"], LICENCE_DATE_FORMATS).alias("start_date"),
        parse_date(t["license_expiration_date"], LICENCE_DATE_FORMATS).alias("end_date"),
        compose_address(t["address_building"], t["address_street_name"]).alias("address"),
        t["address_city"].alias("city"),
        t["address_state"].alias("state"),
        normalise_zip(F.col("address_zip")).alias("zip"),
        t["industry"].alias("industry"),
    )
    return lic.where((F.col("kind") == BUSINESS_TYPE) & F.col("zip").isNotNull()
                     & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                     ).select(*LICENCE_COLUMNS, "industry")


def clean_flights(raw: DataFrame) -> DataFrame:
    """Dated flights with an airport end, each end tagged with its airport zone."""
    f = raw.select(
        parse_date(F.col("fl_date"), FLIGHT_DATE_FORMATS).alias("flight_date"),
        F.trim(F.col("origin")).alias("origin"),
        F.trim(F.col("dest")).alias("dest"),
    ).select("flight_date", "origin", "dest",
             airport_zone(F.col("origin")).alias("origin_zone"),
             airport_zone(F.col("dest")).alias("dest_zone"))
    return f.where(F.col("flight_date").isNotNull()
                   & (F.col("origin_zone").isNotNull() | F.col("dest_zone").isNotNull())
                   ).select(*FLIGHT_COLUMNS)


def licence_points(raw: DataFrame) -> DataFrame:
    """Licences whose '(lat, lon)' location reads as exactly two decimal numbers."""
    parts = F.split(F.translate(F.col("location"), "() ", ""), ",")
    pts = raw.select(
        "license_nbr",
        parts.alias("_parts"),
    ).select(
        "license_nbr",
        F.size("_parts").alias("_n"),
        parse_decimal(F.get(F.col("_parts"), 0)).alias("lat"),
        parse_decimal(F.get(F.col("_parts"), 1)).alias("lon"),
    )
    return pts.where((F.col("_n") == 2) & F.col("lat").isNotNull() & F.col("lon").isNotNull()
                     ).select("license_nbr", "lat", "lon")
