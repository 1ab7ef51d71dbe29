"""The dependency graph of derived tables over one folder of raw inputs.

Each method returns a lazy DataFrame and is memoised, so tables used by several
outputs are the same plan object and Spark can reuse their exchanges.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.constants import DEFAULT_YEAR
from citypulse.operators import airports as air
from citypulse.operators import cleaning, geocoding, series, spatial, zips
from citypulse.plans.points import store_placed_points
from citypulse.sources.tables import read_raw
from citypulse.sources.workspace import materialize, stored_dimension


class Inputs:
    """Raw tables under ``base`` and everything derived from them."""

    def __init__(self, spark: SparkSession, base: str, tables: dict[str, DataFrame] | None = None,
                 cleaned: dict[str, DataFrame] | None = None):
        """``tables`` replaces raw tables and ``cleaned`` replaces cleaned or derived ones.

        A stage that reads what an earlier stage wrote passes those tables in
        ``cleaned`` under the attribute names below (``trips``, ``permits``,
        ``address_zip_map`` ...), so nothing is recomputed from raw input.
        """
        self.spark = spark
        self.base = base
        self._tables = dict(tables or {})
        for name, df in (cleaned or {}).items():
            self.__dict__[name] = df

    def raw(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_raw(self.spark, self.base, name)
        return self._tables[name]

    # cleaned inputs
    @cached_property
    def trips(self) -> DataFrame:
        return cleaning.clean_taxi_trips(self.raw("taxi_trips"))

    @cached_property
    def uber(self) -> DataFrame:
        return cleaning.clean_uber_pickups(self.raw("uber_pickups"))

    @cached_property
    def lyft(self) -> DataFrame:
        return cleaning.clean_lyft_pickups(self.raw("lyft_pickups"))

    @cached_property
    def rides(self) -> DataFrame:
        return self.uber.unionByName(self.lyft)

    @cached_property
    def permits(self) -> DataFrame:
        return cleaning.clean_permits(self.raw("permits"))

    @cached_property
    def licences(self) -> DataFrame:
        return cleaning.clean_licences(self.raw("licences"))

    @cached_property
    def flights(self) -> DataFrame:
        return cleaning.clean_flights(self.raw("flights"))

    # airport days: both directions come from one pass over the trips
    @cached_property
    def airport_trip_days(self) -> DataFrame:
        return air.airport_trip_days(self.trips)

    @cached_property
    def airport_pickups_daily(self) -> DataFrame:
        return air.direction(self.airport_trip_days, "pickup")

    @cached_property
    def airport_dropoffs_daily(self) -> DataFrame:
        return air.direction(self.airport_trip_days, "dropoff")

    @cached_property
    def flight_day_counts(self) -> DataFrame:
        return air.flight_days(self.flights)

    @cached_property
    def flight_arrivals_daily(self) -> DataFrame:
        return air.flight_arrivals_daily(self.flights)

    @cached_property
    def flight_departures_daily(self) -> DataFrame:
        return air.flight_departures_daily(self.flights)

    @cached_property
    def paired_days(self) -> DataFrame:
        """Both directions of airport taxi days beside flight days (one pass over each input)."""
        return air.paired_days(self.airport_trip_days, self.flight_day_counts)

    def _paired(self, name: str) -> DataFrame:
        return self.paired_days.where(F.col("direction") == name).select(
            "day", "month", "zone", "airport", "trips", "passengers", "flights")

    @cached_property
    def pickups_vs_arrivals(self) -> DataFrame:
        return self._paired("pickup")

    @cached_property
    def dropoffs_vs_departures(self) -> DataFrame:
        return self._paired("dropoff")

    def pickup_arrival_correlation(self, year: int | None = None) -> DataFrame:
        return air.monthly_correlation(self.pickups_vs_arrivals, year)

    def dropoff_departure_correlation(self, year: int | None = None) -> DataFrame:
        return air.monthly_correlation(self.dropoffs_vs_departures, year)

    @cached_property
    def correlation_report(self) -> DataFrame:
        return air.matrices_from(air.correlation_by_direction(self.paired_days))

    @cached_property
    def airport_regression(self) -> DataFrame:
        return air.regression_by_direction(self.paired_days)

    @cached_property
    def daily_measures(self) -> DataFrame:
        return air.daily_measures(self.airport_trip_days, self.flight_day_counts)

    @cached_property
    def airport_monthly_totals(self) -> DataFrame:
        return air.monthly_totals(self.daily_measures)

    @cached_property
    def airport_yearly_totals(self) -> DataFrame:
        return air.yearly_totals(self.daily_measures)

    @cached_property
    def monthly_trips_vs_flights(self) -> DataFrame:
        return air.monthly_trips_vs_flights(self.airport_monthly_totals)

    # places
    @cached_property
    def zip_areas(self) -> DataFrame:
        return self.raw("zip_areas")

    @cached_property
    def taxi_zones(self) -> DataFrame:
        return self.raw("taxi_zones")

    @cached_property
    def zones_to_zip(self) -> DataFrame:
        # Fixed-size shape work that every trip-to-ZIP report needs: stored per content
        # of the two shape tables and reused until either changes.
        return stored_dimension(self.spark, "zones_to_zip", [self.taxi_zones, self.zip_areas],
                                lambda: spatial.zones_to_zip(self.taxi_zones, self.zip_areas))

    @cached_property
    def zone_dim(self) -> DataFrame:
        # zones_to_zip has one row per location_id of taxi_zones: its rows are bounded
        # by the row count of that (metadata-counted) shape table.
        return zips.zone_zip_dim(self.zones_to_zip, self.taxi_zones.count())

    @cached_property
    def trips_with_zips(self) -> DataFrame:
        return zips.trips_with_zips(self.trips, self.zone_dim)

    @cached_property
    def pickup_points_to_zip(self) -> DataFrame:
        placed = spatial.locate_points(self.rides, self.zip_areas, "zipcode", "lon", "lat")
        return placed.select("provider", "pickup_ts", "lat", "lon", F.col("match").alias("zip"), "match_count")

    @cached_property
    def rides_with_zips(self) -> DataFrame:
        return self.pickup_points_to_zip.where(F.col("zip").isNotNull()).select(
            "provider", F.to_date("pickup_ts").alias("day"), "zip",
            F.round("lat", 4).alias("lat"), F.round("lon", 4).alias("lon"))

    @cached_property
    def rides_zip_by_coordinate(self) -> DataFrame:
        """Rides whose rounded coordinates lie in a ZIP area, by way of the stored point table."""
        rides = spatial.rounded_points(self.rides)
        points = store_placed_points(self.spark, rides, self.zip_areas)
        return spatial.join_points_by_coordinate(rides, points).select("provider", "pickup_ts", "lat", "lon", "zip")

    @cached_property
    def distinct_permit_addresses(self) -> DataFrame:
        return geocoding.distinct_addresses(self.permits)

    @cached_property
    def address_zip_map(self) -> DataFrame:
        return geocoding.resolve_addresses(self.distinct_permit_addresses, self.raw("geocode_replies"),
                                           self.zip_areas)

    @cached_property
    def query_zips(self) -> DataFrame:
        """The ZIP of every answered geocoder query, stored until the replies or areas change."""
        replies = self.raw("geocode_replies")
        return stored_dimension(self.spark, "query_zips", [replies, self.zip_areas],
                                lambda: geocoding.resolve_queries(replies, self.zip_areas))

    @cached_property
    def permits_with_zips(self) -> DataFrame:
        return geocoding.permits_with_zip(self.permits, self.address_zip_map).select(
            "permit_id", "kind", "start_ts", "end_ts", "address", "borough", "zip")

    @cached_property
    def permit_zip_counts(self) -> DataFrame:
        return zips.permit_zip_counts(self.distinct_permit_addresses, self.address_zip_map)

    @cached_property
    def taxi_zip_counts(self) -> DataFrame:
        return zips.pickups_by_zip(self.trips, self.zone_dim)

    @cached_property
    def active_licences_by_zip(self) -> DataFrame:
        return zips.active_licences_by_zip(self.licences)

    @cached_property
    def pickups_vs_active_licences(self) -> DataFrame:
        return zips.pickups_vs_active_licences(self.taxi_zip_counts, self.active_licences_by_zip)

    @cached_property
    def counts_by_zip(self) -> DataFrame:
        return zips.counts_by_zip(self.permit_zip_counts, self.licences, self.taxi_zip_counts,
                                  self.rides_with_zips)

    @cached_property
    def counts_by_year(self) -> DataFrame:
        return zips.counts_by_year(self.permits, self.licences, self.trips, self.rides_with_zips)

    def zip_counts(self, dataset: str) -> DataFrame:
        """One dataset's rows per ZIP, as in ``counts_by_zip``."""
        if dataset == "permits":
            counts = self.permit_zip_counts
        elif dataset == "licences":
            counts = self.licences.groupBy("zip").agg(F.count(F.lit(1)).alias("n"))
        elif dataset == "taxi":
            counts = self.taxi_zip_counts
        else:
            counts = self.rides_with_zips.where(F.col("provider") == dataset).groupBy("zip").agg(F.count(F.lit(1)).alias("n"))
        return counts.select(F.lit(dataset).alias("dataset"), "zip", "n")

    def yearly_counts(self, dataset: str) -> DataFrame:
        """One dataset's rows per year, as in ``counts_by_year``."""
        if dataset == "permits":
            return zips.rows_per_year(self.permits, "permits", "start_ts")
        if dataset == "licences":
            return zips.rows_per_year(self.licences, "licences", "end_date")
        if dataset == "taxi":
            return zips.rows_per_year(self.trips, "taxi", "pickup_ts")
        return self.counts_by_year.where(F.col("dataset") == dataset)

    @cached_property
    def daily_zip_counts(self) -> DataFrame:
        return zips.daily_zip_counts(self.permits_with_zips, self.trips, self.zone_dim, self.licences)

    def pickups_in_year(self, year: int = DEFAULT_YEAR) -> DataFrame:
        return zips.pickups_in_year_by_zip(self.trips, self.zone_dim, year)

    def permits_vs_pickups_in_year(self, year: int = DEFAULT_YEAR) -> DataFrame:
        return zips.permits_vs_pickups(self.permits_with_zips, self.pickups_in_year(year), year)

    def licences_vs_pickups_in_year(self, year: int = DEFAULT_YEAR) -> DataFrame:
        return zips.licences_vs_pickups(self.licences, self.pickups_in_year(year), year)

    # series
    def _series(self, left: str, left_name: str, how: str) -> DataFrame:
        d = self.daily_zip_counts
        j = series.joined_series(series.detail(d, left, left_name), series.detail(d, "taxi", "pickups"), how)
        # The series is read twice (rows and whole-series moments): compute it once.
        j = materialize(j)
        return series.with_zscores(j, [left_name, "pickups"]).select(
            "day", "zip", left_name, "pickups", left_name + "_z", "pickups_z")

    @cached_property
    def permit_trip_series(self) -> DataFrame:
        return self._series("permits", "permits", "inner")

    @cached_property
    def permit_trip_series_outer(self) -> DataFrame:
        return self._series("permits", "permits", "full")

    @cached_property
    def licence_trip_series(self) -> DataFrame:
        return self._series("licences", "licences", "inner")
