"""One job per report: each takes a session and the folder of raw inputs.

Every job reads the whole raw tables it needs and returns a lazy DataFrame;
nothing is collected. Stage jobs that write outputs live in ``stages``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.constants import DEFAULT_YEAR
from citypulse.operators import airports as air
from citypulse.operators import (
    approx,
    cleaning,
    demand,
    earnings,
    forecast,
    geocoding,
    intervals,
    maps,
    nearby,
    series,
    spatial,
    zips,
)
from citypulse.plans.inputs import Inputs
from citypulse.sources import workspace


def _in(spark: SparkSession, base: str) -> Inputs:
    return Inputs(spark, base)


# cleaning
def clean_taxi_trips(spark: SparkSession, base: str) -> DataFrame:
    """Typed taxi trips of 2015-2020 from the raw lines."""
    return _in(spark, base).trips


def quarantine_taxi_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The raw taxi lines the trip cleaner rejects, unchanged, with a reason."""
    return cleaning.taxi_rejects(_in(spark, base).raw("taxi_trips"))


def clean_uber_pickups(spark: SparkSession, base: str) -> DataFrame:
    """Typed Uber pickups (time, latitude, longitude) from the raw quoted lines."""
    return _in(spark, base).uber


def clean_lyft_pickups(spark: SparkSession, base: str) -> DataFrame:
    """Typed Lyft pickups, times to the minute, from the raw lines."""
    return _in(spark, base).lyft


def clean_permits(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raw permit lines, typed, with the event's first place as its address."""
    return _in(spark, base).permits


def clean_licences(spark: SparkSession, base: str) -> DataFrame:
    """Business licences with a valid ZIP and two valid dates, typed and normalised."""
    return _in(spark, base).licences


def clean_flights(spark: SparkSession, base: str) -> DataFrame:
    """Dated flights touching EWR, JFK or LGA, each end tagged with its airport zone."""
    return _in(spark, base).flights


def parse_licence_points(spark: SparkSession, base: str) -> DataFrame:
    """Licence locations read into latitude and longitude."""
    return cleaning.licence_points(_in(spark, base).raw("licences"))


# airport days and correlations
def flight_arrivals_daily(spark: SparkSession, base: str) -> DataFrame:
    """Flights arriving at each New York airport per day."""
    return _in(spark, base).flight_arrivals_daily


def flight_departures_daily(spark: SparkSession, base: str) -> DataFrame:
    """Flights departing from each New York airport per day."""
    return _in(spark, base).flight_departures_daily


def airport_pickups_daily(spark: SparkSession, base: str) -> DataFrame:
    """Taxi pickups and their passengers per pickup day in each airport zone."""
    return _in(spark, base).airport_pickups_daily


def airport_dropoffs_daily(spark: SparkSession, base: str) -> DataFrame:
    """Taxi drop-offs and their passengers per drop-off day in each airport zone."""
    return _in(spark, base).airport_dropoffs_daily


def pickups_vs_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Daily airport pickups beside the same day's arriving flights at that airport."""
    return _in(spark, base).pickups_vs_arrivals


def dropoffs_vs_departures(spark: SparkSession, base: str) -> DataFrame:
    """Daily airport drop-offs beside the same day's departing flights at that airport."""
    return _in(spark, base).dropoffs_vs_departures


def pickup_arrival_correlation(spark: SparkSession, base: str, year: int | None = None) -> DataFrame:
    """Per month and airport, correlation of daily pickups with daily arriving flights."""
    return _in(spark, base).pickup_arrival_correlation(year)


def dropoff_departure_correlation(spark: SparkSession, base: str, year: int | None = None) -> DataFrame:
    """Per month and airport, correlation of daily drop-offs with departing flights."""
    return _in(spark, base).dropoff_departure_correlation(year)


def correlation_report(spark: SparkSession, base: str) -> DataFrame:
    """The four month-by-airport correlation matrices (direction x trips or passengers)."""
    return _in(spark, base).correlation_report


def airport_pickup_regression(spark: SparkSession, base: str) -> DataFrame:
    """Per direction and airport, the least-squares line of daily trips on daily flights."""
    return _in(spark, base).airport_regression


def airport_monthly_totals(spark: SparkSession, base: str) -> DataFrame:
    """Monthly totals of the six airport series (trips, passengers, flights per direction)."""
    return _in(spark, base).airport_monthly_totals


def airport_yearly_totals(spark: SparkSession, base: str) -> DataFrame:
    """Yearly totals of the six airport series."""
    return _in(spark, base).airport_yearly_totals


def monthly_trips_vs_flights(spark: SparkSession, base: str) -> DataFrame:
    """Monthly taxi totals beside monthly flight totals, per direction and airport."""
    return _in(spark, base).monthly_trips_vs_flights


def airport_correlation_across_years(spark: SparkSession, base: str) -> DataFrame:
    """Per month and airport, correlation over years of monthly totals."""
    return air.correlation_across_years(_in(spark, base).monthly_trips_vs_flights)


# places
def zones_to_zip(spark: SparkSession, base: str) -> DataFrame:
    """One ZIP code per taxi zone from the overlap of zone and ZIP shapes, with the overlap count."""
    return _in(spark, base).zones_to_zip


def zone_zip_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Shared area of every taxi zone and ZIP code that overlap, and the share of the zone in it."""
    i = _in(spark, base)
    return spatial.zone_zip_overlaps(i.taxi_zones, i.zip_areas)


def pickup_points_to_zip(spark: SparkSession, base: str) -> DataFrame:
    """Every cleaned Uber and Lyft pickup placed in the ZIP area containing it."""
    return _in(spark, base).pickup_points_to_zip


def enrich_trips_with_zips(spark: SparkSession, base: str) -> DataFrame:
    """Every cleaned taxi trip with the ZIP codes of its pickup and drop-off zones."""
    return _in(spark, base).trips_with_zips


def enrich_rides_with_zips(spark: SparkSession, base: str) -> DataFrame:
    """Ride pickups inside a ZIP area, by day and ZIP, coordinates rounded to 4 decimals."""
    return _in(spark, base).rides_with_zips


def rides_zip_by_coordinate(spark: SparkSession, base: str) -> DataFrame:
    """Uber and Lyft pickups with the ZIP stored for their rounded coordinates; new points are placed once."""
    return _in(spark, base).rides_zip_by_coordinate


def distinct_permit_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct (borough, address) of the permits with its geocoder query text."""
    return _in(spark, base).distinct_permit_addresses


def extract_geocodes(spark: SparkSession, base: str) -> DataFrame:
    """First point, postal code and locality of every stored geocoder reply."""
    return geocoding.extract_geocodes(_in(spark, base).raw("geocode_replies"))


def build_address_zip_map(spark: SparkSession, base: str) -> DataFrame:
    """ZIP of each permit address from its newest usable reply, or from the reply's point."""
    return _in(spark, base).address_zip_map


def enrich_permits_with_zips(spark: SparkSession, base: str) -> DataFrame:
    """Every cleaned permit with the ZIP of its address (null when unresolved)."""
    return _in(spark, base).permits_with_zips


def airport_rides_daily(spark: SparkSession, base: str) -> DataFrame:
    """Uber and Lyft pickups per day inside each airport taxi zone."""
    from citypulse.operators.spatial import locate_points
    from citypulse.functions import airport_code
    i = _in(spark, base)
    airport_zones = i.taxi_zones.where(F.col("location_id").isin(air.AIRPORT_ZONE_IDS))
    placed = locate_points(i.rides, airport_zones, "location_id", "lon", "lat")
    return (placed.where(F.col("match").isNotNull())
            .groupBy("provider", F.to_date("pickup_ts").alias("day"), F.col("match").alias("zone"))
            .agg(F.count(F.lit(1)).alias("rides"))
            .select("provider", "day", "zone", airport_code(F.col("zone")).alias("airport"), "rides"))


# ZIP counts and comparisons
def counts_by_zip(spark: SparkSession, base: str) -> DataFrame:
    """Rows per ZIP for permits, licences, taxi pickups, Uber and Lyft pickups."""
    return _in(spark, base).counts_by_zip


def counts_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Rows per calendar year for permits, licences, taxi pickups, Uber and Lyft pickups."""
    return _in(spark, base).counts_by_year


def active_licences_by_zip(spark: SparkSession, base: str) -> DataFrame:
    """Licences whose status is Active, per ZIP, whatever their dates."""
    return _in(spark, base).active_licences_by_zip


def daily_zip_counts(spark: SparkSession, base: str) -> DataFrame:
    """Daily counts per ZIP for permits, taxi pickups and licences, with flagged subtotals."""
    return _in(spark, base).daily_zip_counts


def daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """City-wide permits per start date and taxi pickups per pickup date."""
    i = _in(spark, base)
    return zips.daily_counts(i.permits, i.trips)


def airport_zip_pickups_daily(spark: SparkSession, base: str) -> DataFrame:
    """Taxi pickups per day in the three airport ZIP codes."""
    i = _in(spark, base)
    return zips.airport_zip_pickups_daily(i.trips, i.zone_dim)


def pickups_vs_active_licences(spark: SparkSession, base: str) -> DataFrame:
    """All-time pickups per pickup ZIP beside that ZIP's active licences."""
    return _in(spark, base).pickups_vs_active_licences


def permits_vs_pickups_in_year(spark: SparkSession, base: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per ZIP, permits starting in a year beside taxi pickups in that year."""
    return _in(spark, base).permits_vs_pickups_in_year(year)


def licences_vs_pickups_in_year(spark: SparkSession, base: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per ZIP, licences active during a year beside taxi pickups in that year."""
    return _in(spark, base).licences_vs_pickups_in_year(year)


def rank_zips_by_activity(spark: SparkSession, base: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """ZIPs ranked by permits and by active licences in a year, busiest first."""
    i = _in(spark, base)
    return zips.rank_by_activity(i.permits_vs_pickups_in_year(year), i.licences_vs_pickups_in_year(year))


def top_pickup_zips(spark: SparkSession, base: str) -> DataFrame:
    """The twenty ZIPs with the most taxi pickups, with their active licences."""
    return zips.top_pickup_zips(_in(spark, base).pickups_vs_active_licences)


def permits_in_known_zips(spark: SparkSession, base: str) -> DataFrame:
    """Permits per ZIP, for ZIPs that have a shape."""
    i = _in(spark, base)
    return zips.permits_in_known_zips(i.permit_zip_counts, i.zip_areas)


def lookup_count_by_zip(spark: SparkSession, base: str, dataset: str = "licences",
                        zip_code: str = "10001") -> DataFrame:
    """How many rows ``dataset`` has at ``zip_code`` (no row when none).

    Only the asked dataset is counted. ``stages.run_lookups`` answers from stored counts instead.
    """
    return zips.lookup_by_zip(_in(spark, base).zip_counts(dataset), dataset, zip_code)


def lookup_count_by_year(spark: SparkSession, base: str, dataset: str = "taxi",
                         year: int = DEFAULT_YEAR) -> DataFrame:
    """How many rows ``dataset`` has in ``year`` (no row when none).

    Only the asked dataset's yearly counts are computed.
    """
    return zips.lookup_by_year(_in(spark, base).yearly_counts(dataset), dataset, year)


# events and forecasts
def event_dropoff_lift(spark: SparkSession, base: str) -> DataFrame:
    """Taxi drop-offs in the ZIP of every permitted event while it runs, beside the same hours a week before."""
    i = _in(spark, base)
    return intervals.event_dropoff_lift(i.permits_with_zips, i.trips_with_zips)


def forecast_airport_pickups(spark: SparkSession, base: str, year: int = 2020) -> DataFrame:
    """Forecast of each airport's daily pickups in a year, from its flights and the years before."""
    i = _in(spark, base)
    return forecast.forecast_pickups(i.flight_arrivals_daily, i.airport_pickups_daily, year)


# demand and earnings
def zip_trip_flows(spark: SparkSession, base: str) -> DataFrame:
    """Taxi trips and passengers from each pickup ZIP to each drop-off ZIP per month."""
    i = _in(spark, base)
    return zips.trip_flows(i.trips, i.zone_dim)


def unusual_demand_days(spark: SparkSession, base: str) -> DataFrame:
    """Days on which a ZIP had far more or fewer taxi pickups than usual, with the events permitted there."""
    i = _in(spark, base)
    return demand.unusual_days(series.detail(i.daily_zip_counts, "taxi", "pickups"), i.permits_with_zips)


def pickups_after_landings(spark: SparkSession, base: str, max_lag: int = 6) -> DataFrame:
    """How closely taxi pickups at each airport follow scheduled landings some hours later."""
    i = _in(spark, base)
    return demand.pickups_after_landings(i.trips, demand.landing_hours(i.raw("flights")), max_lag)


def zone_earnings_outlook(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """What a taxi trip from each zone earns, and what the next ``k`` trips in a row will earn."""
    flows = workspace.materialize(earnings.earnings_between_zones(_in(spark, base).raw("taxi_trips")))
    return earnings.zone_outlook(flows, k)


def rides_near_industries(spark: SparkSession, base: str) -> DataFrame:
    """For each industry, the Uber and Lyft pickups that start close to one of its licensed businesses."""
    i = _in(spark, base)
    return nearby.rides_near_industries(nearby.located_businesses(i.raw("licences")), i.rides)


# series
def permit_trip_series(spark: SparkSession, base: str) -> DataFrame:
    """Daily permits and pickups per ZIP on days both occur, with whole-series z-scores."""
    return _in(spark, base).permit_trip_series


def permit_trip_series_outer(spark: SparkSession, base: str) -> DataFrame:
    """Daily permits and pickups per ZIP on days either occurs, with z-scores."""
    return _in(spark, base).permit_trip_series_outer


def licence_trip_series(spark: SparkSession, base: str) -> DataFrame:
    """Daily licence starts and pickups per ZIP on days both occur, with z-scores."""
    return _in(spark, base).licence_trip_series


# maps
def collect_zip_shapes(spark: SparkSession, base: str) -> DataFrame:
    """Each ZIP code's polygon parts as one multi-part shape for maps."""
    return maps.collect_shapes(_in(spark, base).zip_areas, "zipcode")


def zip_activity_map(spark: SparkSession, base: str) -> DataFrame:
    """Every ZIP area's shape with its licence, permit and taxi pickup counts."""
    i = _in(spark, base)
    return maps.zip_activity(maps.collect_shapes(i.zip_areas, "zipcode"), i.counts_by_zip)


def zone_airport_activity(spark: SparkSession, base: str) -> DataFrame:
    """Every taxi zone's shape with its airport pickup, drop-off and flight totals."""
    i = _in(spark, base)
    return maps.zone_activity(i.taxi_zones, i.pickups_vs_arrivals, i.dropoffs_vs_departures)


def airport_zone_totals(spark: SparkSession, base: str) -> DataFrame:
    """Airport zones with their borough, name and summed airport-day figures."""
    i = _in(spark, base)
    return maps.airport_zone_totals(i.taxi_zones, i.pickups_vs_arrivals, i.dropoffs_vs_departures)


# estimates
def approx_busiest_pickup_zones(spark: SparkSession, base: str) -> DataFrame:
    """The twenty taxi zones with the most pickups and their pickup counts."""
    return approx.busiest_pickup_zones(_in(spark, base).trips)


def approx_distinct_permit_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct permit addresses per borough (HyperLogLog++)."""
    return approx.distinct_addresses_per_borough(_in(spark, base).permits)


def approx_daily_trip_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median and 90th percentile of daily pickups at each airport."""
    return approx.daily_trip_quantiles(_in(spark, base).airport_pickups_daily)
