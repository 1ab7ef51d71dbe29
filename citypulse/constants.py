"""Fixed values of the domain: airports, formats and default years."""

# Taxi zone id of each New York airport, keyed by airport code.
AIRPORT_ZONES = {"EWR": 1, "JFK": 132, "LGA": 138}

# Airport codes in matrix column order.
AIRPORT_CODES = ("EWR", "JFK", "LGA")

# ZIP codes of the airport areas: LaGuardia, JFK, Newark.
AIRPORT_ZIPS = ("11371", "11430", "07114")

# Inclusive range of trip years kept by the taxi cleaner.
TRIP_YEARS = (2015, 2020)

# Default year of the yearly ZIP comparisons.
DEFAULT_YEAR = 2018

# Time layouts of the raw inputs (Spark datetime patterns), tried in order.
TAXI_TIME_FORMATS = ("M/d/yyyy h:mm:ss a", "yyyy-MM-dd HH:mm:ss")
UBER_TIME_FORMATS = ("M/d/yyyy H:mm:ss",)
LYFT_TIME_FORMATS = ("M/d/yyyy H:mm",)
PERMIT_TIME_FORMATS = ("MM/dd/yyyy hh:mm:ss a", "MM/dd/yyyy HH:mm", "MM-dd-yyyy HH:mm")
LICENCE_DATE_FORMATS = ("MM/dd/yyyy", "MM-dd-yyyy")
FLIGHT_DATE_FORMATS = ("yyyy-MM-dd",)

# Characters an event address keeps; every other character becomes a space.
ADDRESS_KEPT_CHARS = "0-9a-zA-Z:' "

# Licence type and status values the comparisons select on.
BUSINESS_TYPE = "Business"
ACTIVE_STATUS = "Active"

# Country suffix of a geocoder query text.
GEOCODE_COUNTRY = "USA"

# Dataset names used in reports.
TAXI, UBER, LYFT, PERMITS, LICENCES, FLIGHTS = "taxi", "uber", "lyft", "permits", "licences", "flights"
