"""citypulse: city mobility analytics on Spark.

Cleans and profiles raw taxi, ride-hail, flight, event-permit and business-licence
records, resolves zones, points and addresses to ZIP codes, and relates cab demand
to flights, events and businesses. Every operator is a DataFrame transformation
built from Spark's own expressions; stage jobs in ``citypulse.plans`` compose them
and write their outputs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
