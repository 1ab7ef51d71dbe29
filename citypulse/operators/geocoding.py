"""Stored geocoder replies to coordinates and ZIP codes, and the address-to-ZIP table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.constants import GEOCODE_COUNTRY
from citypulse.functions import normalise_zip
from citypulse.operators.spatial import locate_points

_FIRST = "$.resourceSets[0].resources[0]"


def extract_geocodes(replies: DataFrame) -> DataFrame:
    """First point, postal code and locality of each reply; all null when unreadable.

    The reply is parsed strictly: an empty body or invalid (for example cut-off)
    JSON gives nulls, as does a reply without resources.
    """
    v = F.try_parse_json(F.col("reply"))
    return replies.select(
        "query", "fetched_at", "status_code",
        F.try_variant_get(v, f"{_FIRST}.point.coordinates[0]", "double").alias("lat"),
        F.try_variant_get(v, f"{_FIRST}.point.coordinates[1]", "double").alias("lon"),
        F.try_variant_get(v, f"{_FIRST}.address.postalCode", "string").alias("zip"),
        F.try_variant_get(v, f"{_FIRST}.address.locality", "string").alias("locality"),
    )


def geocode_query(address: str = "address", borough: str = "borough") -> F.Column:
    """The geocoder query text of an address: 'address,borough,USA'."""
    return F.concat(F.col(address), F.lit(","), F.coalesce(F.col(borough), F.lit("")),
                    F.lit("," + GEOCODE_COUNTRY))


def distinct_addresses(permits: DataFrame) -> DataFrame:
    """Each distinct (borough, address) of the permits once, with its query and count."""
    return (permits.groupBy("borough", "address").agg(F.count(F.lit(1)).alias("n_permits"))
            .select("borough", "address", geocode_query().alias("query"), "n_permits"))


def latest_usable_replies(replies: DataFrame) -> DataFrame:
    """Per query, the newest successful non-empty reply.

    ``max_by`` is combined map-side, so a query repeated millions of times never
    gathers its rows in one task. Replies tied on (query, fetched_at) are copies.
    """
    ok = replies.where((F.col("status_code") == 200) & (F.length("reply") > 0))
    return ok.groupBy("query").agg(F.max_by(F.struct("fetched_at", "reply"), "fetched_at").alias("r")).select(
        "query", F.col("r.fetched_at").alias("fetched_at"), F.lit(200).alias("status_code"),
        F.col("r.reply").alias("reply"))


def resolve_addresses(addresses: DataFrame, replies: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """ZIP of each address with a non-null borough, from its newest usable reply.

    A valid postal code in the reply wins (source 'reply'); otherwise the reply's
    point is placed in the ZIP area containing it (source 'point'). Addresses with
    no usable reply, no resource, invalid JSON or a point outside every area are
    left out.
    """
    wanted = addresses.where(F.col("borough").isNotNull()).select("borough", "address", "query")
    # Replies are read before the shuffle, so only the few extracted fields of the
    # newest usable reply per query travel, not the reply text. Replies tied on
    # (query, fetched_at) are copies, so the choice among them does not matter.
    ok = replies.where((F.col("status_code") == 200) & (F.length("reply") > 0))
    parsed = extract_geocodes(ok)
    latest = parsed.groupBy("query").agg(
        F.max_by(F.struct("lat", "lon", "zip"), "fetched_at").alias("g")).select(
        "query", F.col("g.lat").alias("lat"), F.col("g.lon").alias("lon"), F.col("g.zip").alias("zip"))
    j = wanted.join(latest.select("query", "lat", "lon", F.col("zip").alias("reply_zip")), "query", "inner")
    j = j.withColumn("reply_zip", normalise_zip(F.col("reply_zip")))
    need_point = j.where(F.col("reply_zip").isNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    placed = locate_points(need_point, zip_areas, "zipcode", "lon", "lat")
    by_reply = j.where(F.col("reply_zip").isNotNull()).select(
        "borough", "address", F.col("reply_zip").alias("zip"), F.lit("reply").alias("source"))
    by_point = placed.where(F.col("match").isNotNull()).select(
        "borough", "address", F.col("match").alias("zip"), F.lit("point").alias("source"))
    return by_reply.unionByName(by_point)


def resolve_queries(replies: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """ZIP of every geocoder query that has one, by the rules of ``resolve_addresses``: query, zip."""
    queries = replies.select("query").distinct().select(F.lit("").alias("borough"), F.col("query").alias("address"), "query")
    return resolve_addresses(queries, replies, zip_areas).select(F.col("address").alias("query"), "zip")


def permits_with_zip(permits: DataFrame, address_zip: DataFrame) -> DataFrame:
    """Every permit with the ZIP of its (borough, address); null when unresolved.

    The map has one row per key, so the permit count never changes. The join is
    left to adaptive execution: a small map is broadcast at run time, and a
    popular address that skews the shuffle is split by the skew-join handling.
    """
    return permits.join(address_zip.select("borough", "address", "zip"), ["borough", "address"], "left")
