"""Answer a log of web requests in bulk: route, status and result size of every request.

Each distinct path is read and answered once, by the same operators that serve tables of
searches, lookups and map boxes; then the answers are joined to the requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.config import DEFAULT_RULES, RollRules
from lotline.operators import detail, owners, search, spatial
from lotline.operators.throttle import throttle_requests
from lotline.session import materialize

# Routes with one answer per path: the path up to a key or parameters.
PARCEL_PATH, OWNER_PATH = "/api/property/", "/api/owner/"
SEARCH_PATH, MAP_PATH, STATS_PATH = "/api/search", "/api/map/points", "/api/stats"

_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def percent_decoded(text: Column, plus_is_space: bool) -> Column:
    """Percent-encoded UTF-8 as text; a ``%`` without two hex digits stays as it is."""
    text = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(text if plus_is_space else F.replace(text, F.lit("+"), F.lit("%2B")))


def _parameter(pairs: Column, name: str) -> Column:
    """The first value of a parameter, or null without one."""
    return F.get(F.filter(pairs, lambda p: p["name"] == name), F.lit(0))["value"]


def read_paths(paths: DataFrame) -> DataFrame:
    """Each ``path`` with its ``route``, the ``key`` of a lookup, and the parameters ``q``, ``mode`` and ``bbox``."""
    place = F.substring_index("path", "?", 1)
    query = F.when(F.col("path").contains("?"), F.substring("path", F.length(place) + 2, F.length("path")))

    def pair(text):
        name = F.substring_index(text, "=", 1)
        value = F.substring(text, F.length(name) + 2, F.length(text))
        return F.struct(percent_decoded(name, True).alias("name"), percent_decoded(value, True).alias("value"))

    def keyed(prefix):
        return place.startswith(prefix) & ~F.substring(place, len(prefix) + 1, 1 << 30).contains("/")

    route = (
        F.when(place == SEARCH_PATH, "search").when(keyed(PARCEL_PATH), "parcel").when(keyed(OWNER_PATH), "owner")
        .when(place == MAP_PATH, "map").when(place == STATS_PATH, "stats").otherwise("other")
    )
    key = F.when(route.isin("parcel", "owner"), percent_decoded(F.substring_index(place, "/", -1), False))
    read = paths.select("path", route.alias("route"), key.alias("key"), F.transform(F.split(query, "&"), pair).alias("_pairs"))
    return read.select("path", "route", "key", *[_parameter(F.col("_pairs"), n).alias(n) for n in ("q", "mode", "bbox")])


def _searches(read: DataFrame, properties: DataFrame, rules: RollRules) -> DataFrame:
    none = F.lit(None).cast("int")
    asked = read.filter("route = 'search'").select(F.col("path").alias("query_id"), "q", "mode", none.alias("page_size"), none.alias("page_offset"))
    terms = search.normalize_terms(asked, rules)
    return terms.join(search.match_counts(terms, properties), ["t", "scope"], "left").select(
        F.col("query_id").alias("path"), F.lit(200).alias("status"), F.coalesce("n", F.lit(0)).alias("results")
    )


def _lookups(read: DataFrame, properties: DataFrame, owners_table: DataFrame) -> DataFrame:
    """Found keys only."""
    parcels = detail.view_requests(read.filter("route = 'parcel'").select(F.col("path").alias("request_id"), F.col("key").alias("parid")))
    found = parcels.join(properties.select("parid"), "parid").select("request_id", F.lit(1).cast("long").alias("results"))
    asked = read.filter("route = 'owner'").select(F.col("path").alias("request_id"), F.col("key").alias("owner"))
    held = owners.lookup_owners(asked, owners_table).select("request_id", F.col("property_count").cast("long").alias("results"))
    return found.unionByName(held).select(F.col("request_id").alias("path"), F.lit(200).alias("status"), "results")


def _boxes(read: DataFrame, dots: DataFrame, rules: RollRules) -> DataFrame:
    corners = F.split("bbox", ",")
    number = [F.when(F.get(corners, n).rlike(_NUMBER), F.trim(F.get(corners, n)).try_cast("double")) for n in range(4)]
    names = ("min_lng", "min_lat", "max_lng", "max_lat")
    boxes = read.filter("route = 'map'").select(
        F.col("path").alias("box_id"), *[F.when(F.size(corners) == 4, c).alias(name) for c, name in zip(number, names)]
    )
    good = F.col("status").isin("ok", "outside")
    return spatial.in_bbox(boxes, dots, rules).select(
        F.col("box_id").alias("path"), F.when(good, 200).otherwise(400).alias("status"), F.col("dots").alias("results")
    )


def answer_requests(
    log: DataFrame, properties: DataFrame, owners_table: DataFrame, dots: DataFrame, rules: RollRules = DEFAULT_RULES
) -> DataFrame:
    """Per distinct request of the log: ``route``, ``status`` and ``results``, from the three published tables.

    Status 429 where the client's token bucket is empty, 404 for an unknown route, parcel or owner, 400 for a
    map box that is malformed, inverted or too large, else 200. ``results`` counts what a 200 finds: all
    matches of a search, an owner's parcels, the dots in a box, and 1 for a parcel or the statistics.
    """
    read = materialize(read_paths(log.select("path").distinct()))
    answers = _searches(read, properties, rules).unionByName(_lookups(read, properties, owners_table))
    answers = answers.unionByName(_boxes(read, dots, rules))
    stats = read.filter("route = 'stats'").select("path", F.lit(200).alias("status"), F.lit(1).cast("long").alias("results"))
    answers = read.select("path", "route").join(answers.unionByName(stats), "path", "left")

    decided = throttle_requests(log, rules).select("event_id", "allowed")
    requests = log.select("event_id", "path").dropDuplicates(["event_id"]).join(decided, "event_id")
    status = F.when(~F.col("allowed"), 429).otherwise(F.coalesce("status", F.lit(404)))
    return requests.join(answers, "path").select(
        "event_id", "route", status.alias("status"), F.when(status == 200, F.col("results")).alias("results")
    )
