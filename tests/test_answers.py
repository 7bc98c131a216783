"""Answers to a request log from a published snapshot. Odd paths are made up for the tests."""

from __future__ import annotations

from urllib.parse import unquote, unquote_plus

import pytest
from pyspark.sql import functions as F

from lotline.operators import answers
from lotline.plans import jobs


def test_paths_are_read_like_a_web_server_does(spark):
    paths = {
        "/api/search?q=a%20b+c%2B&mode=owner&q=x": ("search", None, "a b c+", "owner"),
        "/api/search?mode=%6Fwner&%71=100%&": ("search", None, "100%", "owner"),
        "/api/search?q": ("search", None, "", None), "/api/search": ("search", None, None, None),
        "/api/search/x?q=a": ("other", None, "a", None), "/api/searches": ("other", None, None, None),
        "/api/property/1000%2D1+2?q=1": ("parcel", "1000-1+2", "1", None),
        "/api/owner/CAF%C3%89%20%zz%2FX": ("owner", "CAFÉ %zz/X", None, None),
        "/api/owner/A/B": ("other", None, None, None), "/api/property/": ("parcel", "", None, None),
        "/api/stats?x=1": ("stats", None, None, None), "/": ("other", None, None, None), "": ("other", None, None, None),
    }
    read = answers.read_paths(spark.createDataFrame([(p,) for p in paths], "path string"))
    assert {r["path"]: (r["route"], r["key"], r["q"], r["mode"]) for r in read.collect()} == paths


@pytest.fixture(scope="module")
def answered(spark, sf0001):
    return {r["event_id"]: tuple(r)[1:] for r in jobs.answer_requests(spark, sf0001).collect()}


def test_answers_equal_a_plain_version(spark, sf0001, answered):
    b = jobs.roll_build(spark, sf0001)
    parcels = b.properties.select("parid", "owner_norm", "address").collect()
    known = {r["parid"] for r in parcels}
    owners = dict(b.owners.select("owner_norm", "property_count").collect())
    dots = b.map_dots.select("longitude", "latitude").collect()
    allowed = {r["event_id"]: r["allowed"] for r in jobs.throttle_requests(spark, sf0001).collect()}

    def answer(path):
        place, _, query = path.partition("?")
        values = {}
        for pair in query.split("&"):
            values.setdefault(unquote_plus(pair.partition("=")[0]), unquote_plus(pair.partition("=")[2]))
        last = unquote(place.rsplit("/", 1)[1])
        if place == "/api/search":
            t = " ".join(values["q"].split()).upper()
            fields = {"owner": ["owner_norm"], "address": ["address"]}.get(values.get("mode"), ["owner_norm", "address"])
            return "search", 200, sum(any(t in (r[f] or "") for f in fields) for r in parcels) if len(t) > 2 else 0
        if place.startswith("/api/property/"):
            return ("parcel", 200, 1) if last in known else ("parcel", 404, None)
        if place.startswith("/api/owner/"):
            return ("owner", 200, owners[last]) if last in owners else ("owner", 404, None)
        if place == "/api/map/points":
            w, s, e, n = map(float, values["bbox"].split(","))
            return "map", 200, sum(w <= x <= e and s <= y <= n for x, y in dots)
        return ("stats", 200, 1) if place == "/api/stats" else ("other", 404, None)

    log = {r["event_id"]: r["path"] for r in b.sources.table("request_log").collect()}
    plain = {path: answer(path) for path in set(log.values())}
    want = {i: plain[path] if allowed[i] else (plain[path][0], 429, None) for i, path in log.items()}
    assert answered == want and {s for _, s, _ in want.values()} >= {200, 404}


@pytest.fixture()
def city(spark):
    """One parcel with its owner and dot."""
    parcels = spark.createDataFrame([("P1", "X", "1 ELM ST", "1", True, 5)], "parid string, owner_norm string, address string, housenum_lo string, on_supplemental boolean, fmv long")
    owners = spark.createDataFrame([("X", "X", 3, 1, 1, 5)], "owner_norm string, display_name string, property_count int, roll_count int, eligible_count int, total_fmv long")
    return parcels, owners, spark.createDataFrame([(-74.0, 40.7)], "longitude double, latitude double")


def request_log(spark, paths, seconds):
    log = spark.createDataFrame(list(enumerate(paths)), "event_id long, path string")
    return log.withColumns({"ts": F.timestamp_seconds(F.col("event_id") * seconds), "forwarded_for": F.lit("c"), "real_ip": F.lit(None).cast("string")})


def test_denied_requests_have_no_results(spark, city):
    got = answers.answer_requests(request_log(spark, ["/api/stats"] * 61 + ["/api/nothing"], 0), *city).collect()
    last = sorted(tuple(r) for r in got)[59:]
    assert last == [(59, "stats", 200, 1), (60, "stats", 429, None), (61, "other", 429, None)]


def test_odd_requests(spark, city):
    bad = {
        "/api/map/points": 400, "/api/map/points?bbox=1,2,3": 400, "/api/map/points?bbox=-74,40.7,-73.9,x": 400,
        "/api/map/points?bbox=-73.9,40.7,-74,40.8": 400, "/api/map/points?bbox=-75,40,-73,42": 400, "/api/map/points?bbox=1e999,1,1,1": 400,
        "/api/map/points?bbox=0,0,0.5,0.5": 200, "/api/map/points?bbox=-74.01%2C40.69,%20-73.9,40.8": 200,
        "/api/property/%00P1%20": 200, "/api/property/p1": 404, "/api/owner/+X": 404, "/api/owner/%20X%20": 200, "/api/nothing": 404,
    }
    log = request_log(spark, [*bad, "/api/stats", "/api/stats"], 60)
    got = {r["event_id"]: r for r in answers.answer_requests(log.union(log), *city).collect()}
    assert [got[i]["status"] for i in range(len(bad))] == list(bad.values())
    assert [got[i]["results"] for i in (6, 7, 8, 11, 13, 14)] == [0, 1, 1, 3, 1, 1] and len(got) == len(log.collect())
