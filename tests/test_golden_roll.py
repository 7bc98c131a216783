"""The golden roll built end to end: keys, flags, merge, geocoding, owners, dots and reports."""

from __future__ import annotations

import pytest

from lotline.operators import buildings, search
from lotline.plans import jobs
from lotline.plans.build import RollBuild
from tests.golden import KEYS, write_golden_tables


@pytest.fixture(scope="module")
def build(spark):
    return RollBuild(spark, write_golden_tables(spark))


@pytest.fixture(scope="module")
def props(build):
    return {r["parid"]: r for r in build.properties.collect()}


def test_unit_keys_follow_raw_apartment_text(props):
    assert props[KEYS["h"]]["aptno"] == "10A"
    assert props[KEYS["g"]]["aptno"] == "2A"


def test_text_columns(props):
    assert props[KEYS["f"]]["address"] == "30 OAK ST"
    assert props[KEYS["d"]]["address"] == "20 OAK ST, APT 1A"
    assert props[KEYS["k"]]["address"] == "OAK ST"
    assert props[KEYS["e"]]["owner_norm"] is None
    assert props[KEYS["j"]]["owner_norm"] is None
    assert props[KEYS["a"]]["owner_norm"] == "ACME LLC"
    assert props[KEYS["j"]]["fmv"] is None


def test_eligibility(props):
    eligible = {k for k, parid in KEYS.items() if props[parid]["eligible"]}
    assert eligible == {"a", "d", "g", "h"}
    assert all(props[p]["on_supplemental"] == (k not in ("j", "k")) for k, p in KEYS.items())


def test_geocode_passes(props):
    passes = {k: props[p]["geocode_pass"] for k, p in KEYS.items()}
    assert passes == {"a": 1, "b": 1, "c": 5, "d": 2, "e": 2, "f": 1, "g": 1, "h": 1, "i": None, "j": 1, "k": 5}
    assert props[KEYS["c"]]["latitude"] == pytest.approx(40.73)
    assert props[KEYS["c"]]["longitude"] == pytest.approx(-74.03)
    assert props[KEYS["d"]]["latitude"] == pytest.approx(40.76)


def test_owners(build):
    owners = {r["owner_norm"]: r for r in build.owners.collect()}
    assert set(owners) == {"ACME LLC", "GAMMA CORP", "BETA TRUST", "DELTA MISSION"}
    acme = owners["ACME LLC"]
    assert (acme["property_count"], acme["roll_count"], acme["eligible_count"], acme["total_fmv"]) == (4, 3, 1, 18_000_101)
    assert acme["display_name"] == "ACME LLC"
    gamma = owners["GAMMA CORP"]
    assert (gamma["property_count"], gamma["roll_count"], gamma["eligible_count"], gamma["total_fmv"]) == (3, 3, 2, 6_000_000)
    assert owners["BETA TRUST"]["total_fmv"] == 1_000_000
    assert owners["DELTA MISSION"]["eligible_count"] == 0


def test_map_dots(build):
    dots = {r["gid"]: r for r in build.map_dots.collect()}
    assert len(dots) == 6
    condo = dots["C:1:10:7"]
    assert (condo["parid"], condo["tier"], condo["fmv"], condo["member_count"], condo["eligible_count"]) == (
        KEYS["d"], 2, 1_999_999, 2, 1
    )
    coop = dots["B:1000100050"]
    assert (coop["parid"], coop["tier"], coop["fmv"], coop["member_count"], coop["eligible_count"]) == (
        KEYS["f"], 2, 3_000_000, 2, 2
    )
    tiers = {k: dots[f"P:{KEYS[k]}"]["tier"] for k in "abck"}
    assert tiers == {"a": 2, "b": 1, "c": 1, "k": 0}


def test_point_stack(build):
    stacks = {r["gid"]: r for r in buildings.point_stacks(build.map_dots).collect()}
    assert stacks[f"P:{KEYS['c']}"]["stack_rank"] == 1
    assert stacks[f"P:{KEYS['k']}"]["stack_rank"] == 2
    assert stacks[f"P:{KEYS['k']}"]["others_here"] == 1


def test_search_order(spark, build):
    terms = spark.createDataFrame([(1, "oak st", "all", 25, 0)], "query_id long, q string, mode string, page_size int, page_offset int")
    rows = search.search_parcels(terms, build.properties, build.owners).orderBy("position").collect()
    assert [r["parid"] for r in rows] == [KEYS[k] for k in "cabfhgdekj"]


def test_merge_is_idempotent(build):
    from lotline.operators import assessment

    again = assessment.finalize_eligibility(assessment.merge_rolls(build.merged, build.assessment))
    cols = [c for c in build.merged.columns]
    first = sorted(tuple(r) for r in build.merged.select(*cols).collect())
    second = sorted(tuple(r) for r in again.select(*cols).collect())
    assert first == second


def test_reconcile_counts(build):
    rows = {r["source"]: r for r in build.reconcile().collect()}
    assert rows["AVROLL"]["dropped_rows"] == 1
    assert rows["AVROLL"]["lost_rows"] == 0
    assert rows["COORDS"]["loaded_rows"] == 4
    assert all(r["ok"] for r in rows.values())


def test_pages_worth_listing(spark, build):
    pages = {(r["kind"], r["key"]): (r["path"], r["priority"]) for r in jobs.entity_manifest(spark, build.tables_dir).collect()}
    assert pages["home", ""] == ("/", 1.0) and pages["leaderboards", ""] == ("/leaderboards", 0.9)
    assert pages["borough", "5"] == ("/borough/staten-island", 0.8) and pages["zip", "10001"] == ("/zip/10001", 0.7)
    assert pages["property", KEYS["g"]] == ("/property/1000100050-U0002", 0.7) and ("property", KEYS["k"]) not in pages
    assert pages["owner", "ACME LLC"] == ("/owner/ACME%20LLC", 0.6)
    assert sum(kind == "borough" for kind, _ in pages) == 5


def test_every_label_of_a_parcel(spark, build):
    found = {r["parid"]: r for r in jobs.label_properties(spark, build.tables_dir).collect()}
    unit, home = found[KEYS["g"]], found[KEYS["a"]]
    assert (unit["bbl_label"], unit["tier"], unit["boro_name"], unit["boro_slug"]) == ("1-00010-0050", 2, "Manhattan", "manhattan")
    assert (unit["address_label"], unit["base_address"], unit["unit_label"]) == ("30 OAK ST, APT 2A", "30 OAK ST", "2A")
    assert (unit["record_scope"], found[KEYS["f"]]["record_scope"], home["record_scope"]) == ("coop_unit", "coop_building", None)
    assert home["bldg_class_label"] and home["tax_class_label"] and home["unit_label"] == "10 OAK ST"
