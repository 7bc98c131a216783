"""Boundary cases of single operators, on small rows built by each test."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from lotline.functions.text import display_address, owner_key
from lotline.operators import assessment, staging
from lotline.operators.search import search_total
from lotline.sources.raw import SUPPLEMENTAL_COLUMNS

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SUPPLEMENTAL_COLUMNS])


def raw_row(parid, rectype="1", tax_class="1", bldg_class="A1", fmv="100", apt="", condo="", owner="X CORP", lot=None):
    values = {c: "" for c in SUPPLEMENTAL_COLUMNS}
    values.update(
        parid=parid, boro=parid[0], block=str(int(parid[1:6])), lot=lot or str(int(parid[6:10])), taxyr="2027",
        rectype=rectype, tax_class=tax_class, bldg_class=bldg_class, owner=owner, housenum_lo="1",
        street_name="ELM ST", aptno=apt, condo_number=condo, fmv=fmv,
    )
    return tuple(values[c] for c in SUPPLEMENTAL_COLUMNS)


def staged(spark, rows):
    raw = staging.union_sources({"TC2": spark.createDataFrame(rows, RAW_SCHEMA)})
    return {r["parid"]: r for r in staging.stage_supplemental(raw).collect()}


@pytest.mark.parametrize(
    "raw, key",
    [
        ("Acme llc.", "ACME LLC"),
        ("ACME  LLC,", "ACME LLC"),
        ("\tAcme LLC", " ACME LLC"),
        ("  acme llc ., ", "ACME LLC"),
        ("n/a", None),
        ("  unknown owner ", None),
        ("-", None),
        ("", None),
        (None, None),
        ('O\'BRIEN "JR" \\ SONS', 'O\'BRIEN "JR" \\ SONS'),
    ],
)
def test_owner_key(spark, raw, key):
    # Spellings are made up for the test.
    df = spark.createDataFrame([(raw,)], "owner string")
    assert df.select(owner_key("owner").alias("k")).first()["k"] == key


def test_owner_key_ignores_case(spark):
    df = spark.createDataFrame([("Beta Trust",), ("BETA TRUST.",), ("beta   trust",)], "owner string")
    assert {r["k"] for r in df.select(owner_key("owner").alias("k")).collect()} == {"BETA TRUST"}


@pytest.mark.parametrize(
    "house, street, apt, address",
    [
        ("10", "oak st", "RES", "10 OAK ST"),
        ("10", "oak st", "resi", "10 OAK ST"),
        ("10", "oak st", "RES1", "10 OAK ST, APT RES1"),
        ("", "", "", ""),
        (None, None, "4B", ", APT 4B"),
        (" 10 ", "  OAK\tST ", " 2a ", "10 OAK ST, APT 2A"),
    ],
)
def test_display_address(spark, house, street, apt, address):
    df = spark.createDataFrame([(house, street, apt)], "h string, s string, a string")
    assert df.select(display_address("h", "s", "a").alias("x")).first()["x"] == address


def test_unparsable_value_fails_the_load(spark):
    with pytest.raises(Exception, match="unparsable market value"):
        staged(spark, [raw_row("1000010001", fmv="12O0")])


def test_repeated_plain_parcel_fails_the_load(spark):
    with pytest.raises(Exception, match="repeated parcel id"):
        staged(spark, [raw_row("1000010001"), raw_row("1000010001")])


def test_r9_parent_with_cheap_units_is_not_flagged(spark):
    rows = [raw_row("1000020001", bldg_class="R9", tax_class="2", fmv="11000000")]
    rows += [raw_row("1000020001", rectype="U", bldg_class="R9", tax_class="2", fmv="900000", apt=f"{i}A") for i in range(3)]
    out = staged(spark, rows)
    assert not any(r["eligible"] for r in out.values())


def test_flagged_parent_with_units_is_cleared(spark):
    rows = [raw_row("1000030001", bldg_class="R4", tax_class="2", fmv="2000000")]
    rows += [raw_row("1000030001", rectype="U", bldg_class="R4", tax_class="2", fmv="500000", apt="1A")]
    out = staged(spark, rows)
    assert out["1000030001"]["eligible"] is False
    flags = staging.provisional_flags(
        staging.union_sources({"TC2": spark.createDataFrame(rows, RAW_SCHEMA)})
    ).filter(F.col("parid") == "1000030001").first()
    assert flags["eligible_provisional"] and flags["is_coop_parent"]


def test_unit_numbers_sort_raw_text_with_blanks_last(spark):
    rows = [raw_row("1000040001", rectype="U", apt=a, fmv="1") for a in ("2A", "10A", "", "B")]
    keys = {r["aptno"]: p for p, r in staged(spark, rows).items()}
    assert keys == {"10A": "1000040001-U0001", "2A": "1000040001-U0002", "B": "1000040001-U0003", None: "1000040001-U0004"}


@pytest.mark.parametrize("exempt_units, units, spared", [(9, 10, True), (8, 10, False), (1, 1, False)])
def test_incentive_development_threshold(spark, exempt_units, units, spared):
    rows = []
    for i in range(units):
        ex = 100 if i < exempt_units else 0
        rows.append((f"10005{1001 + i:05d}", 1, 5, 1001 + i, "9", True, 100, ex, True))
    schema = "parid string, boro smallint, block int, lot int, condo_number string, on_supplemental boolean, assessed_av long, exempt_av long, eligible boolean"
    merged = spark.createDataFrame(rows, schema)
    out = assessment.finalize_eligibility(merged).filter(F.col("exempt_av") == 100).collect()
    assert all(r["eligible"] == spared for r in out)


def test_search_literals_and_short_terms(spark):
    props = spark.createDataFrame(
        [("1", "100% OWNER_A\\B", "1 MAIN ST", "1", True, 1)],
        "parid string, owner_norm string, address string, housenum_lo string, on_supplemental boolean, fmv long",
    )
    terms = spark.createDataFrame(
        [(1, "100%", "owner"), (2, "R_A", "all"), (3, "A\\B", None), (4, "ma", "address"), (5, "M\u0000AIN", "address"),
         (6, "1_0", "all")],
        "query_id long, q string, mode string",
    ).withColumns({"page_size": F.lit(None).cast("int"), "page_offset": F.lit(None).cast("int")})
    totals = {r["query_id"]: r["total"] for r in search_total(terms, props).collect()}
    assert totals == {1: 1, 2: 1, 3: 1, 4: 0, 5: 1, 6: 0}


def test_search_count_cap(spark):
    props = spark.range(10_001).select(
        F.col("id").cast("string").alias("parid"), F.lit("CAPPED HOLDER").alias("owner_norm"),
        F.lit("1 ELM ST").alias("address"), F.lit("1").alias("housenum_lo"), F.lit(True).alias("on_supplemental"),
        F.col("id").alias("fmv"),
    )
    terms = spark.createDataFrame([(1, "capped", "owner", None, None), (2, "holder", "owner", None, None)],
                                  "query_id long, q string, mode string, page_size int, page_offset int")
    over = {r["query_id"]: (r["total"], r["total_capped"]) for r in search_total(terms, props).collect()}
    assert over[1] == (10_000, True)
    exact = {r["query_id"]: (r["total"], r["total_capped"]) for r in search_total(terms, props.limit(10_000)).collect()}
    assert exact[1] == (10_000, False)


def log_frame(spark, rows):
    schema = "event_id long, ts timestamp, forwarded_for string, real_ip string, method string, path string"
    return spark.createDataFrame(rows, schema)
