"""Plans that must hold for large tables, where Spark no longer sends small ones to all tasks."""

from __future__ import annotations

import pytest

from lotline.operators import search


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large_tables(spark):
    """No table counts as small enough to be sent to all tasks unasked."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_search_counts_matches_where_the_parcels_are(spark, large_tables):
    parcels = spark.createDataFrame(
        [(f"p{i}", "ELM HOLDINGS LLC" if i % 2 else None, f"{i} ELM ST") for i in range(50)], "parid string, owner_norm string, address string"
    )
    terms = spark.createDataFrame([("ELM", "all"), ("ELM", "owner"), ("9 ELM", "address"), ("OAK", "all")], "t string, scope string")
    probes = search.term_probes(terms, parcels)
    assert "hashpartitioning" not in physical(search.match_candidates(probes, parcels))
    got = {(r["t"], r["scope"]): r["n"] for r in search.match_counts(terms, parcels).collect()}
    assert got == {("ELM", "all"): 50, ("ELM", "owner"): 25, ("9 ELM", "address"): 5}


def test_terms_sent_in_turns_find_the_same(spark, monkeypatch):
    parcels = spark.createDataFrame([(None, f"{i} OAK AVE") for i in range(30)], "owner_norm string, address string")
    terms = spark.createDataFrame([(f"{i} OAK", "all") for i in range(30)], "t string, scope string")
    together = sorted(map(tuple, search.match_counts(terms, parcels).collect()))
    monkeypatch.setattr(search, "TERMS_AT_ONCE", 7)
    assert sorted(map(tuple, search.match_counts(terms, parcels).collect())) == together
    assert len(together) == 30


def test_only_steps_with_a_requested_page_are_ranked(spark):
    asked = [(1, "ELM", "all", 25, 150), (2, "ELM", "all", 10, 195), (3, "OAK", "all", 5, 0)]
    terms = search.normalize_terms(spark.createDataFrame(asked, "query_id long, q string, mode string, page_size int, page_offset int"))
    steps = spark.createDataFrame([(t, "all", b, 100) for t in ("ELM", "OAK") for b in range(5)], "t string, scope string, _b int, _n long")
    got = {r["t"]: (r["_steps"], r["_depth"]) for r in search._page_steps(terms, steps).collect()}
    assert got == {"ELM": ({1: 100, 2: 200}, 205), "OAK": ({0: 0}, 5)}


def test_deep_pages_hold_the_right_places(spark):
    rows = [(f"p{i:04}", f"{i} ELM ST", str(i), 1, "A", None, i * 7919 % 1000 * 50 or None, False, i % 3 == 0) for i in range(1000)]
    parcels = spark.createDataFrame(
        rows, "parid string, address string, housenum_lo string, boro short, owner string, owner_norm string, fmv long, eligible boolean, on_supplemental boolean"
    )
    pages = {1: (100, 250), 2: (7, 0), 3: (100, 930), 4: (30, 985), 5: (10, 2000)}
    asked = spark.createDataFrame([(q, "elm", "all", *p) for q, p in pages.items()], "query_id long, q string, mode string, page_size int, page_offset int")
    owners = spark.createDataFrame([], "owner_norm string, property_count int")
    found = search.search_parcels(asked, parcels, owners).collect()
    ranked = [r[0] for r in sorted(rows, key=lambda r: (not r[8], -(r[6] or -1), r[0]))]
    for q, (size, skip) in pages.items():
        got = sorted((r["position"], r["parid"]) for r in found if r["query_id"] == q)
        assert got == list(enumerate(ranked, 1))[skip : skip + size]


def test_fields_of_a_line_are_not_fetched_by_number(spark):
    from lotline.operators.audits import FIELDS, _parcel_lines

    lines = spark.createDataFrame([("1000010001\t x \t",), ("1000010002",)], "line string")
    parsed = _parcel_lines(lines)
    assert "[lambda" not in physical(parsed)
    assert {r["parid"]: r["fields"] for r in parsed.collect()} == {
        "1000010001": ["1000010001", "x", *[""] * (FIELDS - 2)], "1000010002": ["1000010002", *[""] * (FIELDS - 1)],
    }
