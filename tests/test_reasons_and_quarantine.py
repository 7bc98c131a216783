"""Why parcels are flagged, and which raw rows a load refuses. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lotline.operators import assessment, quality, quarantine, staging
from lotline.plans.build import RollBuild
from lotline.plans.job_sql import job_sql
from lotline.plans import jobs
from tests.compare import assert_same_rows
from tests.conftest import tables_root
from tests.golden import assessment_line
from tests.test_edge_cases import RAW_SCHEMA, raw_row


def line(parid, fmv="100", assessed=100, exempt=0, condo="", easement=""):
    row = (parid, "1", "1", "A1", "X CORP", "1", "ELM ST", "", condo, fmv, assessed, exempt, "10001")
    return assessment_line(row, easement)


def test_every_outcome_of_the_surcharge_flag(spark):
    rows = [
        raw_row("1000010001", fmv="5000001"), raw_row("1000010002", fmv="5000000"),
        raw_row("1000010003", fmv="9000000"),  # exempt
        raw_row("1000020001", bldg_class="R4", tax_class="2", fmv="3000000"),  # the parent of two units
        raw_row("1000020001", "U", bldg_class="R4", tax_class="2", fmv="2000000", apt="1"),
        raw_row("1000020001", "U", bldg_class="D4", tax_class="2", fmv="1000000", apt="2"),
        *(raw_row(f"100003{lot}", bldg_class="R4", tax_class="2", fmv="1000000", condo="7") for lot in (1001, 1002)),
    ]
    lines = [line("1000010001"), line("1000010003", exempt=95), line("1000031001", exempt=100, condo="7"), line("1000031002", exempt=99, condo="7"), line("1000090001")]
    raw = staging.union_sources({"TC2": spark.createDataFrame(rows, RAW_SCHEMA)})
    roll = assessment.ingest_assessment(spark.createDataFrame([(x,) for x in lines], "line string"))
    merged = assessment.finalize_eligibility(assessment.merge_rolls(staging.stage_supplemental(raw), roll))
    got = {r["parid"]: (r["criteria"], r["outcome"], r["eligible"]) for r in assessment.explain_eligibility(merged).collect()}
    assert got == {
        "1000010001": (["home"], "flagged", True),
        "1000010002": ([], "not_matched", False),
        "1000010003": (["home"], "fully_exempt", False),
        "1000020001": (["condo"], "coop_parent", False),
        "1000020001-U0001": (["condo", "coop_unit"], "flagged", True),
        "1000020001-U0002": (["coop_unit"], "flagged", True),
        "1000031001": (["condo"], "incentive_kept", True),
        "1000031002": (["condo"], "incentive_kept", True),
    }


def changed(row, **values):
    return tuple(values.get(name, v) for name, v in zip(RAW_SCHEMA.names, row))


def test_refused_rows_keep_all_their_problems(spark):
    good = raw_row("1000010001")
    tc1 = [good, raw_row("1000010002"), changed(raw_row("1000010003"), boro=" ", fmv="1e3"), changed(raw_row("1000010004"), block=" 0005 ", fmv=" ")]
    tc2 = [changed(raw_row("1000010002"), lot="5\n"), changed(raw_row("1000010005"), taxyr="40000"), changed(raw_row("1000010008"), parid="x"), raw_row("1000010006", "U"), raw_row("1000010006", "U")]
    lines = [line("1000010001"), line("1000010007"), " " + line("1000010007"), line("1000010008", easement="E"), "short", line("1000010009").replace("+00000000100", "+99999999999999999999")]
    raw = staging.union_sources({n: spark.createDataFrame(r, RAW_SCHEMA) for n, r in (("TC1", tc1), ("TC2", tc2))})
    judged = quarantine.judge_rows(raw, spark.createDataFrame([(x,) for x in lines], "line string"))
    refused = judged.filter(F.size("problems") > 0)
    assert {tuple(r) for r in quarantine.problem_report(refused).collect()} == {
        ("TC1", "1000010002", "repeated", 1), ("TC1", "1000010003", "bad_number", 1),
        ("TC2", "1000010002", "repeated", 1), ("TC2", "1000010002", "bad_number", 1), ("TC2", "1000010005", "bad_number", 1), ("TC2", "x", "bad_number", 1),
        ("AVROLL", "1000010007", "repeated", 2), ("AVROLL", "short", "bad_number", 1), ("AVROLL", "1000010009", "bad_number", 1),
    }
    assert {tuple(r[c] for c in RAW_SCHEMA.names) for r in refused.filter("source = 'TC2'").collect()} == {tc2[0], tc2[1], tc2[2]}
    assert quarantine.accepted_supplemental(judged).count() == 4
    assert [r["line"] for r in quarantine.accepted_lines(judged).collect()] == [lines[0]]


def test_more_units_than_can_be_numbered_are_refused(spark):
    unit = spark.createDataFrame([raw_row("1000010001", "U")], RAW_SCHEMA)
    many = unit.crossJoin(spark.range(10_000)).drop("id").union(spark.createDataFrame([raw_row("1000010001")], RAW_SCHEMA))
    judged = quarantine.judge_rows(staging.union_sources({"TC2": many}), spark.createDataFrame([], "line string"))
    assert [tuple(r) for r in quarantine.problem_report(judged).collect()] == [("TC2", "1000010001", "too_many_units", 10_000)]


def test_a_build_can_set_bad_rows_aside(spark, tmp_path):
    odd = str(tables_root() / "odd")
    assert_same_rows(jobs.quarantine_rows(spark, odd), odd, job_sql("quarantine_rows"))
    build = RollBuild(spark, odd, set_aside=f"{tmp_path}/refused")
    refused = spark.read.parquet(f"{tmp_path}/refused") if build.judged is not None else None
    kept = build.landed_supplemental.count() - refused.filter("source <> 'AVROLL'").count()
    assert build.properties.filter("on_supplemental").count() == kept > 0
    assert build.check_gates().filter("NOT ok").isEmpty()


@pytest.mark.parametrize("field, value", [("boro", " "), ("lot", "5\n"), ("taxyr", None)])
def test_a_load_stops_at_a_blank_or_unreadable_key(spark, field, value):
    raw = staging.union_sources({"TC1": spark.createDataFrame([changed(raw_row("1000010001"), **{field: value})], RAW_SCHEMA)})
    with pytest.raises(Exception, match="unparsable"):
        staging.stage_supplemental(raw).collect()


def test_reports_on_empty_tables_have_all_their_rows(spark, sf0001):
    b = RollBuild(spark, sf0001)
    raw, staged = b.landed_supplemental.filter("source_file = 'TC1'"), b.staged.filter("source_file = 'TC1'")
    report = quality.reconcile_counts(raw, staged, b.assessment_counts, b.assessment, b.sources.coordinate_pages, b.coordinates)
    rows = {r["source"]: r for r in report.collect()}
    assert set(rows) == {"TC1", "TC2", "AVROLL", "COORDS"} and (rows["TC2"]["source_rows"], rows["TC2"]["ok"]) == (0, True)
    nothing = spark.createDataFrame([], "boro smallint, latitude double, on_supplemental boolean")
    assert [(r["borough"], r["properties"], r["pct"]) for r in quality.geocode_coverage(nothing).collect()] == [("ALL", 0, None)]
