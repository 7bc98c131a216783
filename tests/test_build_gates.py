"""Builds stop when rows get lost on the way, and say how many there were."""

from __future__ import annotations

import logging

import pytest
from pyspark.sql import functions as F

from lotline.functions.text import display_address, owner_key
from lotline.operators.geocode import clean_coordinates
from lotline.plans import jobs
from lotline.plans.build import BuildGateError, RollBuild


@pytest.fixture()
def build(spark, sf0001, monkeypatch):
    """A build of its own, which the jobs use too."""
    build = RollBuild(spark, sf0001)
    monkeypatch.setattr(jobs, "roll_build", lambda *_: build)
    return build


def test_lost_supplemental_rows_fail_the_jobs(spark, sf0001, build):
    build.__dict__["staged"] = build.staged.limit(10)
    for job in (jobs.stage_supplemental, jobs.reconcile_counts):
        with pytest.raises(BuildGateError):
            job(spark, sf0001)


def test_lost_assessment_lines_fail_the_job(spark, sf0001, build, caplog):
    with caplog.at_level(logging.INFO):
        kept = jobs.ingest_assessment(spark, sf0001).count()
    assert f"{kept} kept" in caplog.text
    build.__dict__["assessment"] = build.assessment.limit(kept - 1)
    with pytest.raises(BuildGateError):
        jobs.ingest_assessment(spark, sf0001)


def test_low_coverage_is_warned_about(spark, sf0001, build, caplog):
    schema = "boro smallint, latitude double, longitude double, geocode_pass string, on_supplemental boolean"
    build.__dict__["properties"] = spark.createDataFrame([(1, None, None, None, True)], schema)
    jobs.geocode_coverage(spark, sf0001)
    assert any(r.levelno == logging.WARNING and "coverage" in r.message for r in caplog.records)


def test_upper_case_keeps_the_number_of_characters(spark):
    # Names are made up for the test.
    row = spark.createDataFrame([("Groß llc", "straße \U0001d4b3")], "o string, s string").select(
        owner_key("o"), display_address(F.lit("1"), "s", F.lit("a"))
    ).first()
    assert tuple(row) == ("GROß LLC", "1 STRAßE \U0001d4b3, APT A")


def test_a_number_too_large_for_a_parcel_is_dropped(spark):
    pages = spark.createDataFrame([("99999999999999999999", "40.7", "-74.0")], "bbl string, latitude string, longitude string")
    assert clean_coordinates(pages).count() == 0
