"""The odd tables: repeated keys are reported, and a strict load refuses them."""

from __future__ import annotations

import pytest

from lotline.plans import jobs
from lotline.plans.build import RollBuild
from lotline.plans.job_sql import job_sql
from tests.compare import assert_same_rows
from tests.conftest import tables_root


@pytest.fixture(scope="module")
def odd() -> str:
    return str(tables_root() / "odd")


def test_constraint_report_matches_sql(spark, odd):
    report = jobs.check_constraints(spark, odd)
    assert_same_rows(report, odd, job_sql("check_constraints"))
    assert {(r["table_name"], r["problem"]) for r in report.collect()} == {
        ("properties", "duplicate"), ("assessment", "duplicate")
    }


def test_strict_load_refuses_repeated_parcel_ids(spark, odd):
    with pytest.raises(Exception, match="repeated parcel id"):
        RollBuild(spark, odd).staged.count()


@pytest.mark.parametrize("name", ["assign_unit_keys", "normalize_owners", "build_addresses", "client_keys", "sample_roll"])
def test_jobs_without_the_strict_load_match_sql(spark, odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, job_sql(name))
