"""Every job that has a plain-SQL statement returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from lotline.plans import jobs
from lotline.plans.job_sql import job_names, job_sql
from tests.compare import assert_same_rows

JOB_FUNCTIONS = {name: getattr(jobs, "bbl_parts_job" if name == "bbl_parts" else name) for name in job_names()}


@pytest.mark.parametrize("name", sorted(JOB_FUNCTIONS))
def test_job_matches_sql(spark, sf001, name):
    assert_same_rows(JOB_FUNCTIONS[name](spark, sf001), sf001, job_sql(name))
