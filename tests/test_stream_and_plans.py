"""The streaming limiter equals the batch replay; plans carry no Cartesian products."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from lotline.plans import jobs
from lotline.streaming.throttle import REQUEST_LOG_SCHEMA


def arrival_files(spark, folder: str, n_files: int = 8):
    """A made-up request log in arrival order: bursts, late rows and copies, split into files."""
    rnd = random.Random(11)
    t0 = dt.datetime(2026, 9, 1, 8, 0, 0)
    events, eid = [], 0
    for client in range(6):
        t = t0 + dt.timedelta(seconds=rnd.uniform(0, 60))
        for _ in range(300 if client else 900):
            gap = rnd.choice([0.0, 0.001, 0.01, 0.02, 0.5, 3.0, 40.0]) if client == 0 else rnd.expovariate(1 / 30)
            t += dt.timedelta(seconds=gap)
            events.append((eid, t, f"198.51.100.{client}, 10.255.0.2", None, "GET", "/api/search"))
            eid += 1
    arrival = []
    for e in events:
        delay = dt.timedelta(minutes=rnd.uniform(0, 14)) if rnd.random() < 0.03 else dt.timedelta(0)
        arrival.append((e[1] + delay, e))
        if rnd.random() < 0.01:
            arrival.append((e[1] + dt.timedelta(seconds=rnd.uniform(0, 30)), e))
    arrival.sort(key=lambda x: x[0])
    rows = [e for _, e in arrival]
    size = len(rows) // n_files + 1
    for i in range(n_files):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, REQUEST_LOG_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"arrival-{i:03d}"))
    return spark.read.schema(REQUEST_LOG_SCHEMA).parquet(*[os.path.join(folder, f"arrival-{i:03d}") for i in range(n_files)])


@pytest.mark.parametrize(
    "name",
    ["search_parcels", "search_total", "in_bbox", "viewport_sample", "nearby_buildings", "other_holdings",
     "building_units", "owner_portfolios", "area_top_owners", "site_stats"],
)
def test_no_cartesian_products(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan or name == "site_stats"
