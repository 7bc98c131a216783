"""The command line runs a job and publishes a build."""

from __future__ import annotations

import os
import tempfile

from lotline.__main__ import job_names, main


def test_lists_every_job():
    names = job_names()
    assert {"build_roll", "search_parcels", "throttle_stream", "area_stats"} <= set(names)


def test_run_and_build(spark, sf0001, capsys):
    folder = tempfile.mkdtemp(prefix="run-cli-", dir="/tmp")
    assert main(["run", "roll_stats", sf0001, os.path.join(folder, "stats"), "--format", "json"]) == 0
    assert spark.read.json(os.path.join(folder, "stats")).count() == 1
    assert main(["build", sf0001, os.path.join(folder, "snapshot")]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(printed) == {"properties", "owners", "map_dots"}
    assert int(printed["properties"]) == spark.read.parquet(os.path.join(folder, "snapshot", "properties")).count()
