"""The readers accept the original delimited files as well as landed Parquet copies."""

from __future__ import annotations

import csv
import os
import tempfile

from lotline.operators import assessment, staging
from lotline.sources.raw import (
    SUPPLEMENTAL_COLUMNS,
    read_assessment_lines,
    read_coordinate_pages,
    read_supplemental,
)
from tests.golden import ASSESSMENT_ONLY, SUPPLEMENTAL, assessment_line, write_golden_tables


def test_supplemental_csv_matches_parquet(spark):
    folder = write_golden_tables(spark)
    parquet = read_supplemental(spark, os.path.join(folder, "roll_tc2.parquet"))
    rows = [tuple(r) for r in parquet.collect()]
    # Owner spellings with a comma, doubled quotes and a backslash, made up for the test.
    rows.append(tuple({**dict(zip(SUPPLEMENTAL_COLUMNS, rows[0])), "parid": "1000109999", "lot": "9999",
                       "owner": 'SMITH, "JR" \\ CO'}[c] for c in SUPPLEMENTAL_COLUMNS))
    path = os.path.join(tempfile.mkdtemp(prefix="run-csv-", dir="/tmp"), "tc2.csv")
    with open(path, "w", newline="") as fh:
        writer = csv.writer(fh, quoting=csv.QUOTE_MINIMAL, doublequote=True)
        writer.writerow([c.upper() for c in SUPPLEMENTAL_COLUMNS])
        writer.writerows([["" if v is None else v for v in r] for r in rows])
    got = read_supplemental(spark, path, fmt="csv")
    back = {r["parid"] + (r["aptno"] or ""): r for r in got.collect()}
    assert len(back) == len(rows)
    added = [r for r in back.values() if r["parid"] == "1000109999"]
    assert [r["owner"] for r in added] == ['SMITH, "JR" \\ CO']
    staged = staging.stage_supplemental(staging.union_sources({"TC2": got}))
    assert staged.count() == len(rows)


def test_assessment_text_lines_match_parquet(spark):
    folder = tempfile.mkdtemp(prefix="run-tsv-", dir="/tmp")
    lines = [assessment_line(SUPPLEMENTAL["a"]), assessment_line(ASSESSMENT_ONLY["j"]),
             assessment_line(SUPPLEMENTAL["a"], easement="E")]
    # A field opening with a quote must not swallow the tabs after it.
    quoted = assessment_line(SUPPLEMENTAL["b"]).replace("ACME LLC", '"ACME LLC')
    lines.append(quoted)
    path = os.path.join(folder, "avroll.txt")
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    parsed = assessment.ingest_assessment(read_assessment_lines(spark, path, fmt="text"))
    rows = {r["parid"]: r for r in parsed.collect()}
    assert set(rows) == {"1000100001", "1000107501", "1000100002"}
    assert rows["1000100002"]["owner"] == '"ACME LLC'
    assert rows["1000100002"]["fmv"] == 5_000_000
    assert rows["1000107501"]["fmv"] is None and rows["1000107501"]["assessed_av"] == 0


def test_coordinate_csv_pages(spark):
    folder = tempfile.mkdtemp(prefix="run-coords-", dir="/tmp")
    for page, body in enumerate(["1000750043.00000000,40.70,-74.00\n1000750044,40.71,-74.01\n",
                                 "1000750044,40.71,-74.01\n,40.7,-74.0\n"]):
        with open(os.path.join(folder, f"page-{page}.csv"), "w") as fh:
            fh.write("bbl,latitude,longitude\n" + body)
    from lotline.operators.geocode import ingest_coordinates

    got = {r["bbl"]: (r["latitude"], r["longitude"]) for r in ingest_coordinates(read_coordinate_pages(spark, folder, fmt="csv")).collect()}
    assert got == {1000750043: (40.70, -74.00), 1000750044: (40.71, -74.01)}
