"""A hand-worked golden roll: eleven parcels whose every result is known.

All names, streets and numbers are made up for the tests. Rows a-i are on the
supplemental roll (and, except the co-op units g and h, on the assessment
roll); j and k are on the assessment roll only. One easement copy of row a
must be dropped.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from lotline.sources.raw import SUPPLEMENTAL_COLUMNS

# key: (parid, rectype, tax_class, bldg_class, owner, house, street, apt, condo, fmv, assessed, exempt, zip)
SUPPLEMENTAL = {
    "a": ("1000100001", "1", "1", "A1", "Acme llc.", "10", "OAK ST", "", "", "5000001", 100, 0, "10001"),
    "b": ("1000100002", "1", "1", "B1", "ACME LLC", "12", "OAK ST", "", "", "5000000", 100, 0, "10001"),
    "c": ("1000100003", "1", "1", "S2", "ACME LLC", "14", "OAK ST", "", "", "8000000", 100, 0, "10001"),
    "d": ("1000101001", "1", "2", "R4", "BETA TRUST", "20", "OAK ST", "1A", "7", "1000000", 100, 100, "10001"),
    "e": ("1000101002", "1", "2", "R4", "N/A", "20", "OAK ST", "1B", "7", "999999", 100, 95, "10001"),
    "f": ("1000100050", "1", "2", "D4", "GAMMA CORP", "30", "OAK ST", "RES", "", "3000000", 100, 0, "10001"),
    "g": ("1000100050", "U", "2", "D4", "GAMMA CORP", "30", "OAK ST", "2A", "", "1000000", None, None, "10001"),
    "h": ("1000100050", "U", "2", "D4", "GAMMA CORP", "30", "OAK ST", "10A", "", "2000000", None, None, "10001"),
    "i": ("2022600001", "1", "1", "A1", "DELTA MISSION", "1", "ELM ST", "", "", "6000000", 100, 100, "10001"),
}
ASSESSMENT_ONLY = {
    "j": ("1000107501", "", "2", "R0", "UNKNOWN", "20", "OAK ST", "", "7", "+00000000000", 0, 0, "10001"),
    "k": ("1000100070", "", "4", "Z9", "ACME LLC", "", "OAK ST", "", "", "100", 100, 0, "0"),
}
COORDINATES = {
    "1000100001": ("40.70", "-74.00"),
    "1000100002": ("40.72", "-74.02"),
    "1000100050": ("40.74", "-74.04"),
    "1000107501": ("40.76", "-74.06"),
}
TC1_ROWS = ("a", "b", "c", "i")


def _parts(parid: str):
    return parid[0], parid[1:6], parid[6:10]


def _supplemental_row(key: str) -> tuple:
    parid, rectype, tc, bc, owner, house, street, apt, condo, fmv, _av, _ex, zip_code = SUPPLEMENTAL[key]
    boro, block, lot = _parts(parid)
    values = {
        "parid": parid, "boro": boro, "block": str(int(block)), "lot": str(int(lot)), "taxyr": "2027",
        "rectype": rectype, "tax_class": tc, "bldg_class": bc, "owner": owner, "housenum_lo": house,
        "housenum_hi": house, "street_name": street, "aptno": apt, "zip_code": zip_code, "cityname": "CITY",
        "coop_bldg_num": "", "coop_bldg_suffix": "", "coop_num": "", "condo_number": condo, "fmv": fmv,
    }
    return tuple(values[c] for c in SUPPLEMENTAL_COLUMNS)


def _amount(v) -> str:
    return "" if v is None else f"+{int(v):011d}"


def assessment_line(row: tuple, easement: str = "") -> str:
    parid, _rectype, tc, bc, owner, house, street, apt, condo, fmv, av, ex, zip_code = row
    boro, block, lot = _parts(parid)
    fields = [""] * 140
    fmv_text = fmv if fmv.startswith("+") else _amount(int(fmv))
    for n, value in {
        1: parid.ljust(15), 2: boro, 3: block, 4: lot, 5: easement, 8: "2027", 45: tc.ljust(2), 47: fmv_text,
        49: _amount(av), 50: _amount(ex), 72: bc, 73: owner.ljust(21), 75: house.ljust(12), 76: house.ljust(12),
        77: street.ljust(32), 78: zip_code, 101: apt, 110: condo,
    }.items():
        fields[n - 1] = value
    return "\t".join(fields)


def write_golden_tables(spark: SparkSession, extra_supplemental: list[tuple] | None = None) -> str:
    """Write the golden raw tables into a fresh folder and return its path."""
    folder = tempfile.mkdtemp(prefix="run-golden-", dir="/tmp")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in SUPPLEMENTAL_COLUMNS])
    tc1 = [_supplemental_row(k) for k in TC1_ROWS]
    tc2 = [_supplemental_row(k) for k in SUPPLEMENTAL if k not in TC1_ROWS] + list(extra_supplemental or [])
    spark.createDataFrame(tc1, schema).coalesce(1).write.parquet(os.path.join(folder, "roll_tc1.parquet"))
    spark.createDataFrame(tc2, schema).coalesce(1).write.parquet(os.path.join(folder, "roll_tc2.parquet"))
    lines = [assessment_line(SUPPLEMENTAL[k]) for k in SUPPLEMENTAL if k not in ("g", "h")]
    lines += [assessment_line(row) for row in ASSESSMENT_ONLY.values()]
    lines.append(assessment_line(SUPPLEMENTAL["a"], easement="E"))
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.parquet(
        os.path.join(folder, "avroll_lines.parquet")
    )
    coords = [(1, f"{bbl}.00000000", lat, lng) for bbl, (lat, lng) in COORDINATES.items()]
    coords.append((2, "1000100050", "40.74", "-74.04"))  # page overlap repeats a row
    coords.append((2, "", "40.7", "-74.0"))  # blank BBL
    coords.append((2, "1000100003", "0", "0"))  # point outside the city
    spark.createDataFrame(coords, "page_no int, bbl string, latitude string, longitude string").coalesce(1).write.parquet(
        os.path.join(folder, "coord_pages.parquet")
    )
    return folder


KEYS = {
    "a": "1000100001", "b": "1000100002", "c": "1000100003", "d": "1000101001", "e": "1000101002",
    "f": "1000100050", "g": "1000100050-U0002", "h": "1000100050-U0001", "i": "2022600001",
    "j": "1000107501", "k": "1000100070",
}
