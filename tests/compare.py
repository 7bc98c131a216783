"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "roll_tc1", "roll_tc2", "avroll_lines", "coord_pages", "request_log", "search_terms", "map_boxes",
    "map_probes", "parcel_lookups", "owner_lookups",
)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int | None):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v if places is None else round(v, places)
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    if hasattr(v, "asDict"):  # a Spark struct compares like a DuckDB struct
        return tuple(sorted((k, _norm(x, places)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def row_bag(rows, places: int | None = None) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same_rows(spark_df, tables_dir: str, sql: str, places: int | None = None):
    """Same rows in any order; doubles must match exactly unless ``places`` is given."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    got_bag, exp_bag = row_bag(got, places), row_bag(expected, places)
    if got_bag != exp_bag:
        extra = list((got_bag - exp_bag).elements())[:5]
        missing = list((exp_bag - got_bag).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(expected)}\nonly in spark: {extra}\nonly in sql: {missing}"
        )
