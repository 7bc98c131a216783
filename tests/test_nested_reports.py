"""Nested reports carry exactly the rows of the flat jobs they are built from."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from lotline.operators import  owners
from lotline.plans import jobs
from tests.golden import KEYS, write_golden_tables


def test_documents_of_a_hand_worked_roll(spark):
    """A co-op unit, a condo unit, a parcel alone on its lot, and an owner of several parcels."""
    tables = write_golden_tables(spark)
    found = {(r["kind"], r["key"]): json.loads(r["document"]) for r in jobs.export_documents(spark, tables).collect()}
    unit = found["parcel", KEYS["g"]]
    building = unit["building"]
    assert (building["building_record"]["parid"], building["is_building_record"]) == (KEYS["f"], False)
    assert (building["record_unit_count"], building["unit_count"], building["truncated"]) == (2, 2, False)
    assert [u["parid"] for u in building["units"]] == [KEYS["h"], KEYS["g"]]
    assert [h["other_parid"] for h in unit["other_holdings"]] == [KEYS["f"], KEYS["h"]]
    assert unit["owner_summary"]["property_count"] == 3
    condo = found["parcel", KEYS["e"]]
    assert condo["owner_summary"] is None and condo["other_holdings"] == []
    assert condo["building"]["building_record"] is None
    assert [u["parid"] for u in condo["building"]["units"]] == [KEYS["d"], KEYS["e"]]
    assert found["parcel", KEYS["a"]]["building"] is None and found["parcel", KEYS["a"]]["parcel"]["eligible"]
    acme = found["owner", "ACME LLC"]
    assert [p["parid"] for p in acme["properties"]] == [KEYS["c"], KEYS["a"], KEYS["b"], KEYS["k"]]
    assert (acme["mean_fmv"], acme["truncated"]) == (4_500_025, False)
    assert found["boro", "1"]["all_count"] == 10 and found["boro", "1"]["top_owners"] and ("zip", "10001") in found
    assert found["site", ""]


def test_an_owner_of_half_the_roll_does_not_fill_one_task(spark):
    rows = spark.range(40_000).repartition(8).select(
        F.col("id").cast("string").alias("parid"), F.when(F.col("id") % 2 == 0, "CITY").otherwise(F.concat(F.lit("O"), F.col("id").cast("string"))).alias("owner_norm"),
        F.lit("x").alias("owner"),
    )
    held = rows.groupBy("owner_norm").agg(F.count("*").cast("int").alias("property_count")).withColumn("display_name", F.lower("owner_norm"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = owners.with_owner(rows, held).withColumn("task", F.spark_partition_id())
        tasks = sorted(r["count"] for r in found.groupBy("task").count().collect())
        assert found.filter("owner_display = 'city' AND property_count = 20000").count() == 20_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(tasks) == 40_000 and tasks[-1] <= 2 * tasks[len(tasks) // 2]
