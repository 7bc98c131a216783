"""Laws that every build must satisfy, checked on a full test table folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lotline.operators import buildings, owners
from lotline.plans.build import RollBuild


@pytest.fixture(scope="module")
def build(spark, sf001):
    return RollBuild(spark, sf001)


def test_keys_and_flags(build):
    p = build.properties
    row = p.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("parid").alias("keys"),
        F.count_if(F.col("eligible") & ~F.col("on_supplemental")).alias("eligible_off_roll"),
        F.count_if(F.col("on_supplemental") != (F.col("source_file") != "AVROLL")).alias("roll_mismatch"),
        F.count_if(F.col("geocode_pass").isNull() != F.col("latitude").isNull()).alias("pass_mismatch"),
        F.count_if(~F.col("source_file").isin("TC1", "TC2", "AVROLL")).alias("bad_source"),
    ).first()
    assert row["rows"] == row["keys"]
    assert (row["eligible_off_roll"], row["roll_mismatch"], row["pass_mismatch"], row["bad_source"]) == (0, 0, 0, 0)


def test_owner_counts_add_up(build):
    o = build.owners.agg(F.sum("property_count").alias("n"), F.count_if(F.col("property_count") < F.col("roll_count")).alias("bad1"),
                         F.count_if(F.col("roll_count") < F.col("eligible_count")).alias("bad2")).first()
    assert o["n"] == build.properties.filter(F.col("owner_norm").isNotNull()).count()
    assert (o["bad1"], o["bad2"]) == (0, 0)


def test_dots_cover_the_geocoded_rows(build):
    d = build.map_dots.agg(F.sum("eligible_count").alias("e"), F.count_if((F.col("tier") == 2) != (F.col("eligible_count") > 0)).alias("bad")).first()
    geocoded = build.properties.filter(F.col("latitude").isNotNull())
    assert d["e"] == geocoded.filter("eligible").count()
    assert d["bad"] == 0
    keys = buildings.mark_coop_parents(build.properties).withColumn("gid", buildings.building_key())
    assert keys.filter(F.col("latitude").isNotNull()).select("gid").distinct().count() == build.map_dots.count()
