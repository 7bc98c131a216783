"""Coordinates: cleaning, block rollups and the five-pass geocoding cascade.

Each pass is an equi-join against a table with one row per key (parcel BBL,
condo development or tax block), so a large co-op or condo only repeats one
lookup row. The passes run as three left joins and one ``coalesce``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.config import DEFAULT_RULES, RollRules
from lotline.functions.parcels import bbl_parts, in_lot_range, spread_null_key

# Coordinates are summed as whole multiples of 1e-10 degree.
COORD_SCALE = 1e10


def clean_coordinates(pages: DataFrame, rules: RollRules = DEFAULT_RULES) -> DataFrame:
    """Parsed, in-bounds coordinate rows (one per input row that survives).

    The BBL is read as a decimal number and cut to a whole number, so
    ``1000750043.00000000`` and ``1000750043`` agree. Blank or unparsable
    values and points outside the city bounds are dropped.
    """
    bbl_txt = F.nullif(F.trim(F.col("bbl")), F.lit(""))
    lat_txt = F.nullif(F.trim(F.col("latitude")), F.lit(""))
    lng_txt = F.nullif(F.trim(F.col("longitude")), F.lit(""))
    parsed = pages.select(
        bbl_txt.try_cast("decimal(38,18)").try_cast("long").alias("bbl"),
        lat_txt.try_cast("double").alias("latitude"),
        lng_txt.try_cast("double").alias("longitude"),
    )
    lat_lo, lat_hi = rules.clean_lat
    lng_lo, lng_hi = rules.clean_lng
    return parsed.filter(
        F.col("bbl").isNotNull()
        & F.col("latitude").between(lat_lo, lat_hi)
        & F.col("longitude").between(lng_lo, lng_hi)
    )


def dedupe_coordinates(clean: DataFrame) -> DataFrame:
    """One point per BBL: the lowest latitude, then the lowest longitude."""
    best = clean.groupBy("bbl").agg(F.min(F.struct("latitude", "longitude")).alias("p"))
    return best.select("bbl", F.col("p.latitude").alias("latitude"), F.col("p.longitude").alias("longitude"))


def ingest_coordinates(pages: DataFrame, rules: RollRules = DEFAULT_RULES) -> DataFrame:
    """Cleaned coordinates with one valid point per parcel BBL."""
    return dedupe_coordinates(clean_coordinates(pages, rules))


def _exact_mean(c: str):
    """Mean of a coordinate: an exact integer sum in 1e-10 degree units, divided once.

    The sum does not depend on row order or partitioning, and the two
    divisions are plain IEEE operations, so any engine gets the same bits.
    """
    units = F.round(F.col(c) * F.lit(COORD_SCALE)).cast("long")
    return F.sum(units).cast("double") / F.count(F.col(c)).cast("double") / F.lit(COORD_SCALE)


def block_centroids(coords: DataFrame, rules: RollRules = DEFAULT_RULES) -> DataFrame:
    """Per tax block: mean point, lowest billing-lot BBL with a point, and its point."""
    boro, block, lot = bbl_parts("bbl")
    parts = coords.select("bbl", "latitude", "longitude", boro.alias("boro"), block.alias("block"), lot.alias("lot"))
    billing = F.when(in_lot_range("lot", rules.billing_lots), F.struct("bbl", "latitude", "longitude"))
    agg = parts.groupBy("boro", "block").agg(
        _exact_mean("latitude").alias("latitude"),
        _exact_mean("longitude").alias("longitude"),
        F.min(billing).alias("_billing"),
        F.count(F.lit(1)).alias("points"),
    )
    return agg.select(
        "boro", "block", "latitude", "longitude",
        F.col("_billing.bbl").alias("billing_bbl"),
        F.col("_billing.latitude").alias("billing_latitude"),
        F.col("_billing.longitude").alias("billing_longitude"),
        "points",
    )


def condo_billing_points(parcels: DataFrame, coords: DataFrame, rules: RollRules = DEFAULT_RULES) -> DataFrame:
    """Per condo development: the point of its lowest billing-lot BBL that has one."""
    billing = parcels.filter(
        in_lot_range("lot", rules.billing_lots) & F.col("condo_number").isNotNull()
    ).select("boro", "block", "condo_number", "bbl")
    with_point = billing.join(coords, "bbl", "inner")
    best = with_point.groupBy("boro", "block", "condo_number").agg(
        F.min(F.struct("bbl", "latitude", "longitude")).alias("p")
    )
    return best.select(
        "boro", "block", "condo_number",
        F.col("p.latitude").alias("latitude"), F.col("p.longitude").alias("longitude"),
    )


def geocode(parcels: DataFrame, coords: DataFrame, rules: RollRules = DEFAULT_RULES) -> DataFrame:
    """Give each parcel a point by the first of five passes that yields one.

    1 its own BBL; 2 (condo number) its development's lowest billing lot with
    a point; 3 (condo-unit lot) the block's lowest billing BBL with a point;
    4 (condo-unit lot) and 5 (any other row) the block centroid. Adds
    ``latitude``, ``longitude`` and ``geocode_pass`` (null when none matched).
    """
    base = parcels.drop("latitude", "longitude")
    own = coords.select("bbl", F.struct("latitude", "longitude").alias("_p1"))
    dev = condo_billing_points(base, coords, rules).select(
        F.col("boro").alias("_dboro"), F.col("block").alias("_dblock"), F.col("condo_number").alias("_dev"),
        F.struct("latitude", "longitude").alias("_p2"),
    )
    blocks = block_centroids(coords, rules)
    blk = blocks.select(
        F.col("boro").cast("smallint").alias("_bboro"), F.col("block").alias("_bblock"),
        F.when(F.col("billing_bbl").isNotNull(), F.struct(
            F.col("billing_latitude").alias("latitude"), F.col("billing_longitude").alias("longitude")
        )).alias("_p3"),
        F.struct("latitude", "longitude").alias("_p45"),
    )
    step = base.join(own, "bbl", "left")
    step = step.withColumn("_dev_key", spread_null_key("condo_number", "parid"))
    step = step.join(
        dev,
        (step["boro"] == dev["_dboro"]) & (step["block"] == dev["_dblock"]) & (step["_dev_key"] == dev["_dev"]),
        "left",
    )
    step = step.join(blk, (step["boro"] == blk["_bboro"]) & (step["block"] == blk["_bblock"]), "left")
    condo_lot = F.col("lot") >= rules.condo_unit_min_lot
    p3 = F.when(condo_lot, F.col("_p3"))
    point = F.coalesce(F.col("_p1"), F.col("_p2"), p3, F.col("_p45"))
    pass_no = (
        F.when(F.col("_p1").isNotNull(), 1)
        .when(F.col("_p2").isNotNull(), 2)
        .when(p3.isNotNull(), 3)
        .when(F.col("_p45").isNotNull() & condo_lot, 4)
        .when(F.col("_p45").isNotNull(), 5)
    )
    out = step.withColumns(
        {"latitude": point["latitude"], "longitude": point["longitude"], "geocode_pass": pass_no.cast("int")}
    )
    cols = [c for c in parcels.columns] + ["geocode_pass"]
    return out.select(*cols)
