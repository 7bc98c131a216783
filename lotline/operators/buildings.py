"""Buildings on the map: co-op parents, building keys, condo points and map dots.

Every step is a grouping with map-side partial aggregation (bool_or, counts,
sums and ``min`` over sort-key structs), so the largest co-op or condo is one
partial row per task before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.config import DEFAULT_RULES, RollRules
from lotline.functions.parcels import base_key, is_unit, spread_null_key, tier

DOT_COLUMNS = ("gid", "parid", "longitude", "latitude", "tier", "fmv", "member_count", "eligible_count")


def mark_coop_parents(properties: DataFrame) -> DataFrame:
    """Adds ``is_coop_parent`` and ``is_parent_of_flagged``.

    A co-op parent is a plain row with unit rows (``<parid>-U…``) on the same
    BBL; it is a parent of a flagged unit when one of them is eligible.
    Judged over all rows given.
    """
    units = properties.filter(is_unit("parid")).groupBy(
        F.col("bbl").alias("_ubbl"), base_key("parid").alias("_base")
    ).agg(F.max(F.col("eligible").cast("int")).alias("_any_flagged"))
    plain_key = F.when(~is_unit("parid"), F.col("parid"))
    keyed = properties.withColumn("_pkey", spread_null_key(plain_key, "parid"))
    joined = keyed.join(
        units, (keyed["bbl"] == units["_ubbl"]) & (keyed["_pkey"] == units["_base"]), "left"
    )
    return joined.select(
        *properties.columns,
        units["_base"].isNotNull().alias("is_coop_parent"),
        F.coalesce(units["_any_flagged"] == 1, F.lit(False)).alias("is_parent_of_flagged"),
    )


def building_key(rules: RollRules = DEFAULT_RULES):
    """The map group of a row: condo development, co-op building or single parcel.

    Needs ``is_coop_parent`` from :func:`mark_coop_parents`.
    """
    condo = F.col("condo_number").isNotNull() & (
        (F.col("lot") >= rules.condo_unit_min_lot) | F.upper(F.trim(F.col("bldg_class"))).startswith("R")
    )
    return (
        F.when(
            condo,
            F.concat_ws(":", F.lit("C"), F.col("boro").cast("string"), F.col("block").cast("string"), F.col("condo_number")),
        )
        .when(is_unit("parid") | F.col("is_coop_parent"), F.concat(F.lit("B:"), F.col("bbl").cast("string")))
        .otherwise(F.concat(F.lit("P:"), F.col("parid")))
    )


def modal_condo_point(geocoded: DataFrame) -> DataFrame:
    """Per condo development: the point most of its geocoded rows share.

    Ties go to the lowest longitude, then the lowest latitude.
    """
    rows = geocoded.filter(F.col("condo_number").isNotNull() & F.col("latitude").isNotNull())
    per_point = rows.groupBy("boro", "block", "condo_number", "longitude", "latitude").agg(
        F.count(F.lit(1)).alias("n")
    )
    best = per_point.groupBy("boro", "block", "condo_number").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), "longitude", "latitude")).alias("p")
    )
    return best.select(
        "boro", "block", "condo_number",
        F.col("p.longitude").alias("longitude"), F.col("p.latitude").alias("latitude"),
        (-F.col("p.neg_n")).alias("rows_at_point"),
    )


def snap_to_condo(geocoded: DataFrame) -> DataFrame:
    """Geocoded rows only; a row with a condo number moves to its development's point."""
    rows = geocoded.filter(F.col("latitude").isNotNull())
    modal = modal_condo_point(rows).select(
        F.col("boro").alias("_mboro"), F.col("block").alias("_mblock"), F.col("condo_number").alias("_mcondo"),
        F.col("longitude").alias("_mlng"), F.col("latitude").alias("_mlat"),
    )
    keyed = rows.withColumn("_ckey", spread_null_key("condo_number", "parid"))
    joined = keyed.join(
        modal,
        (keyed["boro"] == modal["_mboro"]) & (keyed["block"] == modal["_mblock"]) & (keyed["_ckey"] == modal["_mcondo"]),
        "left",
    )
    snapped = joined.withColumns(
        {
            "longitude": F.coalesce(F.col("_mlng"), F.col("longitude")),
            "latitude": F.coalesce(F.col("_mlat"), F.col("latitude")),
        }
    )
    return snapped.select(*rows.columns)


def build_map_dots(properties: DataFrame, rules: RollRules = DEFAULT_RULES) -> DataFrame:
    """One dot per building among geocoded rows.

    Tier is the strongest member's; value sums non-unit rows (all rows when
    that is null), so co-op values are not double-counted here; members leave
    out co-op parents and ``R0`` billing rows (at least 1). The representative
    row is, in order: a parent of a flagged unit, eligible, a co-op parent,
    then value order.
    """
    marked = mark_coop_parents(properties)
    keyed = marked.withColumn("gid", building_key(rules))
    rows = snap_to_condo(keyed)
    not_unit = ~is_unit("parid")
    member = ~F.col("is_coop_parent") & F.coalesce(F.upper(F.trim(F.col("bldg_class"))) != "R0", F.lit(True))
    rep_key = F.struct(
        (~F.col("is_parent_of_flagged")).alias("a"),
        (~F.col("eligible")).alias("b"),
        (~F.col("is_coop_parent")).alias("c"),
        F.col("fmv").isNull().alias("d"),
        (-F.col("fmv")).alias("e"),
        F.col("parid").alias("parid"),
        F.col("longitude").alias("longitude"),
        F.col("latitude").alias("latitude"),
    )
    dots = rows.groupBy("gid").agg(
        F.max(tier()).alias("tier"),
        F.sum(F.when(not_unit, F.col("fmv"))).alias("_fmv_plain"),
        F.sum("fmv").alias("_fmv_all"),
        F.count_if(member).alias("_members"),
        F.count_if("eligible").alias("eligible_count"),
        F.min(rep_key).alias("_rep"),
    )
    return dots.select(
        "gid",
        F.col("_rep.parid").alias("parid"),
        F.col("_rep.longitude").alias("longitude"),
        F.col("_rep.latitude").alias("latitude"),
        F.col("tier").cast("int"),
        F.coalesce(F.col("_fmv_plain"), F.col("_fmv_all")).cast("long").alias("fmv"),
        F.greatest(F.col("_members"), F.lit(1)).cast("int").alias("member_count"),
        F.col("eligible_count").cast("int"),
    )


def point_stacks(dots: DataFrame) -> DataFrame:
    """Dots on one exact point, ordered as a click lists them.

    Order: tier descending, value descending (null as -1), then parid.
    The window is per point; a point holds a handful of buildings.
    """
    at_point = Window.partitionBy("longitude", "latitude")
    order = at_point.orderBy(F.desc("tier"), F.coalesce(F.col("fmv"), F.lit(-1)).desc(), F.asc("parid"))
    return dots.select(
        "gid",
        F.row_number().over(order).cast("int").alias("stack_rank"),
        (F.count(F.lit(1)).over(at_point) - 1).cast("int").alias("others_here"),
    )


def dot_summary(dots: DataFrame) -> DataFrame:
    """Dots, tier-2 dots, multi-member dots and the largest member count."""
    return dots.agg(
        F.count(F.lit(1)).alias("dots"),
        F.count_if(F.col("tier") == 2).alias("tier2_dots"),
        F.count_if(F.col("member_count") > 1).alias("multi_member_dots"),
        F.max("member_count").cast("int").alias("max_members"),
    )
