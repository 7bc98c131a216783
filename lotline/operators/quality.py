"""Data-quality jobs: row-count gates, constraint reports and build profiles.

All reports are aggregations over the build's tables; several dimensions are
computed in one pass by exploding each row into one (dimension, value) pair
per dimension and grouping once, with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.config import BOROUGHS, DEFAULT_RULES, RollRules
from lotline.functions.parcels import is_unit, tier


# A file without rows has a line in the row-count report too.
SUPPLEMENTAL_FILES = ("TC1", "TC2")


def _boro_short_name(boro):
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for code, _display, short, _slug in BOROUGHS:
        expr = expr.when(boro == code, F.lit(short))
    return expr.otherwise(boro.cast("string"))


def reconcile_counts(
    raw_supplemental: DataFrame,
    staged: DataFrame,
    assessment_counts: DataFrame,
    assessment: DataFrame,
    pages: DataFrame,
    coords: DataFrame,
    rules: RollRules = DEFAULT_RULES,
) -> DataFrame:
    """Per source: source, dropped, loaded and lost rows, and whether the loss is acceptable.

    Supplemental files may lose at most ``max_loss_share`` of their rows, the
    assessment roll none beyond its easement lines; coordinates only warn.
    """
    src = raw_supplemental.groupBy(F.col("source_file").alias("source")).agg(F.count(F.lit(1)).alias("source_rows"))
    loaded = staged.groupBy(F.col("source_file").alias("source")).agg(F.count(F.lit(1)).alias("loaded_rows"))
    files = F.explode(F.array(*[F.lit(f) for f in SUPPLEMENTAL_FILES]))
    supp = raw_supplemental.sparkSession.range(1).select(files.alias("source")).join(src, "source", "left").join(loaded, "source", "left").select(
        "source",
        F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.lit(0).cast("long").alias("dropped_rows"),
        F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows"),
    )
    av = assessment_counts.crossJoin(assessment.agg(F.count(F.lit(1)).alias("loaded_rows"))).select(
        F.lit("AVROLL").alias("source"),
        F.col("total_lines").alias("source_rows"),
        F.col("easement_lines").alias("dropped_rows"),
        "loaded_rows",
    )
    page_rows = pages.agg(F.count(F.lit(1)).alias("source_rows"))
    coord_rows = coords.agg(F.count(F.lit(1)).alias("loaded_rows"))
    co = page_rows.crossJoin(coord_rows).select(
        F.lit("COORDS").alias("source"),
        "source_rows",
        (F.col("source_rows") - F.col("loaded_rows")).alias("dropped_rows"),
        "loaded_rows",
    )
    rows = supp.unionByName(av).unionByName(co)
    lost = F.col("source_rows") - F.col("dropped_rows") - F.col("loaded_rows")
    limit_ok = (
        F.when(F.col("source") == "AVROLL", F.col("lost_rows") == 0)
        .when(F.col("source") == "COORDS", F.lit(True))
        .otherwise(F.col("lost_rows") <= F.col("source_rows") * F.lit(rules.max_loss_share))
    )
    return rows.withColumn("lost_rows", lost).withColumn("ok", limit_ok).select(
        "source",
        F.col("source_rows").cast("long"),
        F.col("dropped_rows").cast("long"),
        F.col("loaded_rows").cast("long"),
        F.col("lost_rows").cast("long"),
        "ok",
    )


REQUIRED_PROPERTY_COLUMNS = (
    "parid", "bbl", "boro", "block", "lot", "tax_year", "tax_class", "address", "source_file",
    "eligible", "on_supplemental",
)


def _duplicates(df: DataFrame, table: str, key: str) -> DataFrame:
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return per_key.agg(F.sum("n").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), F.lit("duplicate").alias("problem"),
        F.col("violations").cast("long"),
    )


def _nulls(df: DataFrame, table: str, columns) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("violations")) for c in columns])).alias("x")
    )
    return stacked.select(
        F.lit(table).alias("table_name"), "x.column_name", F.lit("null").alias("problem"),
        F.col("x.violations").cast("long").alias("violations"),
    )


def check_constraints(properties: DataFrame, assessment: DataFrame) -> DataFrame:
    """Every key repeat and required null the published constraints would reject.

    One row per violated rule; no row means clean.
    """
    report = (
        _duplicates(properties, "properties", "parid")
        .unionByName(_nulls(properties, "properties", REQUIRED_PROPERTY_COLUMNS))
        .unionByName(_duplicates(assessment, "assessment", "parid"))
    )
    return report.filter(F.col("violations") > 0)


def load_profile(staged: DataFrame) -> DataFrame:
    """Staged supplemental rows profiled overall, by source file and by borough."""
    dims = F.explode(
        F.array(
            F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value")),
            F.struct(F.lit("source").alias("dimension"), F.col("source_file").alias("value")),
            F.struct(F.lit("boro").alias("dimension"), F.col("boro").cast("string").alias("value")),
        )
    )
    rows = staged.select(dims.alias("d"), "owner_norm", "fmv", "address", "lot", "eligible")
    return rows.groupBy(F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("owner_norm").isNull()).alias("null_owner"),
        F.count_if(F.col("fmv").isNull()).alias("null_fmv"),
        F.count_if(F.col("address") == "").alias("empty_address"),
        F.count_if(F.col("lot") >= 1001).alias("condo_lots"),
        F.count_if("eligible").alias("eligible_rows"),
    )


def overlap_report(staged: DataFrame, assessment: DataFrame) -> DataFrame:
    """How the supplemental roll and the assessment roll overlap, from one key join."""
    s = staged.select(F.col("parid").alias("_s"))
    a = assessment.select(F.col("parid").alias("_a"))
    j = s.join(a, s["_s"] == a["_a"], "full_outer")
    in_s, in_a = F.col("_s").isNotNull(), F.col("_a").isNotNull()
    return j.agg(
        F.count_if(in_a).alias("assessment_parcels"),
        F.count_if(in_s).alias("supplemental_rows"),
        F.count_if(in_s & in_a).alias("matched"),
        F.count_if(in_s & ~in_a).alias("missing"),
        F.count_if(in_s & ~in_a & is_unit("_s")).alias("missing_units"),
        F.count_if(in_s & ~in_a & ~is_unit("_s")).alias("missing_other"),
        F.count_if(in_a & ~in_s).alias("new_parcels"),
    )


def exemption_coverage(merged: DataFrame, rules: RollRules = DEFAULT_RULES) -> DataFrame:
    """Merged parcels by how far the assessment roll exempts them."""
    av, ex = F.col("assessed_av"), F.col("exempt_av")
    full = (av > 0) & (ex * 100 >= av * rules.exempt_share_pct)
    return merged.agg(
        F.count_if(av.isNull()).alias("no_match"),
        F.count_if(av == 0).alias("zero_assessed"),
        F.count_if((av > 0) & (ex == 0)).alias("no_exemption"),
        F.count_if((av > 0) & (ex > 0) & (ex * 100 < av * rules.exempt_share_pct)).alias("partial_exemption"),
        F.count_if(full).alias("fully_exempt"),
    )


def merge_summary(merged: DataFrame, k: int = 10) -> DataFrame:
    """The merge in one long report: tiers, rows added, sources, boroughs, top eligible.

    Columns: section, item, rank (top eligible only), row_count,
    supplemental_rows, fmv.
    """
    dims = F.explode(
        F.array(
            F.struct(F.lit("tier").alias("section"), tier().cast("string").alias("item")),
            F.struct(F.lit("added").alias("section"), F.when(~F.col("on_supplemental"), F.lit("AVROLL")).alias("item")),
            F.struct(F.lit("source").alias("section"), F.col("source_file").alias("item")),
            F.struct(F.lit("boro").alias("section"), F.col("boro").cast("string").alias("item")),
        )
    )
    rows = merged.select(dims.alias("d"), "on_supplemental", "fmv").filter(F.col("d.item").isNotNull())
    counts = rows.groupBy(F.col("d.section").alias("section"), F.col("d.item").alias("item")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if("on_supplemental").alias("supplemental_rows"),
        F.coalesce(F.sum("fmv"), F.lit(0)).cast("long").alias("fmv"),
    ).withColumn("rank", F.lit(None).cast("int"))
    order = [F.col("fmv").desc_nulls_last(), F.col("parid").asc()]
    top = (
        merged.filter(F.col("eligible"))
        .orderBy(*order)
        .limit(k)
        .select(
            F.lit("top_eligible").alias("section"),
            F.col("parid").alias("item"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            F.lit(1).cast("long").alias("row_count"),
            F.lit(1).cast("long").alias("supplemental_rows"),
            F.col("fmv").cast("long").alias("fmv"),
        )
    )
    return counts.select("section", "item", "rank", "row_count", "supplemental_rows", "fmv").unionByName(top)


def geocode_progress(geocoded: DataFrame) -> DataFrame:
    """Matched and cumulative rows after each of the five passes (all five present)."""
    spark = geocoded.sparkSession
    passes = spark.range(1, 6).select(F.col("id").cast("int").alias("geocode_pass"))
    per_pass = geocoded.groupBy("geocode_pass").agg(F.count(F.lit(1)).alias("matched"))
    total = geocoded.agg(F.count(F.lit(1)).alias("total_rows"))
    rows = passes.join(per_pass, "geocode_pass", "left").crossJoin(total)
    running = Window.orderBy("geocode_pass").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Five rows only: the unpartitioned running sum is over a fixed, tiny table.
    return rows.select(
        "geocode_pass",
        F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
        F.sum(F.coalesce("matched", F.lit(0))).over(running).cast("long").alias("cumulative"),
        F.col("total_rows").cast("long"),
    )


def _pct(num, den):
    """100 * num / den to 2 places, halves away from zero, in exact integer arithmetic."""
    n = num.cast("long") * 20000 + den
    d = den.cast("long") * 2
    hundredths = ((n - F.pmod(n, d)) / d).cast("long")
    return F.when(den > 0, (hundredths.cast("decimal(20,0)") / 100).cast("decimal(5,2)"))


def geocode_coverage(properties: DataFrame, rules: RollRules = DEFAULT_RULES) -> DataFrame:
    """Coverage of points, overall and on the supplemental roll, per borough and in total."""
    rows = properties.select(_boro_short_name(F.col("boro")).alias("borough"), "latitude", "on_supplemental")
    per_boro = rows.groupBy("borough").agg(
        F.count(F.lit(1)).alias("properties"),
        F.count_if(F.col("latitude").isNotNull()).alias("with_coords"),
        F.count_if("on_supplemental").alias("supp"),
        F.count_if(F.col("on_supplemental") & F.col("latitude").isNotNull()).alias("_supp_coords"),
    )
    # The total has a row even where no borough has one.
    total = per_boro.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in per_boro.columns[1:]])
    agg = per_boro.unionByName(total.withColumn("borough", F.lit("ALL")))
    return agg.select(
        "borough",
        "properties",
        "with_coords",
        _pct(F.col("with_coords"), F.col("properties")).alias("pct"),
        "supp",
        _pct(F.col("_supp_coords"), F.col("supp")).alias("supp_pct"),
        (_pct(F.col("with_coords"), F.col("properties")) < F.lit(rules.coverage_target_pct)).alias("below_target"),
    )


def ungeocoded_classes(properties: DataFrame, k: int = DEFAULT_RULES.ungeocoded_classes) -> DataFrame:
    """Building classes with the most rows lacking a point; null shown as ``(none)``."""
    per_class = (
        properties.filter(F.col("latitude").isNull())
        .groupBy(F.coalesce(F.col("bldg_class"), F.lit("(none)")).alias("bldg_class"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    order = [F.desc("row_count"), F.asc("bldg_class")]
    return per_class.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "bldg_class", "row_count"
    )


def build_summary(properties: DataFrame, owners: DataFrame, k: int = 10) -> DataFrame:
    """Build totals and the top owners by each count, as one long report.

    Columns: section, rank, item, value. Totals have a null rank and item;
    top-owner sections rank owners by property, roll or eligible count, ties
    by owner key.
    """
    p = properties.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(tier() == 0).alias("tier0"),
        F.count_if(tier() == 1).alias("tier1"),
        F.count_if(tier() == 2).alias("tier2"),
        F.count_if(F.col("latitude").isNotNull()).alias("with_coords"),
        F.coalesce(F.sum("fmv"), F.lit(0)).alias("total_fmv"),
    )
    o = owners.agg(
        F.count(F.lit(1)).alias("owners"),
        F.count_if(F.col("property_count") > 1).alias("multi_owners"),
        F.count_if(F.col("roll_count") > 1).alias("multi_on_roll"),
    )
    names = ["rows", "tier0", "tier1", "tier2", "with_coords", "total_fmv", "owners", "multi_owners", "multi_on_roll"]
    totals = p.crossJoin(o).select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("item"), F.col(n).cast("long").alias("value")) for n in names])
        ).alias("t")
    ).select(
        F.lit("totals").alias("section"), F.lit(None).cast("int").alias("rank"), "t.item", "t.value"
    )
    parts = [totals]
    for count_col in ("property_count", "roll_count", "eligible_count"):
        order = [F.desc(count_col), F.asc("owner_norm")]
        parts.append(
            owners.orderBy(*order).limit(k).select(
                F.lit(f"top_by_{count_col}").alias("section"),
                F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                F.col("owner_norm").alias("item"),
                F.col(count_col).cast("long").alias("value"),
            )
        )
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out
