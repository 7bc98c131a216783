"""The full assessment roll: ingest, attach values, add missing parcels, finalise flags.

The merge is one full outer join on ``parid``: matched and supplemental-only
rows keep their supplemental columns and take the assessed values; the
assessment-only rows become new ``AVROLL`` parcels. Incentive developments are
a small per-development aggregate that is joined back to the candidate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.config import DEFAULT_RULES, RollRules
from lotline.functions.parcels import guard_unique, spread_null_key
from lotline.functions.text import blank_to_null, display_address, key_or_null, owner_text
from lotline.functions.text import strict_number as parse_number
from lotline.operators.staging import DECISION_COLUMNS, PROPERTY_COLUMNS

# 1-based field numbers of the kept assessment columns (and the easement code).
ASSESSMENT_FIELDS = {
    "parid": 1, "boro": 2, "block": 3, "lot": 4, "easement": 5, "taxyr": 8, "tax_class": 45,
    "fmv": 47, "assessed_av": 49, "exempt_av": 50, "bldg_class": 72, "owner": 73,
    "housenum_lo": 75, "housenum_hi": 76, "street_name": 77, "zip_code": 78, "aptno": 101,
    "condo_number": 110,
}

ASSESSMENT_COLUMNS = (
    "parid", "bbl", "boro", "block", "lot", "tax_year", "tax_class", "bldg_class", "owner",
    "housenum_lo", "housenum_hi", "street_name", "zip_code", "aptno", "condo_number", "fmv",
    "assessed_av", "exempt_av",
)


def _trim_space_tab(c):
    return F.btrim(c, F.lit(" \t"))


def split_assessment_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Split raw tab-separated lines into the kept fields, trimmed of spaces and tabs, and the ``line`` if asked for.

    Each line is split once into an array column; the optimizer keeps that
    projection separate because the array is read many times.
    """
    split = lines.select("line", F.split(F.col("line"), "\t", -1).alias("_f"))
    return split.select(
        *(["line"] if keep_line else []),
        *[_trim_space_tab(F.get(F.col("_f"), n - 1)).alias(name) for name, n in ASSESSMENT_FIELDS.items()]
    )


def is_easement() -> "F.Column":
    return F.coalesce(F.col("easement"), F.lit("")) != ""


def drop_easements(fields: DataFrame) -> DataFrame:
    """Keep normal parcels: rows whose easement code (field 5) is blank."""
    return fields.filter(~is_easement())


def type_assessment(fields: DataFrame, strict: bool = True) -> DataFrame:
    """Typed assessment parcels: numbers parsed, blanks as null, zero value as null."""

    def strict_number(c, dtype, label, required=False):
        return parse_number(c, dtype, label, strict, required)

    fmv_digits = F.regexp_replace(F.coalesce(F.col("fmv"), F.lit("")), "^\\+?0*", "")
    return fields.select(
        F.col("parid"),
        strict_number("parid", "long", "parcel id", required=True).alias("bbl"),
        strict_number("boro", "smallint", "borough", required=True).alias("boro"),
        strict_number("block", "int", "block", required=True).alias("block"),
        strict_number("lot", "int", "lot", required=True).alias("lot"),
        strict_number("taxyr", "smallint", "tax year", required=True).alias("tax_year"),
        F.coalesce(F.col("tax_class"), F.lit("")).alias("tax_class"),
        blank_to_null("bldg_class").alias("bldg_class"),
        blank_to_null("owner").alias("owner"),
        blank_to_null("housenum_lo").alias("housenum_lo"),
        blank_to_null("housenum_hi").alias("housenum_hi"),
        blank_to_null("street_name").alias("street_name"),
        blank_to_null("zip_code").alias("zip_code"),
        blank_to_null("aptno").alias("aptno"),
        blank_to_null("condo_number").alias("condo_number"),
        strict_number(fmv_digits, "long", "market value").alias("fmv"),
        strict_number("assessed_av", "long", "assessed value").alias("assessed_av"),
        strict_number("exempt_av", "long", "exempt value").alias("exempt_av"),
    )


def ingest_assessment(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Typed normal parcels of the assessment roll (easement lines dropped).

    A parcel id repeated among kept lines fails the job.
    """
    typed = type_assessment(drop_easements(split_assessment_lines(lines)), strict)
    return guard_unique(typed, "parid", "parcel id on the assessment roll") if strict else typed


def assessment_line_counts(lines: DataFrame) -> DataFrame:
    """One row: total, easement and kept line counts, in one pass."""
    fields = split_assessment_lines(lines)
    return fields.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(is_easement()).alias("easement_lines"),
        F.count_if(~is_easement()).alias("kept_lines"),
    )


def as_new_parcels(assessment: DataFrame) -> DataFrame:
    """Assessment parcels in the published layout, tagged ``AVROLL``, both flags false."""
    assessment = assessment.withColumn("_owner_text", owner_text("owner"))
    return assessment.select(
        "parid", "bbl", "boro", "block", "lot", "tax_year", "tax_class", "bldg_class", "owner",
        key_or_null("_owner_text").alias("owner_norm"),
        "housenum_lo", "housenum_hi", "street_name", "aptno", "zip_code",
        F.lit(None).cast("string").alias("city_name"),
        F.lit(None).cast("string").alias("coop_num"),
        "condo_number", "fmv",
        display_address("housenum_lo", "street_name", "aptno").alias("address"),
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"),
        F.lit("AVROLL").alias("source_file"),
        "assessed_av", "exempt_av",
        F.lit(False).alias("eligible"),
        F.lit(False).alias("on_supplemental"),
        F.array().cast("array<string>").alias("criteria"),
        F.lit(False).alias("is_coop_parent"),
        F.lit(False).alias("is_spared"),
    )


def new_parcels(staged: DataFrame, assessment: DataFrame) -> DataFrame:
    """Assessment parcels whose parid is absent from the staged rows."""
    return as_new_parcels(assessment.join(staged.select("parid"), "parid", "left_anti")).select(*PROPERTY_COLUMNS)


def attach_assessments(staged: DataFrame, assessment: DataFrame) -> DataFrame:
    """Staged rows with assessed and exempt values copied by exact parid."""
    values = assessment.select("parid", F.col("assessed_av").alias("_av"), F.col("exempt_av").alias("_ex"))
    return (
        staged.join(values, "parid", "left")
        .withColumn("assessed_av", F.col("_av"))
        .withColumn("exempt_av", F.col("_ex"))
        .select(*staged.columns)
    )


def merge_rolls(staged: DataFrame, assessment: DataFrame) -> DataFrame:
    """Staged rows with assessed values attached, plus new assessment parcels.

    One full outer join on parid. Existing rows keep every column except the
    two assessed values (an ``AVROLL`` row stays one), so merging again into
    the output adds and changes nothing. Eligibility is not finalised here.
    """
    columns = PROPERTY_COLUMNS + DECISION_COLUMNS
    left = staged.select(*columns).withColumn("_left", F.lit(True))
    right = as_new_parcels(assessment).select(*[F.col(c).alias(f"_a_{c}") for c in columns])
    joined = left.join(right, left["parid"] == right["_a_parid"], "full_outer")
    matched_left = F.col("_left").isNotNull()
    out = []
    for c in columns:
        if c in ("assessed_av", "exempt_av"):
            # A match takes the assessment's values; other rows keep their own.
            out.append(F.when(F.col("_a_parid").isNotNull(), F.col(f"_a_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(matched_left, F.col(c)).otherwise(F.col(f"_a_{c}")).alias(c))
    return joined.select(*out)


def fully_exempt(rules: RollRules = DEFAULT_RULES):
    """Exemption covers at least 95% of a positive assessed value (exact integers)."""
    av, ex = F.col("assessed_av"), F.col("exempt_av")
    return F.coalesce((av > 0) & (ex * 100 >= av * rules.exempt_share_pct), F.lit(False))


def incentive_developments(merged: DataFrame, rules: RollRules = DEFAULT_RULES) -> DataFrame:
    """Condo developments (more than one unit) with at least 90% of units fully exempt."""
    units = merged.filter(
        F.col("on_supplemental") & (F.col("lot") >= rules.condo_unit_min_lot) & F.col("condo_number").isNotNull()
    )
    dev = units.groupBy("boro", "block", "condo_number").agg(
        F.count(F.lit(1)).alias("units"), F.count_if(fully_exempt(rules)).alias("exempt_units")
    )
    return dev.filter(
        (F.col("units") > 1) & (F.col("exempt_units") * 10 >= F.col("units") * rules.incentive_share_tenths)
    )


def finalize_eligibility(merged: DataFrame, rules: RollRules = DEFAULT_RULES) -> DataFrame:
    """Clear ``eligible`` on fully exempt parcels outside incentive developments.

    Only fully exempt condo-lot rows can be spared, so only they are looked
    up; every other row's key is spread so the join stays balanced. ``is_spared``
    tells which rows their development spared.
    """
    devs = incentive_developments(merged, rules).select(
        F.col("boro").alias("_dev_boro"), F.col("block").alias("_dev_block"),
        F.col("condo_number").alias("_dev_condo"), F.lit(True).alias("_incentive"),
    )
    candidate = fully_exempt(rules) & (F.col("lot") >= rules.condo_unit_min_lot) & F.col("condo_number").isNotNull()
    keyed = merged.withColumn(
        "_dev_key", spread_null_key(F.when(candidate, F.col("condo_number")), F.col("parid"))
    )
    joined = keyed.join(
        devs,
        (keyed["boro"] == devs["_dev_boro"])
        & (keyed["block"] == devs["_dev_block"])
        & (keyed["_dev_key"] == devs["_dev_condo"]),
        "left",
    )
    spared = F.coalesce(devs["_incentive"], F.lit(False))
    demoted = fully_exempt(rules) & ~spared
    decided = {"eligible": keyed["eligible"] & ~demoted, "is_spared": spared}
    return joined.select(*[decided[c].alias(c) if c in decided else keyed[c] for c in merged.columns])


def explain_eligibility(merged: DataFrame, rules: RollRules = DEFAULT_RULES) -> DataFrame:
    """Why each supplemental parcel is flagged or not: the criteria it met, and what cleared or kept the flag.

    ``outcome`` is ``not_matched`` without any criterion, ``coop_parent`` where the units are flagged instead,
    ``fully_exempt`` where the exemption cleared the flag, ``incentive_kept`` where an exempt unit keeps it because
    its whole development is exempt by an incentive, else ``flagged``.
    """
    outcome = (
        F.when(F.size("criteria") == 0, "not_matched")
        .when(F.col("is_coop_parent"), "coop_parent")
        .when(fully_exempt(rules), F.when(F.col("is_spared"), "incentive_kept").otherwise("fully_exempt"))
        .otherwise("flagged")
    )
    return merged.filter("on_supplemental").select("parid", "criteria", outcome.alias("outcome"), "eligible")
