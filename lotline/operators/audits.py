"""Reviews of an assessment roll: where its fields come from, and what another of its valuations would change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.config import DEFAULT_RULES, RollRules
from lotline.functions.text import strict_number
from lotline.operators.assessment import ASSESSMENT_FIELDS, fully_exempt
from lotline.operators.staging import surcharge_criteria

FIELDS = 140
#: Supplemental columns that an assessment line carries too, under the same names.
SHARED_COLUMNS = tuple(c for c in ASSESSMENT_FIELDS if c not in ("easement", "assessed_av", "exempt_av"))
#: Fields with a full market value besides the one that is loaded.
OTHER_VALUES = (14, 25, 36)


def _parcel_lines(lines: DataFrame) -> DataFrame:
    """``parid`` and all ``fields`` of every line that is no easement, trimmed of spaces and tabs."""
    def trimmed(c):
        return F.btrim(F.coalesce(c, F.lit("")), F.lit(" \t"))

    fields = lines.select(F.split("line", "\t", -1).alias("raw"))
    kept = fields.filter(trimmed(F.get("raw", F.lit(ASSESSMENT_FIELDS["easement"] - 1))) == "")
    # Going through the split line itself takes a third of the time of fetching its fields by number.
    filled_up = F.concat(F.transform("raw", trimmed), F.array_repeat(F.lit(""), FIELDS))
    return kept.select(trimmed(F.get("raw", F.lit(0))).alias("parid"), F.slice(filled_up, 1, FIELDS).alias("fields"))


def _comparable(value: Column) -> Column:
    """A value as it is compared: digits after an optional plus sign count as a number."""
    digits = F.regexp_replace(value, "^\\+?0*(?=[0-9])", "")
    return F.when(value == "", value).when(value.rlike("^\\+?[0-9]+\\z"), digits).otherwise(value)


def audit_field_map(supplemental: DataFrame, lines: DataFrame) -> DataFrame:
    """How often each field of the assessment lines equals each supplemental column of the same parcel.

    One row per column and field, also where no parcel is on both rolls: pairs ``compared`` (either value filled),
    ``equal``, their ``share``, and whether the load takes the column from this field (``is_loaded``).
    """
    columns = [_comparable(F.btrim(F.coalesce(c, F.lit("")), F.lit(" \t"))).alias(f"c_{c}") for c in SHARED_COLUMNS]
    rows = supplemental.filter("rectype = '1'").select(F.btrim("parid", F.lit(" \t")).alias("parid"), *columns)
    pairs = rows.join(_parcel_lines(lines), "parid").select(*[f"c_{c}" for c in SHARED_COLUMNS], F.posexplode("fields").alias("field_no", "value"))
    pairs = pairs.withColumn("value", _comparable(F.col("value")))

    def marks(test):
        return reduce(Column.__add__, [F.when(test(F.col(f"c_{c}")), 1 << i).otherwise(0) for i, c in enumerate(SHARED_COLUMNS)])

    # A field's comparisons with all columns are two numbers with a bit per column; few combinations occur, and each is counted once.
    filled = F.when(F.col("value") == "", marks(lambda own: own != "")).otherwise((1 << len(SHARED_COLUMNS)) - 1)
    same = F.when(F.col("value") == "", 0).otherwise(marks(lambda own: own == F.col("value")))
    alike = pairs.groupBy("field_no", filled.alias("filled"), same.alias("same")).agg(F.count(F.lit(1)).alias("n"))
    counts = []
    for i, c in enumerate(SHARED_COLUMNS):
        counts += [F.sum(F.when(F.col(bits).bitwiseAND(1 << i) != 0, F.col("n")).otherwise(0)).alias(f"{bits[0]}_{c}") for bits in ("filled", "same")]
    per_field = alike.groupBy((F.col("field_no") + 1).alias("field_no")).agg(*counts)
    every = supplemental.sparkSession.range(1, FIELDS + 1).select(F.col("id").cast("int").alias("field_no")).join(per_field, "field_no", "left")
    by_column = [
        F.struct(
            F.lit(c).alias("column_name"), F.coalesce(f"f_{c}", F.lit(0)).alias("compared"), F.coalesce(f"s_{c}", F.lit(0)).alias("equal"),
            (F.col("field_no") == ASSESSMENT_FIELDS[c]).alias("is_loaded"),
        )
        for c in SHARED_COLUMNS
    ]
    out = every.select("field_no", F.inline(F.array(*by_column)))
    share = F.when(F.col("compared") > 0, F.col("equal") / F.col("compared"))
    return out.select("column_name", "field_no", "compared", "equal", share.alias("share"), "is_loaded")


def better_fields(audit: DataFrame) -> DataFrame:
    """Columns that another field carries more often than the loaded one, with the best such field."""
    best = F.max_by(F.struct("field_no", "share"), F.struct("share", -F.col("field_no"))).alias("best")
    loaded = F.max(F.when(F.col("is_loaded"), F.coalesce("share", F.lit(0.0)))).alias("loaded_share")
    return audit.groupBy("column_name").agg(best, loaded).filter("best.share > loaded_share").select("column_name", "loaded_share", "best.*")


def revalued_flags(merged: DataFrame, lines: DataFrame, rules: RollRules = DEFAULT_RULES) -> DataFrame:
    """Parcels that would enter or leave the surcharge under another valuation of the assessment roll.

    One row per parcel and ``field_no`` where ``eligible_then``, the flag with that field's value ``fmv_then``, differs from the
    flag now. All else stays: co-op parents and parcels cleared for their exemption stay out.
    """
    def amount(n):
        digits = F.regexp_replace(F.get("fields", F.lit(n - 1)), "^\\+?0*", "")
        return F.struct(F.lit(n).alias("field_no"), strict_number(digits, "long", "market value").alias("fmv"))

    others = _parcel_lines(lines).select("parid", F.inline(F.array(*[amount(n) for n in OTHER_VALUES])))
    now = merged.filter("on_supplemental").withColumnRenamed("fmv", "fmv_now").join(others, "parid")
    stays_out = F.col("is_coop_parent") | (fully_exempt(rules) & ~F.col("is_spared"))
    then = (F.size(surcharge_criteria(rules)) > 0) & ~stays_out
    changed = now.withColumn("eligible_then", then).filter("eligible_then <> eligible")
    return changed.select(
        "parid", "field_no", F.col("fmv").alias("fmv_then"), F.col("fmv_now").alias("fmv"), (F.col("fmv_now") - F.col("fmv")).alias("change"),
        "eligible_then", "eligible",
    )
