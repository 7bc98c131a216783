"""Judge raw roll rows before a load, so that bad ones can be set aside and repaired.

A strict load stops at the first bad row. Here every row is judged by the same rules and
keeps all its problems. Repeats are found through counts per key, joined
back to the rows of the few bad keys only, so that no task holds all rows of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.operators.assessment import drop_easements, split_assessment_lines
from lotline.operators.staging import MOST_UNITS
from lotline.sources.raw import SUPPLEMENTAL_COLUMNS

# Types that the numbers of a row must fit; the amounts may be blank.
REQUIRED_NUMBERS = {"parid": "bigint", "boro": "smallint", "block": "int", "lot": "int", "taxyr": "smallint"}
AMOUNTS = {"fmv": "bigint", "assessed_av": "bigint", "exempt_av": "bigint"}


def _bad_numbers(columns: list[str]) -> Column:
    bad = F.lit(False)
    for name, dtype in (REQUIRED_NUMBERS | AMOUNTS).items():
        if name in columns:
            text = F.trim(F.coalesce(F.col(name), F.lit("")))
            number = text.rlike("^[+-]?[0-9]+\\z") & text.try_cast(dtype).isNotNull()
            bad = bad | (~number if name in REQUIRED_NUMBERS else (text != "") & ~number)
    return bad


def judge_rows(supplemental: DataFrame, assessment_lines: DataFrame) -> DataFrame:
    """Every raw row, whole, with its ``source``, ``raw_parid`` and ``problems`` (empty for a good row).

    ``bad_number``: a key or tax year is blank, or a number is unreadable or too large. ``repeated``: a plain
    parcel id occurs more than once on its roll. ``too_many_units``: a parcel has more unit rows than can be numbered.
    Supplemental rows fill the raw roll columns, assessment lines fill ``line``. Easement lines are left out.
    """
    supp = supplemental.select(
        F.col("source_file").alias("source"), F.coalesce("parid", F.lit("")).alias("raw_parid"),
        F.col("rectype").alias("_kind"), _bad_numbers(supplemental.columns).alias("_bad"),
        *SUPPLEMENTAL_COLUMNS, F.lit(None).cast("string").alias("line"),
    )
    fields = drop_easements(split_assessment_lines(assessment_lines, keep_line=True))
    lines = fields.select(
        F.lit("AVROLL").alias("source"), F.coalesce("parid", F.lit("")).alias("raw_parid"),
        F.lit("1").alias("_kind"), _bad_numbers(fields.columns).alias("_bad"),
        *[F.lit(None).cast("string").alias(c) for c in SUPPLEMENTAL_COLUMNS], "line",
    )
    rows = supp.unionByName(lines).withColumn("_roll", F.col("source") == "AVROLL")
    plain = F.col("kind").eqNullSafe(F.lit("1"))
    problem = F.when(plain & (F.col("n") > 1), "repeated").when(~plain & (F.col("n") > MOST_UNITS), "too_many_units")
    keys = rows.groupBy(F.col("_roll").alias("roll"), F.col("raw_parid").alias("id"), F.col("_kind").alias("kind"))
    bad_keys = keys.agg(F.count(F.lit(1)).alias("n")).withColumn("_repeat", problem).filter("_repeat IS NOT NULL")
    same = (F.col("_roll") == F.col("roll")) & (F.col("raw_parid") == F.col("id")) & F.col("_kind").eqNullSafe(F.col("kind"))
    problems = F.array_compact(F.array(F.when(F.col("_bad"), "bad_number"), F.col("_repeat")))
    return rows.join(bad_keys, same, "left").select("source", "raw_parid", problems.alias("problems"), *SUPPLEMENTAL_COLUMNS, "line")


def accepted_supplemental(judged: DataFrame) -> DataFrame:
    """The good supplemental rows as raw rows with their ``source_file``."""
    good = judged.filter((F.size("problems") == 0) & (F.col("source") != "AVROLL"))
    return good.select(*SUPPLEMENTAL_COLUMNS, F.col("source").alias("source_file"))


def accepted_lines(judged: DataFrame) -> DataFrame:
    """The good lines of the assessment roll."""
    return judged.filter((F.size("problems") == 0) & (F.col("source") == "AVROLL")).select("line")


def problem_report(refused: DataFrame) -> DataFrame:
    """Rows per source, raw parcel id and problem; empty for a clean load."""
    each = refused.select("source", "raw_parid", F.explode("problems").alias("problem"))
    return each.groupBy("source", "raw_parid", "problem").agg(F.count(F.lit(1)).alias("row_count"))
