"""Staging of the supplemental roll: keys, typing, owner keys, addresses, flags.

One shuffle on the raw parcel id serves three needs at once: numbering co-op
unit rows, finding co-op parents and rejecting a repeated plain parcel id.
Group sizes on that key are bounded (a unit group over 9,999 rows fails the
job), so no group can grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.config import DEFAULT_RULES, RollRules
from lotline.functions.parcels import is_unit
from lotline.functions.text import blank_to_null, display_address, key_or_null, owner_text
from lotline.functions.text import strict_number as parse_number
from lotline.sources.raw import SUPPLEMENTAL_COLUMNS

# Unit numbering order: these raw columns first, then the rest in file order
# (parcel id and rectype are constant within a numbering group).
UNIT_ORDER_FIRST = ("aptno", "fmv", "coop_bldg_num", "coop_bldg_suffix")
UNIT_ORDER = UNIT_ORDER_FIRST + tuple(
    c for c in SUPPLEMENTAL_COLUMNS if c not in UNIT_ORDER_FIRST and c not in ("parid", "rectype")
)

PROPERTY_COLUMNS = (
    "parid", "bbl", "boro", "block", "lot", "tax_year", "tax_class", "bldg_class", "owner", "owner_norm",
    "housenum_lo", "housenum_hi", "street_name", "aptno", "zip_code", "city_name", "coop_num",
    "condo_number", "fmv", "address", "latitude", "longitude", "source_file", "assessed_av", "exempt_av",
    "eligible", "on_supplemental",
)

# Why a row is eligible or not: carried from staging through the merge, left out of the published table.
DECISION_COLUMNS = ("criteria", "is_coop_parent", "is_spared")

# Unit rows of one parcel are numbered with four digits.
MOST_UNITS = 9_999


def union_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """Append raw roll files, tagging each row with its source file name."""
    frames = [df.withColumn("source_file", F.lit(tag)) for tag, df in sources.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def _blank_last(c: str) -> list:
    # Blanks (empty or null) after every value; between two blanks, empty first.
    col = F.col(c)
    return [(col.isNull() | (col == "")).asc(), col.asc_nulls_last()]


def assign_unit_keys(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Give every raw row a unique ``parid``.

    Rectype ``1`` rows keep their raw parcel id. Every other row gets
    ``<raw parid>-U<nnnn>``, numbered from 1 within (raw parid, rectype) by the
    raw text of apartment, value and co-op building fields, then the other raw
    columns (binary order, blanks last). Input: raw columns plus ``source_file``.
    A group over 9,999 rows fails the job; with ``strict=False`` the number is
    cut to four digits instead, so the repeat shows up as a duplicate key.
    """
    order = [k for c in UNIT_ORDER for k in _blank_last(c)] + [F.col("source_file").asc()]
    w = Window.partitionBy("raw_parid", "rectype").orderBy(*order)
    n = F.row_number().over(w)
    number = F.lpad(n.cast("string"), 4, "0")
    if strict:
        number = F.when(n > MOST_UNITS, F.raise_error(F.lit("more than 9,999 unit rows under one parcel id"))).otherwise(
            number
        )
    unit_key = F.concat(F.col("raw_parid"), F.lit("-U"), number)
    keyed = raw.withColumnRenamed("parid", "raw_parid")
    return keyed.select(
        F.when(F.col("rectype") == "1", F.col("raw_parid")).otherwise(unit_key).alias("parid"),
        "source_file",
        "raw_parid",
        *[c for c in SUPPLEMENTAL_COLUMNS if c != "parid"],
        *[c for c in keyed.columns if c.startswith("_")],
    )


def _with_parent_stats(raw: DataFrame) -> DataFrame:
    """Per raw parcel id: number of plain rows and whether unit rows exist."""
    w = Window.partitionBy("parid")
    return raw.withColumns(
        {
            "_plain_rows": F.count_if(F.col("rectype") == "1").over(w),
            "_has_units": F.max((F.col("rectype") != "1").cast("int")).over(w) == 1,
        }
    )


def surcharge_criteria(rules: RollRules = DEFAULT_RULES) -> Column:
    """Which criteria of the surcharge a row meets: ``home``, ``condo`` and ``coop_unit``, in this order.

    Needs ``parid``, ``tax_class`` (trimmed), ``bldg_class`` (trimmed, blank as
    null) and ``fmv`` (long).
    """
    tc, bc, fmv = F.col("tax_class"), F.col("bldg_class"), F.col("fmv")
    unit = is_unit("parid")
    arm1 = (
        tc.startswith("1")
        & (bc.startswith("A") | bc.startswith("B") | (bc == "C0"))
        & (fmv > rules.home_value_floor)
    )
    arm2 = bc.startswith("R") & (fmv >= rules.unit_value_floor) & (~bc.isin("R0", "R9") | unit)
    arm3 = unit & (fmv >= rules.unit_value_floor)
    return F.array_compact(F.array(F.when(arm1, "home"), F.when(arm2, "condo"), F.when(arm3, "coop_unit")))


def flag_provisional(rules: RollRules = DEFAULT_RULES) -> Column:
    """The provisional surcharge flag: whether any criterion holds; never null."""
    return F.size(surcharge_criteria(rules)) > 0


def type_supplemental(keyed: DataFrame, strict: bool = True) -> DataFrame:
    """Typed supplemental rows in the published column layout (values not yet merged)."""
    txt = blank_to_null

    def strict_number(c, dtype, label, required=False):
        return parse_number(c, dtype, label, strict, required)

    keyed = keyed.withColumn("_owner_text", owner_text("owner"))

    return keyed.select(
        F.col("parid"),
        strict_number("raw_parid", "long", "parcel id", required=True).alias("bbl"),
        strict_number("boro", "smallint", "borough", required=True).alias("boro"),
        strict_number("block", "int", "block", required=True).alias("block"),
        strict_number("lot", "int", "lot", required=True).alias("lot"),
        strict_number("taxyr", "smallint", "tax year", required=True).alias("tax_year"),
        F.trim(F.coalesce(F.col("tax_class"), F.lit(""))).alias("tax_class"),
        txt("bldg_class").alias("bldg_class"),
        txt("owner").alias("owner"),
        key_or_null("_owner_text").alias("owner_norm"),
        txt("housenum_lo").alias("housenum_lo"),
        txt("housenum_hi").alias("housenum_hi"),
        txt("street_name").alias("street_name"),
        txt("aptno").alias("aptno"),
        txt("zip_code").alias("zip_code"),
        txt("cityname").alias("city_name"),
        txt("coop_num").alias("coop_num"),
        txt("condo_number").alias("condo_number"),
        strict_number("fmv", "long", "market value").alias("fmv"),
        display_address("housenum_lo", "street_name", "aptno").alias("address"),
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"),
        F.col("source_file"),
        F.lit(None).cast("long").alias("assessed_av"),
        F.lit(None).cast("long").alias("exempt_av"),
        F.lit(None).cast("boolean").alias("eligible"),
        F.lit(True).alias("on_supplemental"),
        *[c for c in keyed.columns if c.startswith("_")],
    )


def stage_supplemental(raw: DataFrame, rules: RollRules = DEFAULT_RULES, strict: bool = True) -> DataFrame:
    """Typed, keyed, normalised supplemental rows carrying the provisional flag and the reasons for it.

    ``raw`` is :func:`union_sources` of the roll files. Co-op parents (a plain
    row whose parcel id also has unit rows) are demoted, since their value is
    the sum of the separately flagged units. A repeated plain parcel id or an
    unparsable number fails the job when the rows are computed.
    ``strict=False`` computes the same rows without those failures.
    """
    staged = type_supplemental(assign_unit_keys(_with_parent_stats(raw), strict), strict)
    return _finish_staging(staged, rules, strict)


def _finish_staging(staged: DataFrame, rules: RollRules, strict: bool) -> DataFrame:
    dup = (F.col("_plain_rows") > 1) & ~is_unit("parid")
    coop_parent = ~is_unit("parid") & F.col("_has_units")
    guarded_parid = F.when(
        dup, F.raise_error(F.concat(F.lit("repeated parcel id on the supplemental roll: "), F.col("parid")))
    ).otherwise(F.col("parid")) if strict else F.col("parid")
    flagged = staged.withColumn("criteria", surcharge_criteria(rules)).withColumns(
        {"eligible": (F.size("criteria") > 0) & ~coop_parent, "is_coop_parent": coop_parent, "is_spared": F.lit(False)}
    )
    return flagged.withColumn("parid", guarded_parid).select(*PROPERTY_COLUMNS, *DECISION_COLUMNS)


def provisional_flags(raw: DataFrame, rules: RollRules = DEFAULT_RULES) -> DataFrame:
    """Per supplemental row: the provisional flag, co-op parenthood and the demoted flag."""
    staged = type_supplemental(assign_unit_keys(_with_parent_stats(raw)))
    coop_parent = ~is_unit("parid") & F.col("_has_units")
    provisional = flag_provisional(rules)
    return staged.select(
        "parid",
        provisional.alias("eligible_provisional"),
        coop_parent.alias("is_coop_parent"),
        (provisional & ~coop_parent).alias("eligible"),
    )
