"""Parcel-key expressions: unit rows, base keys, BBL parts, tiers and value order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.text import col_


def is_unit(parid: Column | str = "parid") -> Column:
    """A co-op unit row: its key carries a ``-U`` suffix."""
    return col_(parid).contains("-U")


def base_key(parid: Column | str = "parid") -> Column:
    """The building parcel id of a unit key (text before the first ``-U``)."""
    return F.substring_index(col_(parid), "-U", 1)


def int_div(b: Column, n: int) -> Column:
    """Exact integer division of a long column by a positive constant (SQL ``div``)."""
    return ((b - F.pmod(b, F.lit(n))) / F.lit(n)).cast("long")


def bbl_parts(bbl: Column | str = "bbl") -> tuple[Column, Column, Column]:
    """Borough, block and lot of a numeric BBL, as ints."""
    b = col_(bbl).cast("long")
    boro = int_div(b, 1_000_000_000)
    block = F.pmod(int_div(b, 10_000), F.lit(100_000))
    lot = F.pmod(b, F.lit(10_000))
    return boro.cast("int"), block.cast("int"), lot.cast("int")


def bbl_label(boro: Column, block: Column, lot: Column) -> Column:
    """Dashed BBL label, as in ``1-00011-0014``."""
    return F.format_string("%d-%05d-%04d", boro, block, lot)


def tier(eligible: Column | str = "eligible", on_supplemental: Column | str = "on_supplemental") -> Column:
    """Map tier: 2 eligible, 1 on the supplemental roll, 0 city roll only."""
    return (
        F.when(col_(eligible), F.lit(2))
        .when(col_(on_supplemental), F.lit(1))
        .otherwise(F.lit(0))
    )


def value_order(fmv: str = "fmv", parid: str = "parid") -> list[Column]:
    """Value order: fmv descending with nulls last, then parid ascending."""
    return [F.col(fmv).desc_nulls_last(), F.col(parid).asc()]


def value_rank_key(fmv: str = "fmv", parid: str = "parid") -> Column:
    """A struct that sorts ascending in value order (for ``min`` over structs)."""
    return F.struct(
        F.col(fmv).isNull().alias("no_fmv"),
        (-F.col(fmv)).alias("neg_fmv"),
        F.col(parid).alias("parid"),
    )


def in_lot_range(lot: Column | str, bounds: tuple[int, int]) -> Column:
    return col_(lot).between(bounds[0], bounds[1])


def spread_null_key(key: Column | str, salt: Column | str) -> Column:
    """A join key whose nulls become distinct, never-matching values.

    Left joins on a nullable key would otherwise send every null row to one
    shuffle partition; prefixing a salt with a control character keeps them
    spread and still unmatched.
    """
    return F.coalesce(col_(key), F.concat(F.lit("\u0001"), col_(salt).cast("string")))


def guard_unique(df, key: str, label: str):
    """Fail the job when ``key`` repeats; otherwise return ``df`` unchanged.

    The check is a window count on the key, so a later join or grouping on
    the same key reuses its shuffle.
    """
    from pyspark.sql import Window

    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    guarded = F.when(
        n > 1, F.raise_error(F.concat(F.lit(f"repeated {label}: "), F.col(key).cast("string")))
    ).otherwise(F.col(key))
    return df.withColumn(key, guarded)


def guard_required(df, columns, label: str = "required column"):
    """Fail the job when any of ``columns`` is null; otherwise pass rows through."""
    guarded = {
        c: F.when(F.col(c).isNull(), F.raise_error(F.lit(f"null in {label} {c}"))).otherwise(F.col(c))
        for c in columns
    }
    return df.withColumns(guarded)
