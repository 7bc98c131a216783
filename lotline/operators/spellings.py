"""Owners that are probably one holder under different spellings, for review.

Spellings are compared by their letters and digits alone. Longer ones may also differ in one letter. Such pairs are
found without comparing names: two names that differ in the letter at one place are equal without it, and a
name with a letter too many equals the other once that letter is left out.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline.operators.components import connected_components
from lotline.session import materialize

#: Shorter names must agree in every letter.
LEAST_CHARACTERS = 12


@F.pandas_udf(T.StringType())
def _decomposed(names: pd.Series) -> pd.Series:
    """Accented letters as letter and accent."""
    return names.map(lambda name: unicodedata.normalize("NFD", name))


def plain_names(owners: DataFrame) -> DataFrame:
    """``owner_norm`` and ``plain``, its letters and decimal digits without accents."""
    ascii_only = F.col("owner_norm").rlike("^[\\x00-\\x7F]*\\z")
    short = owners.filter(ascii_only).select("owner_norm", F.col("owner_norm").alias("name"))
    other = owners.filter(~ascii_only).select("owner_norm", _decomposed("owner_norm").alias("name"))
    return short.unionByName(other).select("owner_norm", F.regexp_replace("name", "[^\\p{L}\\p{Nd}]", "").alias("plain"))


def _near_names(plain: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all names one letter apart, without a link for every pair."""
    long = plain.filter(F.length("plain") >= LEAST_CHARACTERS).select("id", "plain")
    places = long.select("id", "plain", F.explode(F.sequence(F.lit(1), F.length("plain"))).alias("place"))
    places = places.filter(F.expr("substring(plain, place, 1) RLIKE '\\\\p{L}'"))
    without = places.select("id", "place", F.expr("concat(substring(plain, 1, place - 1), substring(plain, place + 1))").alias("rest"))
    replaced = without.groupBy("place", "rest").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    same_place = without.join(replaced, ["place", "rest"]).select(F.col("id").alias("a"), F.col("low").alias("b"))
    inserted = without.join(long.select(F.col("id").alias("b"), F.col("plain").alias("rest")), "rest").select(F.col("id").alias("a"), "b")
    return same_place.unionByName(inserted)


def link_owner_spellings(owners: DataFrame) -> DataFrame:
    """Every owner with its group of likely spellings: ``group_owner``, ``group_size`` and the group's totals.

    ``group_owner`` has the most parcels in the group, then the highest value, then the first name. Names are linked when their
    letters and digits are equal, or differ in one letter and are long; chains of links join. A name without letters
    and digits stays alone.
    """
    named = plain_names(owners.select("owner_norm"))
    plain = materialize(named.filter("plain <> ''").select("plain", F.xxhash64("plain").alias("id")).distinct())
    parts = connected_components(_near_names(plain))
    key = F.when(F.col("plain") != "", F.coalesce("component", F.xxhash64("plain")).cast("string")).otherwise(F.concat(F.lit("alone "), "owner_norm"))
    grouped = named.join(parts, F.xxhash64("plain") == F.col("node"), "left").select("owner_norm", key.alias("group"))
    rows = materialize(grouped.join(owners, "owner_norm"))
    order = F.struct((-F.col("property_count")).alias("n"), (-F.col("total_fmv")).alias("v"), "owner_norm")
    totals = rows.groupBy("group").agg(
        F.min(order).alias("top"), F.count(F.lit(1)).alias("group_size"),
        *[F.sum(c).alias(f"group_{c}") for c in ("property_count", "roll_count", "eligible_count", "total_fmv")],
    )
    return rows.select("owner_norm", "group").join(totals, "group").select("owner_norm", F.col("top.owner_norm").alias("group_owner"), *totals.columns[2:])
