"""Owner rollups, owner rankings, portfolios and other-holdings lists.

Owner aggregates combine map-side, so a public body holding a large share of
all parcels costs one partial row per task. Per-owner lists are capped top-k
windows, which Spark limits inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.config import DEFAULT_RULES, RollRules
from lotline.functions.parcels import spread_null_key, value_order
from lotline.functions.text import strip_nul

#: Owners whose parcels are never shuffled by owner, at most.
FREQUENT_OWNERS = 1_000

HOLDING_COLUMNS = ("other_parid", "address", "boro", "fmv", "eligible", "on_supplemental")
OWNER_COLUMNS = ("owner_norm", "display_name", "property_count", "roll_count", "eligible_count", "total_fmv")


def build_owners(properties: DataFrame) -> DataFrame:
    """One row per normalised owner: counts, total value and the most common spelling.

    Co-op parents and their units both count, so building values are
    double-counted on purpose, as the owner pages show them.
    """
    owned = properties.filter(F.col("owner_norm").isNotNull())
    per_spelling = owned.groupBy("owner_norm", "owner").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("on_supplemental").alias("roll"),
        F.count_if("eligible").alias("elig"),
        F.sum("fmv").alias("fmv"),
    )
    spelling_rank = F.when(F.col("owner").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("owner").alias("owner")))
    per_owner = per_spelling.groupBy("owner_norm").agg(
        F.sum("n").alias("property_count"),
        F.sum("roll").alias("roll_count"),
        F.sum("elig").alias("eligible_count"),
        F.sum("fmv").alias("total_fmv"),
        F.min(spelling_rank).alias("_top"),
    )
    return per_owner.select(
        "owner_norm",
        F.coalesce(F.col("_top.owner"), F.col("owner_norm")).alias("display_name"),
        F.col("property_count").cast("int"),
        F.col("roll_count").cast("int"),
        F.col("eligible_count").cast("int"),
        F.coalesce(F.col("total_fmv"), F.lit(0)).cast("long").alias("total_fmv"),
    )


def rank_owners(owners: DataFrame, order: list, k: int) -> DataFrame:
    """The first k owners in a total order, with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a distributed top-k; the rank is numbered
    over those k rows only.
    """
    top = owners.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *OWNER_COLUMNS)


def top_owners_by_roll(owners: DataFrame, k: int = DEFAULT_RULES.top_owners_roll) -> DataFrame:
    return rank_owners(owners, [F.desc("roll_count"), F.desc("total_fmv"), F.asc("owner_norm")], k)


def top_owners_by_value(owners: DataFrame, k: int = DEFAULT_RULES.top_owners_value) -> DataFrame:
    return rank_owners(owners, [F.desc("total_fmv"), F.desc("roll_count"), F.asc("owner_norm")], k)


def top_owners_by_holdings(owners: DataFrame, k: int = DEFAULT_RULES.top_owners_holdings) -> DataFrame:
    return rank_owners(owners, [F.desc("property_count"), F.desc("total_fmv"), F.asc("owner_norm")], k)


def owner_profiles(owners: DataFrame) -> DataFrame:
    """Rounded mean value per holding (halves up) and the multi-property flag.

    The divisor counts every holding, null values included. Integer
    arithmetic: floor(t / n + 1/2) = (2t + n) div 2n.
    """
    mean = F.when(
        F.col("property_count") > 0,
        F.expr("(2 * total_fmv + property_count) div (2 * cast(property_count as bigint))"),
    )
    return owners.select(
        "owner_norm",
        mean.cast("long").alias("mean_fmv"),
        (F.col("property_count") > 1).alias("multi_property"),
    )


def owner_stats(owners: DataFrame) -> DataFrame:
    """Owners, and owners with more than one parcel (0 and 0 when empty)."""
    return owners.agg(
        F.count(F.lit(1)).alias("owners"),
        F.count_if(F.col("property_count") > 1).alias("multi_owners"),
    )


def join_owners(rows: DataFrame, per_owner: DataFrame, owners: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``per_owner`` for their ``owner_norm``, or nulls.

    Owners with a large share of all parcels are at most :data:`FREQUENT_OWNERS`, as shares add up to one. Their details
    are sent to all tasks, so that their rows stay where they are; only the other rows, and those
    without an owner, which are spread, are shuffled.
    """
    total = owners.agg(F.coalesce(F.sum("property_count"), F.lit(0))).first()[0]
    frequent = owners.filter(F.col("property_count") * F.lit(FREQUENT_OWNERS).cast("long") >= total).select("owner_norm")
    frequent = F.broadcast(frequent)
    details = F.broadcast(per_owner.join(frequent, "owner_norm", "left_semi"))
    staying = rows.join(frequent, "owner_norm", "left_semi").join(details, "owner_norm", "left")
    others = rows.join(frequent, "owner_norm", "left_anti").withColumn("_key", spread_null_key("owner_norm", "parid"))
    moved = others.join(per_owner.withColumnRenamed("owner_norm", "_key"), "_key", "left").drop("_key")
    return staying.unionByName(moved)


def with_owner(properties: DataFrame, owners: DataFrame) -> DataFrame:
    """Adds ``owner_display`` and ``property_count`` (1 without a known owner)."""
    names = owners.select("owner_norm", F.col("display_name").alias("_dn"), F.col("property_count").alias("_pc"))
    return join_owners(properties, names, owners).select(
        *properties.columns,
        F.coalesce(F.col("_dn"), F.col("owner")).alias("owner_display"),
        F.coalesce(F.col("_pc"), F.lit(1)).cast("int").alias("property_count"),
    )


def clean_owner_key(c: str = "owner") -> "F.Column":
    """A requested owner key: NUL removed and spaces trimmed; case is kept."""
    return F.nullif(F.trim(strip_nul(c)), F.lit(""))


def lookup_owners(requests: DataFrame, owners: DataFrame) -> DataFrame:
    """Owner summaries for a table of requested keys; misses give no row."""
    keys = requests.select("request_id", clean_owner_key("owner").alias("owner_norm"))
    return keys.join(owners, "owner_norm", "inner").select("request_id", *OWNER_COLUMNS)


def _value_ranked(properties: DataFrame, k: int, name: str = "position") -> DataFrame:
    """Each owner's first k rows in value order, numbered (per-task limited window)."""
    w = Window.partitionBy("owner_norm").orderBy(*value_order())
    ranked = properties.withColumn(name, F.row_number().over(w))
    return ranked.filter(F.col(name) <= k)


def owner_portfolios(
    requests: DataFrame, properties: DataFrame, owners: DataFrame, rules: RollRules = DEFAULT_RULES
) -> DataFrame:
    """Owner summary and first holdings in value order for every requested owner.

    Only requested owners are ranked; their lists are computed once and
    joined back to every request for the same owner.
    """
    keys = requests.select("request_id", clean_owner_key("owner").alias("owner_norm")).filter(
        F.col("owner_norm").isNotNull()
    )
    wanted = keys.select("owner_norm").distinct()
    held = properties.join(wanted, "owner_norm", "left_semi")
    top = _value_ranked(held, rules.portfolio_holdings)
    listed = top.groupBy("owner_norm").agg(F.count(F.lit(1)).alias("_listed"))
    summary = owners.select("owner_norm", "display_name", "property_count", "total_fmv").join(listed, "owner_norm")
    per_owner = summary.join(top, "owner_norm").select(
        "owner_norm", "display_name", "property_count", "total_fmv", "position",
        "parid", "address", "boro", "fmv", "eligible", "on_supplemental",
        (F.col("property_count") > F.col("_listed")).alias("truncated"),
    )
    return keys.join(per_owner, "owner_norm").select(
        "request_id", "owner_norm", "display_name", "property_count", "total_fmv", "position",
        "parid", "address", "boro", "fmv", "eligible", "on_supplemental", "truncated",
    )


def other_holdings(properties: DataFrame, owners: DataFrame, rules: RollRules = DEFAULT_RULES) -> DataFrame:
    """For every owned parcel, up to k other parcels of its owner in value order.

    Each owner's first k + 1 parcels are found once, as an array, and every parcel lists those that are not itself.
    """
    k = rules.other_holdings
    item = F.struct("position", F.col("parid").alias("other_parid"), "address", "boro", "fmv", "eligible", "on_supplemental")
    first = _value_ranked(properties.filter("owner_norm IS NOT NULL"), k + 1).groupBy("owner_norm").agg(
        F.array_sort(F.collect_list(item)).alias("held")
    )
    listed = join_owners(properties.select("parid", "owner_norm"), first, owners)
    others = F.slice(F.filter("held", lambda x: x["other_parid"] != F.col("parid")), 1, k)
    rows = listed.select("parid", F.posexplode(others).alias("position", "other"))
    return rows.select("parid", (F.col("position") + 1).alias("position"), *[F.col(f"other.{c}") for c in HOLDING_COLUMNS])
