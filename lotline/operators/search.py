"""Ranked substring search over owner keys and addresses, for a table of requests.

Substring search cannot use an equi-join directly, so candidates come from
3-grams: every parcel's texts are split into 3-grams,
each distinct term keeps only its rarest 3-gram, and the term joins the
parcels holding that 3-gram. Every real match contains all of the term's
3-grams, so the candidates are a superset of the matches, which are then
checked with a literal ``contains``. Work follows the number of candidates,
never terms x parcels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.config import DEFAULT_RULES, RollRules
from lotline.functions.text import collapse_ws, strip_nul, trim_ws, upper_each
from lotline.session import materialize

GRAM = 3
# A hot term's matches are ranked in this many slices first (by parcel hash).
RANK_SLICES = 32
#: Distinct terms sent to all tasks together, about; more are sent in turns.
TERMS_AT_ONCE = 250_000


def normalize_terms(requests: DataFrame, rules: RollRules = DEFAULT_RULES) -> DataFrame:
    """Clean terms, mode and clamped paging of each search request.

    ``t`` is the term without NUL, trimmed, single-spaced and upper-cased
    (null when shorter than the minimum); ``scope`` is owner, address or
    all; ``size`` and ``skip`` are the clamped page size and offset.
    """
    t = upper_each(collapse_ws(trim_ws(strip_nul(F.col("q")))))
    t = F.when(F.length(t) >= rules.search_min_chars, t)
    scope = F.when(F.col("mode").isin("owner", "address"), F.col("mode")).otherwise(F.lit("all"))
    size = F.coalesce(F.nullif(F.col("page_size"), F.lit(0)), F.lit(rules.search_default_size))
    size = F.least(F.greatest(size, F.lit(1)), F.lit(rules.search_max_size))
    skip = F.least(F.greatest(F.coalesce(F.col("page_offset"), F.lit(0)), F.lit(0)), F.lit(rules.search_max_offset))
    return requests.select(
        "query_id", t.alias("t"), scope.alias("scope"), size.cast("int").alias("size"), skip.cast("int").alias("skip")
    )


def _grams(text):
    """Distinct 3-grams of a text column (empty for shorter texts)."""
    n = F.greatest(F.length(text) - GRAM + 1, F.lit(0))
    idx = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    grams = F.transform(idx, lambda i: F.substring(text, i, GRAM))
    return F.when(n > 0, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


def _parcel_grams(properties: DataFrame) -> DataFrame:
    """Every parcel once for each distinct 3-gram of its owner key or address, as ``gram``."""
    texts = F.array_union(_grams(F.coalesce(F.col("owner_norm"), F.lit(""))), _grams(F.col("address")))
    return properties.select("*", F.explode(texts).alias("gram"))


def term_probes(terms: DataFrame, properties: DataFrame) -> DataFrame:
    """Each distinct (t, scope) with its rarest 3-gram (ties by text); terms with a 3-gram that no parcel has are left out."""
    df = _parcel_grams(properties.select("owner_norm", "address")).groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    distinct_terms = terms.filter(F.col("t").isNotNull()).select("t", "scope").distinct()
    rated = distinct_terms.select("t", "scope", F.explode(_grams(F.col("t"))).alias("gram")).join(df, "gram", "left")
    rarest = rated.groupBy("t", "scope").agg(F.min(F.struct(F.coalesce("df", F.lit(0)).alias("df"), "gram")).alias("_p"))
    return materialize(rarest.filter("_p.df > 0").select("t", "scope", F.col("_p.gram").alias("gram")))


def match_candidates(probes: DataFrame, properties: DataFrame) -> DataFrame:
    """The columns of ``probes`` and of the parcel, for every parcel matching a distinct (term, scope).

    Parcels meet the terms whose rarest 3-gram they hold, and are confirmed with a literal, case-insensitive containment
    test on the fields the scope allows. Both texts are upper-case already. Parcels stay where they are: the
    terms are sent to them, at most about :data:`TERMS_AT_ONCE` at a time.
    """
    grams = _parcel_grams(properties)
    parts = probes.count() // TERMS_AT_ONCE + 1
    part = F.pmod(F.xxhash64("t", "scope"), F.lit(parts))
    rows = reduce(DataFrame.unionByName, [grams.join(F.broadcast(probes.filter(part == i)), "gram") for i in range(parts)])
    in_owner = F.coalesce(F.col("owner_norm").contains(F.col("t")), F.lit(False))
    in_address = F.coalesce(F.col("address").contains(F.col("t")), F.lit(False))
    hit = (
        F.when(F.col("scope") == "owner", in_owner)
        .when(F.col("scope") == "address", in_address)
        .otherwise(in_owner | in_address)
    )
    return rows.filter(hit).drop("gram")


def match_counts(terms: DataFrame, properties: DataFrame) -> DataFrame:
    """The number of parcels ``n`` that match each distinct (t, scope), if any do."""
    matches = match_candidates(term_probes(terms, properties), properties.select("owner_norm", "address"))
    return matches.groupBy("t", "scope").agg(F.count(F.lit(1)).alias("n"))


def match_quality():
    """0 exact owner (or exact address with a house number), 1 address prefix
    with a house number, 2 owner prefix, 3 any other match; the same in every mode."""
    t = F.col("t")
    has_house = F.coalesce(F.col("housenum_lo") != "", F.lit(False))
    exact = F.coalesce(F.col("owner_norm") == t, F.lit(False)) | ((F.col("address") == t) & has_house)
    return (
        F.when(exact, 0)
        .when(F.col("address").startswith(t) & has_house, 1)
        .when(F.coalesce(F.col("owner_norm").startswith(t), F.lit(False)), 2)
        .otherwise(3)
    )


def _rank_bucket():
    """A whole number that never falls along the search order: quality, roll, and value in steps of a quarter power of two."""
    roll = F.when(F.col("on_supplemental"), 0).when(~F.col("on_supplemental"), 1).otherwise(2)
    value = F.when(F.col("fmv") > 0, 300 - F.floor(F.log2("fmv") * 4)).when(F.col("fmv").isNotNull(), 301).otherwise(302)
    return ((match_quality() * 3 + roll) * 1000 + value).cast("int")


def _page_steps(terms: DataFrame, steps: DataFrame) -> DataFrame:
    """Per (t, scope): ``_steps``, the steps of the order that a requested page touches, each with the number of
    matches above it, and ``_depth``, the end of the deepest page."""
    above = Window.partitionBy("t", "scope").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    placed = steps.withColumn("_above", F.coalesce(F.sum("_n").over(above), F.lit(0)))
    pages = terms.filter(F.col("t").isNotNull()).groupBy("t", "scope", "skip").agg((F.col("skip") + F.max("size")).alias("_end"))
    touched = placed.join(pages, ["t", "scope"]).filter("_above < _end AND _above + _n > skip")
    return touched.groupBy("t", "scope").agg(
        F.map_from_entries(F.collect_set(F.struct("_b", "_above"))).alias("_steps"), F.max("_end").alias("_depth")
    )


def search_parcels(requests: DataFrame, properties: DataFrame, owners: DataFrame, rules: RollRules = DEFAULT_RULES) -> DataFrame:
    """Every search request's page of matches, ranked.

    Order: match quality, supplemental first, value descending (nulls last),
    parid. Each distinct term is ranked once, then pages are cut per request.
    Counts per step of the order tell where in it every requested page lies; only the matches of those steps are
    moved and ranked, first in slices by parcel hash, so that many equal ones are spread over many tasks.
    """
    terms = normalize_terms(requests, rules)
    details = properties.select(
        "parid", "address", "housenum_lo", "boro", "owner", "owner_norm", "fmv", "eligible", "on_supplemental"
    )
    probes = term_probes(terms, properties)
    steps = match_candidates(probes, details).groupBy("t", "scope", _rank_bucket().alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
    matches = match_candidates(materialize(probes.join(_page_steps(terms, steps), ["t", "scope"])), details)
    # Matches in steps without a page have no place to start from.
    matches = matches.withColumn("_above", F.try_element_at("_steps", _rank_bucket())).drop("_steps").filter("_above IS NOT NULL")

    order = [F.asc("_q"), F.desc("on_supplemental"), F.col("fmv").desc_nulls_last(), F.asc("parid")]
    # No page of a term reaches past its depth, so each slice keeps at most the rows up to there.
    sliced = matches.withColumns({"_q": match_quality(), "_slice": F.pmod(F.xxhash64("parid"), F.lit(RANK_SLICES))})
    in_slice = Window.partitionBy("t", "scope", "_above", "_slice").orderBy(*order)
    head = sliced.withColumn("_sp", F.row_number().over(in_slice)).filter(F.col("_above") + F.col("_sp") <= F.col("_depth"))
    in_step = Window.partitionBy("t", "scope", "_above").orderBy(*order)
    ranked = head.withColumn("_pos", F.col("_above") + F.row_number().over(in_step)).filter(F.col("_pos") <= F.col("_depth"))
    # A request meets only the stretches of positions that its page touches, not all that is ranked for its term.
    stretch = F.lit(rules.search_max_size)
    touched = F.sequence(F.floor(F.col("skip") / stretch), F.floor((F.col("skip") + F.col("size") - 1) / stretch))
    page = terms.withColumn("_stretch", F.explode(touched)).join(
        ranked.withColumn("_stretch", F.floor((F.col("_pos") - 1) / stretch)), ["t", "scope", "_stretch"]
    ).filter((F.col("_pos") > F.col("skip")) & (F.col("_pos") <= F.col("skip") + F.col("size")))
    counts = owners.select(F.col("owner_norm").alias("_on"), F.col("property_count").alias("_pc"))
    rows = page.join(counts, F.col("owner_norm") == F.col("_on"), "left")
    return rows.select(
        "query_id", F.col("_pos").cast("int").alias("position"), "parid", "address", "boro", "owner",
        "owner_norm", "fmv", "eligible", "on_supplemental",
        F.coalesce(F.col("_pc"), F.lit(1)).cast("int").alias("property_count"),
    )


def search_total(requests: DataFrame, properties: DataFrame, rules: RollRules = DEFAULT_RULES) -> DataFrame:
    """Each request's match count, capped; ``total_capped`` when over the cap."""
    terms = normalize_terms(requests, rules)
    rows = terms.join(match_counts(terms, properties), ["t", "scope"], "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    return rows.select(
        "query_id",
        F.least(n, F.lit(rules.search_count_cap)).cast("int").alias("total"),
        (n > rules.search_count_cap).alias("total_capped"),
    )
