"""The entity manifest: pages worth listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotline.config import BOROUGHS


def uri_component(c) -> "F.Column":
    """Percent-encode like a browser's encodeURIComponent.

    ``url_encode`` writes a space as ``+`` and escapes ``! ' ( ) ~``, which a
    path segment keeps literal; those are put back (a literal ``+`` is
    already ``%2B`` at this point).
    """
    e = F.url_encode(c)
    for encoded, literal in (("\\+", "%20"), ("%21", "!"), ("%27", "'"), ("%28", "("), ("%29", ")"), ("%7E", "~")):
        e = F.regexp_replace(e, encoded, literal)
    return e


def entity_manifest(
    spark: SparkSession, zip_directory: DataFrame, top_parcels: DataFrame, top_owners: DataFrame
) -> DataFrame:
    """One list of notable pages: kind, key, priority and path.

    Home 1.0 and leaderboards 0.9; boroughs 0.8; every listed ZIP 0.7; the
    most valuable supplemental parcels 0.7; the largest owners 0.6.
    """
    schema = T.StructType(
        [T.StructField(n, T.StringType()) for n in ("kind", "key", "path")] + [T.StructField("priority", T.DoubleType())]
    )
    static = [("home", "", "/", 1.0), ("leaderboards", "", "/leaderboards", 0.9)]
    static += [("borough", str(code), f"/borough/{slug}", 0.8) for code, _n, _s, slug in BOROUGHS]
    fixed = spark.createDataFrame(static, schema)
    zips = zip_directory.select(
        F.lit("zip").alias("kind"), F.col("zip_code").alias("key"),
        F.concat(F.lit("/zip/"), F.col("zip_code")).alias("path"), F.lit(0.7).alias("priority"),
    )
    parcels = top_parcels.select(
        F.lit("property").alias("kind"), F.col("parid").alias("key"),
        F.concat(F.lit("/property/"), uri_component(F.col("parid"))).alias("path"), F.lit(0.7).alias("priority"),
    )
    holders = top_owners.select(
        F.lit("owner").alias("kind"), F.col("owner_norm").alias("key"),
        F.concat(F.lit("/owner/"), uri_component(F.col("owner_norm"))).alias("path"), F.lit(0.6).alias("priority"),
    )
    return fixed.unionByName(zips).unionByName(parcels).unionByName(holders)
