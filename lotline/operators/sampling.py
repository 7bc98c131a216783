"""A stable developer sample of each supplemental file.

Parcels are chosen by the lowest md5 of their parcel id, so the sample does
not depend on row order or partitioning, and a larger quota only adds rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.config import DEFAULT_RULES, RollRules
from lotline.operators.spatial import lowest_by_hash


def sample_roll(raw: DataFrame, rules: RollRules = DEFAULT_RULES) -> DataFrame:
    """Per source file, the quota of distinct trimmed parcel ids with the lowest hash.

    ``raw`` is the tagged union of the raw files (``source_file``, ``parid``).
    Each file's pick sorts only the hash buckets that can hold its quota
    (:func:`lotline.operators.spatial.lowest_by_hash`), never a whole file.
    """
    ids = raw.select("source_file", F.trim(F.col("parid")).alias("parid")).distinct()
    picks = [
        lowest_by_hash(ids.filter(F.col("source_file") == name), quota, ties=("parid",))
        for name, quota in rules.sample_quotas
    ]
    out = picks[0]
    for df in picks[1:]:
        out = out.unionByName(df)
    return out.select("source_file", "parid", F.md5(F.col("parid")).alias("hash"))
