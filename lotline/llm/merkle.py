"""A hash tree over a table: one digest seals all rows, and a short proof ties each row to it.

Rows are leaves. In every group they are sorted, and each run of ``FANOUT`` neighbours is hashed to one
node, level by level, until one is left; the nodes that groups end in are joined in the same way to the
root. A level is one aggregation: the children of a parent are spread into one column per slot. All
slots hashed together are the parent; all but its own are the proof of a child.

Only digests, sort keys and the columns asked for are shuffled. Each level is written to the session's
shared folder, so that a lost executor never repeats the tree below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.llm.texts import column
from lotline.session import materialize

FANOUT = 16
_SLOTS = [f"slot_{n}" for n in range(FANOUT)]


def digest(*values: Column) -> Column:
    """Hex SHA-256 of values, each as its length in bytes, ``:`` and its text; a null value is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def siblings(proof: Column) -> Column:
    """All other nodes of a proof as one text, level by level, each from left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it equals the root of the tree only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``size``, the number of rows in their ``group``, and ``node``, their place in it from 0.

    Rows are dealt to tasks in sorted ranges, so that no group has to fit one task.
    """
    ranged = materialize(rows.repartitionByRange("group", *order).withColumn("range", F.spark_partition_id()))
    group = Window.partitionBy("of")
    counts = ranged.groupBy(F.col("group").alias("of"), F.col("range").alias("in")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select(
        "of", "in", F.sum("n").over(group).alias("size"), (F.sum("n").over(group.orderBy("in")) - F.col("n")).alias("before")
    )
    place = F.row_number().over(Window.partitionBy("group", "range").orderBy(*order)) - 1
    same = F.col("group").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in"))
    placed = ranged.withColumn("place", place).join(counts, same)
    return placed.select("group", "size", (F.col("before") + F.col("place")).alias("node"), "digest", "row")


def _join_nodes(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The parents of every level with their children, and the node each group ends in with the ``level`` it lies on."""
    row_type = nodes.schema["row"].dataType
    nodes = materialize(nodes)
    largest = nodes.agg(F.max("size")).first()[0] or 0
    parents, ends = [], _ends(nodes, 0)
    while largest > 1:
        slot, child = F.col("node") % FANOUT, F.struct("digest", "row")
        spread = [F.first(F.when(slot == n, child), ignorenulls=True).alias(name) for n, name in enumerate(_SLOTS)]
        joined = nodes.filter("size > 1").groupBy("group", "size", F.floor(F.col("node") / FANOUT).alias("parent")).agg(*spread)
        parents.append(materialize(joined))
        nodes = parents[-1].select(
            "group", F.ceil(F.col("size") / FANOUT).alias("size"), F.col("parent").alias("node"),
            F.sha2(F.concat_ws("", *[f"{name}.digest" for name in _SLOTS]), 256).alias("digest"), F.lit(None).cast(row_type).alias("row"),
        )
        ends = ends.unionByName(_ends(nodes, len(parents)))
        largest = -(-largest // FANOUT)
    return parents, ends


def _ends(nodes: DataFrame, level: int) -> DataFrame:
    return nodes.filter("size = 1").select("group", F.lit(level).alias("level"), "digest", "row")


def _proofs(parents: list[DataFrame], ends: DataFrame) -> DataFrame:
    """Every leaf with its ``proof`` and the ``seal`` of its group, from those of the nodes that groups end in."""

    def ending(level: int) -> DataFrame:
        return ends.filter(F.col("level") == level).select("group", F.lit(0).cast("long").alias("node"), "digest", "row", "seal", "proof")

    known = ending(len(parents))
    for level in reversed(range(len(parents))):
        above = known.select(F.col("group").alias("of"), "node", "seal", "proof")
        joined = parents[level].join(above, F.col("group").eqNullSafe(F.col("of")) & (F.col("parent") == F.col("node")))
        children = []
        for n, name in enumerate(_SLOTS):
            others = F.struct(
                F.concat_ws("", *[f"{x}.digest" for x in _SLOTS[:n]]).alias("left"),
                F.concat_ws("", *[f"{x}.digest" for x in _SLOTS[n + 1 :]]).alias("right"),
            )
            child = F.struct(
                (F.col("parent") * FANOUT + n).alias("node"), F.col(f"{name}.digest").alias("digest"), F.col(f"{name}.row").alias("row"),
                others.alias("others"),
            )
            children.append(F.when(F.col(name).isNotNull(), child))
        known = joined.select("group", "seal", "proof", F.explode(F.array_compact(F.array(*children))).alias("child")).select(
            "group", "child.node", "child.digest", "child.row", "seal", F.concat(F.array("child.others"), "proof").alias("proof")
        ).unionByName(ending(level))
    return known


def seal_table(rows: DataFrame, leaf: str, group: str, order: str, keep: list[str]) -> DataFrame:
    """Per row: ``row`` (the kept columns), its ``leaf``, the ``subroot`` of its group, the ``root``, and its ``proof``.

    ``leaf`` names a column with the digest of each row. Rows of a group are sorted by ``order``, those equal in it by
    digest, and groups by their value; nulls come first, texts compare by their bytes. A null group is a group
    like any other, and repeated rows are leaves of their own. A group of one row ends in its leaf; an only group ends in the root.
    ``proof`` has one struct per level, the siblings to the ``left`` and ``right`` as hex text. An empty table has no rows and no root.
    """
    leaves = rows.select(
        column(rows, group).alias("group"), column(rows, order).alias("key"), column(rows, leaf).alias("digest"),
        F.struct(*[column(rows, c) for c in keep]).alias("row"),
    )
    parents, ends = _join_nodes(_numbered(leaves, ["key", "digest"]))
    groups = ends.select(F.lit(None).cast("string").alias("group"), F.col("group").alias("key"), "digest", F.struct("group", "level", "row").alias("row"))
    upper, last = _join_nodes(_numbered(groups, ["key"]))
    no_proof = F.expr("CAST(array() AS array<struct<left: string, right: string>>)")
    sealed = _proofs(upper, last.withColumns({"seal": F.col("digest"), "proof": no_proof}))
    ends = sealed.select("row.*", "digest", F.struct(F.col("digest").alias("subroot"), F.col("seal").alias("root")).alias("seal"), "proof")
    found = _proofs(parents, materialize(ends))
    return found.select("row", F.col("digest").alias("leaf"), "seal.subroot", "seal.root", "proof")
