"""Place rows on shards through a lookup table filled by permutation.

Every shard has its own order of preference over the slots of a table of prime size.
The shards take turns, each claiming the first free slot of its order, until
the table is full. All shards thus own nearly the same number of slots, and
adding or removing one moves few keys between the others. A key's slot is its
hash modulo the table size, so placing a row is one lookup.
"""

from __future__ import annotations

import hashlib
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.texts import column

#: A prime; with 100 or more slots for each shard, shares differ by about one percent.
TABLE_SIZE = 65_537


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[str]:
    """The shard that owns each slot. ``size`` is a prime of at least the number of shards."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards need distinct names, at least one, and a slot each")
    if size < 2 or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError(f"{size} is not a prime")
    table: list[str | None] = [None] * size
    orders = {}
    for shard in shards:
        digest = hashlib.blake2b(shard.encode(), digest_size=16).digest()
        orders[shard] = [int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:], "big") % (size - 1) + 1]
    free = size
    for shard in cycle(sorted(shards)):
        if not free:
            return table
        slot, step = orders[shard]
        while table[slot] is not None:
            slot = (slot + step) % size
        table[slot], orders[shard][0] = shard, slot
        free -= 1


def place(rows: DataFrame, key: str, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """Per row: ``row`` (a struct of all its columns), ``slot`` and ``shard``.

    Equal keys share a shard; null is a key like any other. The result does not depend on
    the order of ``shards``. Only the table, whose length is ``size``, is broadcast.
    """
    names = F.split(F.lit("\n".join(fill_table(shards, size))), "\n")
    table = rows.sparkSession.range(1).select(F.posexplode(names).alias("slot", "shard"))
    hashed = F.xxhash64(F.coalesce(F.concat(F.lit("k"), column(rows, key).cast("string")), F.lit("")))
    placed = rows.select(F.struct("*").alias("row"), F.pmod(hashed, F.lit(size)).cast("int").alias("slot"))
    return placed.join(F.broadcast(table), "slot").select("row", "slot", "shard")
