"""Even, stable placement of rows on output shards by a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own. Shards take turns and each claims its next
free slot until the table is full, so shares differ by one slot at most, and taking a shard away moves few other rows.
A row's key is hashed to a slot; the table, whose size is a parameter and never grows with the data, is broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A prime well over a hundred times the usual number of shards keeps shares even.
TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """Shard index of every slot. `size` must be prime, so that every preference order visits all slots."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct names, at least one and no more than slots")
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError(f"{size} is not a prime")
    hashed = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(h[:8], "big") % size for h in hashed]
    step = [int.from_bytes(h[8:16], "big") % (size - 1) + 1 for h in hashed]
    table = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        while table[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % size
        table[at[shard]] = shard
    return table


def slot(key: Column, size: int = TABLE_SIZE) -> Column:
    """Slot of a key; null keys share one."""
    return F.pmod(F.xxhash64(key), F.lit(size)).cast("int")


def placed(rows: DataFrame, key: str, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add `slot` and `shard` (a name of `shards`) to every row; equal keys share a shard.

    Columns of these names in the input are replaced. An empty input stays empty.
    """
    table = rows.sparkSession.range(size).select(
        F.col("id").cast("int").alias("slot"),
        F.element_at(
            F.split(F.lit(",".join(shards)), ","),
            F.element_at(F.split(F.lit(",".join(map(str, lookup_table(shards, size)))), ","), F.col("id").cast("int") + 1).cast("int") + 1,
        ).alias("shard"),
    )
    return rows.drop("shard").withColumn("slot", slot(F.col(key), size)).join(F.broadcast(table), "slot")
